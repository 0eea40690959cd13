"""Column expressions shared by the jobs: time ranges, action kinds, click times."""
