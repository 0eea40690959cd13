"""Runnable jobs: each reads the shop's tables by name from a folder, runs one
analysis and returns (and, where the job says so, stores) its result.

Every job takes ``(spark, folder)`` first; further keyword arguments are the
run's parameters with the shop's defaults.
"""
