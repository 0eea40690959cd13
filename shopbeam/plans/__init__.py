"""DataFrame-to-DataFrame analyses: category rankings, page flow, sessions and ads."""
