"""DataFrame-to-DataFrame operators: recording rule, reports, portfolio views."""
