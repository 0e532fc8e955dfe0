"""Column-level functions: text forms, trip rules and exact sums."""
