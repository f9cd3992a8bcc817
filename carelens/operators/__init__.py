"""Single DataFrame operations: cleaning, panel, capacity, ranking, statistics, quality."""
