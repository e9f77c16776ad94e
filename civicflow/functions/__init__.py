"""Column expressions shared by the jobs: status sets, severity buckets, time arithmetic, routing rules."""
