"""Multi-step jobs that modify stored data. Each is safe to interrupt at any point and rerun."""
