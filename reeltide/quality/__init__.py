"""Data quality checks: row-level, group-level and cross-relation rules, and suites that aggregate their results."""
