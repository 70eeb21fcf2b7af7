"""Append-only counter readings, and the deltas and time series derived from them."""
