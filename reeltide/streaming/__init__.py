"""Structured Streaming jobs. Each stores its tables and checkpoint in one folder and resumes from there.

State is persisted in tables or in the state store, where its size per item is bounded. Only the job that skips recent
videos expires its state and therefore uses a watermark; all other jobs accept arbitrarily late data.
"""
