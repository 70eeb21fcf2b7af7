"""Repair chat transcripts so that user and assistant messages alternate after an optional system message."""
