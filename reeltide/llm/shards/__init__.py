"""Compact binary shards of token ids that support random access during training."""
