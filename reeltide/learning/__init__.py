"""Spark ML training and inference for the language, topic, engagement, growth and performance profile models."""
