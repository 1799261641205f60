"""Structured Streaming jobs over file deliveries, sharing the batch import and its store."""
