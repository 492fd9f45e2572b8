"""Structured Streaming jobs over the landing folder of the transaction feed."""
