"""Streaming jobs that update tables incrementally and handle late and out-of-order data."""
