"""Reusable scalar, row-level and aggregate column expressions."""
