"""Batch jobs that read from input paths, apply transformations and write the results."""
