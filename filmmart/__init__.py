"""A film catalogue warehouse on Spark: ingest, star schema, reports, streams and models."""
