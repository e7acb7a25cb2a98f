"""DataFrame transformations used by the catalogue's jobs."""
