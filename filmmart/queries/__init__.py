"""Predefined queries: every job and analysis as a function of a session and a data directory.

The data directory holds the input tables as ``<name>.parquet``; see
:data:`filmmart.schemas.TABLE_SCHEMAS`. Queries write their output to a new directory under
``spark.checkpoint.dir``. To choose the output path, call the underlying job in
:mod:`filmmart.jobs` or :mod:`filmmart.streaming` directly.
"""
