"""Import jobs that parse raw text into typed tables and quarantine malformed records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.plans.csv_records import parse_records
from filmmart.plans.lookups import get_detail_outcomes
from filmmart.schemas import FLAT_MOVIE_SCHEMA
from filmmart.session import cached, run_concurrently
from filmmart.sources.files import store, write_parquet


def import_csv_records(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records to ``movies`` and malformed ones, with their raw text, to ``quarantine``.

    Returns the union of both tables, where malformed records have a ``problem`` and null values.
    """
    with cached(parse_records(records_df)) as parsed_df:
        is_valid = F.col("problem").isNull()
        tables = {
            "movies": parsed_df.filter(is_valid).select(
                "record_id", *FLAT_MOVIE_SCHEMA.names
            ),
            "quarantine": parsed_df.filter(~is_valid).select(
                *records_df.columns, "problem"
            ),
        }
        writes = (partial(store, df, output_dir, name) for name, df in tables.items())
        movies_df, quarantine_df = run_concurrently(records_df.sparkSession, writes)
    outcomes_df = movies_df.unionByName(quarantine_df, allowMissingColumns=True)
    return outcomes_df.select("record_id", "problem", *FLAT_MOVIE_SCHEMA.names)


def import_details(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the parsed ``details``; malformed bodies also go to ``quarantine``."""
    outcomes_df = store(get_detail_outcomes(responses_df), output_dir, "details")
    malformed_df = outcomes_df.filter(F.col("outcome") == "unreadable")
    write_parquet(
        malformed_df.select("lookup_id", "id", "body"), output_dir, "quarantine"
    )
    return outcomes_df.drop("body")
