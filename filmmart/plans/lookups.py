"""Parse and deduplicate details and credits responses. A higher ``lookup_id`` is more recent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.crew import filter_directors, first_director
from filmmart.functions.json_text import with_json_object
from filmmart.plans.listings import get_landed_entries
from filmmart.schemas import HTTP_OK, MOVIE_DETAILS_SCHEMA

ENDPOINTS = ["details", "credits"]


def is_successful_response() -> Column:
    """Check whether a response has an OK status, regardless of its payload."""
    return F.col("http_status") == HTTP_OK


def with_details(detail_responses: DataFrame) -> DataFrame:
    """Add the parsed ``details`` struct, which is null for failed or malformed responses."""
    body = F.when(is_successful_response(), F.col("body"))
    return with_json_object(detail_responses, "details", body, MOVIE_DETAILS_SCHEMA)


def get_detail_outcomes(detail_responses: DataFrame) -> DataFrame:
    """Return distinct lookups with their ``outcome`` and fields, plus ``body`` if malformed."""
    is_malformed = is_successful_response() & F.col("details").isNull()
    outcome = (
        F.when(~is_successful_response(), "http_error")
        .when(is_malformed, "unreadable")
        .otherwise("ok")
    )
    return (
        with_details(detail_responses)
        .select(
            "lookup_id",
            "id",
            outcome.alias("outcome"),
            "details.*",
            F.when(is_malformed, F.col("body")).alias("body"),
        )
        .distinct()
    )


def get_latest_details(detail_responses: DataFrame) -> DataFrame:
    """Return the fields of each movie's latest valid response, or nulls if it has none."""
    latest_details = _newest(F.col("details"), among=F.col("details").isNotNull())
    return (
        with_details(detail_responses)
        .groupBy("id")
        .agg(latest_details)
        .select("id", "newest.*")
    )


def get_latest_credits(credit_responses: DataFrame, **fields: Column) -> DataFrame:
    """Return ``fields`` from each movie's latest successful response, or nulls if it has none.

    The fields are computed before aggregating, to avoid shuffling large crew arrays.
    """
    payload = F.struct(*(value.alias(name) for name, value in fields.items()))
    projected = credit_responses.select(
        "id", "lookup_id", "http_status", payload.alias("answer")
    )
    return (
        projected.groupBy("id")
        .agg(_newest(F.col("answer"), is_successful_response()))
        .select("id", "newest.*")
    )


def get_latest_directors(credit_responses: DataFrame) -> DataFrame:
    """Return the latest ``director`` for each movie with a successful response."""
    return get_latest_credits(
        credit_responses.filter(is_successful_response()),
        director=first_director("crew"),
    )


def director_credits(credit_responses: DataFrame) -> DataFrame:
    """Return each movie's director with the source ``lookup_id`` and director and crew counts."""
    return get_latest_credits(
        credit_responses,
        lookup_id=F.col("lookup_id"),
        director=first_director("crew"),
        director_entries=F.array_size(filter_directors("crew")),
        crew_size=F.array_size("crew"),
    ).fillna(0, ["director_entries", "crew_size"])


def build_response_log(
    detail_responses: DataFrame, credit_responses: DataFrame
) -> DataFrame:
    """Union the responses of both endpoints without their payloads, preserving duplicates."""
    metadata_columns = ["lookup_id", "id", "fetched_at", "http_status"]
    details, credits = (
        responses.select(F.lit(endpoint).alias("endpoint"), *metadata_columns)
        for endpoint, responses in zip(ENDPOINTS, (detail_responses, credit_responses))
    )
    return details.unionByName(credits)


def find_pending_lookups(
    pages: DataFrame, detail_responses: DataFrame, credit_responses: DataFrame
) -> DataFrame:
    """Return each listed movie and endpoint lacking a successful response, with attempt stats."""
    required_lookups = (
        get_landed_entries(pages, ["id"])
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("times_listed"))
        .withColumn("endpoint", F.explode(F.lit(ENDPOINTS)))
    )
    attempt_stats = (
        build_response_log(detail_responses, credit_responses)
        .groupBy("id", "endpoint")
        .agg(
            F.count_distinct("lookup_id").alias("attempts"),
            F.max_by("http_status", "lookup_id").alias("last_http_status"),
            F.bool_or(is_successful_response()).alias("is_answered"),
        )
    )
    return (
        required_lookups.join(attempt_stats, ["id", "endpoint"], "left")
        .fillna({"attempts": 0, "is_answered": False})
        .filter(~F.col("is_answered"))
        .select("id", "endpoint", "times_listed", "attempts", "last_http_status")
    )


def _newest(value: Column, among: Column) -> Column:
    return F.max_by(value, F.when(among, F.col("lookup_id"))).alias("newest")
