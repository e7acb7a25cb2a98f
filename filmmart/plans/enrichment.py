"""Enrich listed movies with runtime, financials, status, tagline and director from lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.operators.lookup_join import lookup_join
from filmmart.operators.ordered import OrderedRows
from filmmart.plans.listings import (
    PAGE_KEY,
    estimate_id_frequencies,
    get_retained_entries,
    get_landed_entries,
)
from filmmart.plans.lookups import (
    get_latest_details,
    get_latest_directors,
    is_successful_response,
    with_details,
)
from filmmart.schemas import LISTED_MOVIE_SCHEMA, MOVIE_DETAILS_SCHEMA

ENTRY_KEY = [*PAGE_KEY, "slot"]
LOOKUP_COLUMNS = [*MOVIE_DETAILS_SCHEMA.names, "director"]
# Number of movies per crawl covered by the lookup service's standard quota.
DEFAULT_QUOTA = 400


def enrich_entries(
    pages: DataFrame,
    detail_responses: DataFrame,
    credit_responses: DataFrame,
    fields: Sequence[str] = LISTED_MOVIE_SCHEMA.names,
    quota: int | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Left join each retained entry to the latest lookup results for its movie.

    If ``quota`` is set, only the first ``quota`` entries of each crawl are marked ``within_quota``
    and enriched.
    """
    latest_lookups = get_latest_details(
        detail_responses.filter(is_successful_response())
    ).join(get_latest_directors(credit_responses), "id", "full")
    entries = get_retained_entries(pages, fields, ledger)
    enriched = lookup_join(
        entries,
        latest_lookups,
        ["id"],
        ENTRY_KEY,
        key_counts=estimate_id_frequencies(pages),
    )
    within_quota = F.lit(True) if quota is None else F.col("crawl_seq") <= quota
    return enriched.select(
        *entries.columns,
        within_quota.alias("within_quota"),
        *(F.when(within_quota, F.col(name)).alias(name) for name in LOOKUP_COLUMNS),
    )


def join_financials_as_of_listing(
    pages: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """As-of join each landed entry to the budget and revenue known when its page was fetched.

    Entries and responses are unioned into one timeline per movie, and the latest response is
    forward-filled. Joining on id would pair every listing of a movie with every response for it.
    """
    entries = get_landed_entries(pages, ["id"], page_fields=["fetched_at"])
    financials = F.struct("lookup_id", "details.budget", "details.revenue")
    financial_history = (
        with_details(detail_responses.filter(is_successful_response()))
        .groupBy("id", "fetched_at")
        .agg(F.max(F.when(F.col("details").isNotNull(), financials)).alias("answer"))
    )
    timeline = entries.unionByName(financial_history, allowMissingColumns=True)
    ids = pages.select(F.explode("results.id").alias("id")).union(
        detail_responses.select("id")
    )
    key_counts = ids.groupBy("id").count()
    # Responses have a null entry key and nulls sort first, so they precede entries on a time tie.
    ordered = OrderedRows.splitting_hot_keys(
        timeline, "id", ["fetched_at", *ENTRY_KEY], key_counts
    )
    return (
        ordered.with_last_before("known", F.col("answer"))
        .rows.filter(F.col("slot").isNotNull())
        .select(*ENTRY_KEY, "id", "known.*")
    )
