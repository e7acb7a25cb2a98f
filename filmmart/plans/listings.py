"""Extract each crawl's movie entries from landed pages of the popular list.

A crawl reads pages in order from page 1 and stops at the first failure. Pages that landed beyond
that point are not part of a complete list and are discarded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.operators.ordered import OrderedRows
from filmmart.schemas import HTTP_OK, LISTED_MOVIE_SCHEMA

PAGE_KEY = ["crawl_id", "page"]
_PAGES_PER_BLOCK = 4096


def is_valid_page() -> Column:
    """Check for an OK status, a positive page number and a results list, which may be empty."""
    has_results = F.col("results.id").isNotNull()
    return (F.col("http_status") == HTTP_OK) & has_results & (F.col("page") >= 1)


def order_pages(distinct_pages: DataFrame) -> OrderedRows:
    """Order each crawl's pages, using fixed-size blocks regardless of crawl length."""
    block = F.floor(F.col("page") / _PAGES_PER_BLOCK)
    return OrderedRows.by_block(distinct_pages, ["crawl_id"], ["page"], block)


def build_page_ledger(pages: DataFrame) -> DataFrame:
    """Return metadata for each landed page: ``entry_count``, ``is_kept`` and ``entries_before``."""
    page_metadata = pages.select(
        *PAGE_KEY,
        "http_status",
        is_valid_page().alias("is_good"),
        F.coalesce(F.array_size("results.id"), F.lit(0)).alias("entry_count"),
    ).distinct()
    running_totals = order_pages(page_metadata).with_totals_before(
        good_before=F.col("is_good").cast("int"),
        entries_before=F.when(F.col("is_good"), F.col("entry_count")),
    )
    is_retained = F.col("is_good") & (F.col("good_before") + 1 == F.col("page"))
    return running_totals.rows.select(
        *PAGE_KEY,
        "http_status",
        "entry_count",
        "entries_before",
        is_retained.alias("is_kept"),
    )


def get_retained_entries(
    pages: DataFrame,
    fields: Sequence[str] = LISTED_MOVIE_SCHEMA.names,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Return ``fields`` for the entries of retained pages, including duplicates and nulls.

    ``slot`` is an entry's position on its page and ``crawl_seq`` its position in the crawl, both
    1-based. Pass ``ledger`` to reuse an existing :func:`build_page_ledger` result.
    """
    ledger = build_page_ledger(pages) if ledger is None else ledger
    retained_pages = ledger.filter("is_kept").select(*PAGE_KEY, "entries_before")
    entries = _explode_entries(
        _deduplicate_successful_pages(pages, fields).join(retained_pages, PAGE_KEY)
    )
    crawl_seq = (F.col("entries_before") + F.col("slot")).alias("crawl_seq")
    return entries.select(*PAGE_KEY, "slot", crawl_seq, *fields)


def get_landed_entries(
    pages: DataFrame,
    fields: Sequence[str] = LISTED_MOVIE_SCHEMA.names,
    page_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the entries of every successful page, even if other pages in its crawl failed."""
    return _explode_entries(_deduplicate_successful_pages(pages, fields, page_fields))


def estimate_id_frequencies(pages: DataFrame) -> DataFrame:
    """Estimate listings per id from a single-column scan, to identify skewed join keys."""
    return pages.select(F.explode("results.id").alias("id")).groupBy("id").count()


def summarize_crawl_stops(ledger: DataFrame) -> DataFrame:
    """Summarize each crawl's retained and discarded data, stop page and stop reason.

    ``ledger`` is the output of :func:`build_page_ledger`. ``stop_reason`` is null if all of the
    crawl's landed pages were retained.
    """
    is_retained = F.col("is_kept")
    discarded_page = F.when(~is_retained & (F.col("page") >= 1), F.col("page"))
    crawl_stats = ledger.groupBy("crawl_id").agg(
        F.count("*").alias("pages_landed"),
        F.count_if(is_retained).alias("pages_kept"),
        F.sum(F.when(is_retained, F.col("entry_count")).otherwise(0)).alias(
            "entries_kept"
        ),
        F.sum(F.when(is_retained, 0).otherwise(F.col("entry_count"))).alias(
            "entries_lost"
        ),
        F.min(discarded_page).alias("lost_page"),
        F.min_by("http_status", discarded_page).alias("lost_status"),
    )
    stop_page = F.col("pages_kept") + 1
    stop_reason = (
        F.when(F.col("pages_kept") == F.col("pages_landed"), None)
        .when(~stop_page.eqNullSafe(F.col("lost_page")), "missing")
        .when(F.col("lost_status") != HTTP_OK, "http_error")
        .otherwise("unreadable")
    )
    summary = crawl_stats.withColumns(
        {"stop_page": stop_page, "stop_reason": stop_reason}
    )
    return summary.drop("lost_page", "lost_status")


def crawl_health(pages: DataFrame) -> DataFrame:
    """Combine :func:`summarize_crawl_stops` with each crawl's count of distinct retained movies."""
    movie_counts = (
        get_retained_entries(pages, ["id"])
        .groupBy("crawl_id")
        .agg(F.count_distinct("id").alias("n"))
    )
    return (
        summarize_crawl_stops(build_page_ledger(pages))
        .join(movie_counts, "crawl_id", "left")
        .select(
            "crawl_id",
            "pages_landed",
            "pages_kept",
            "entries_kept",
            F.coalesce("n", F.lit(0)).alias("movies_kept"),
            "entries_lost",
            "stop_reason",
        )
    )


def _prune_entry_fields(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Project entries to ``fields``; Spark can't prune fields inside an array across a shuffle."""
    columns = [F.col("results")[name].alias(name) for name in fields]
    return pages.withColumn("results", F.arrays_zip(*columns))


def _deduplicate_successful_pages(
    pages: DataFrame, fields: Sequence[str], page_fields: Sequence[str] = ()
) -> DataFrame:
    successful = _prune_entry_fields(
        pages.filter(F.col("http_status") == HTTP_OK), fields
    )
    return successful.select(*PAGE_KEY, *page_fields, "results").dropDuplicates(
        PAGE_KEY
    )


def _explode_entries(pages: DataFrame) -> DataFrame:
    page_columns = [name for name in pages.columns if name != "results"]
    entries = pages.select(
        *page_columns, F.posexplode("results").alias("index", "entry")
    )
    return entries.select(*page_columns, (F.col("index") + 1).alias("slot"), "entry.*")
