"""Data quality checks and audits for raw rows and stored movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.dates import parse_date
from filmmart.functions.measures import coverage_flags
from filmmart.functions.missing import nan_to_null, replace_blanks_with_null
from filmmart.functions.text import title_key
from filmmart.operators.genres import MatchMode, explode_genres, with_genre_list
from filmmart.operators.lookup_join import join_group_stats
from filmmart.plans.star_schema import KEEP_LATEST, NULL_ID, length_rules
from filmmart.schemas import MOVIE_ATTRIBUTES
from filmmart.session import checkpoint_rows

SAMPLE_TITLES = 5


class ConstraintViolation(ValueError):
    """Raised when a table violates a warehouse constraint."""


def require_no_violations(violations: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any per-rule violation count is nonzero."""
    if failed_rules := sorted(violations.filter(F.col("violations") > 0).collect()):
        raise ConstraintViolation(
            ", ".join(f"{table}.{rule}: {n}" for table, rule, n in failed_rules)
        )


def check_constraints(
    raw: DataFrame, movies: DataFrame, date_keys: DataFrame
) -> DataFrame:
    """Count the raw rows and stored movies that violate each key, date and length constraint."""
    known_dates = date_keys.select("full_date").distinct()
    raw_with_dates = raw.join(
        known_dates, parse_date(F.col("release_date")) == F.col("full_date"), "left"
    )
    unknown_date = (F.col("release_date") != "") & F.col("full_date").isNull()
    raw_violations = count_violations(
        raw_with_dates, "raw_movies", "id", unknown_date=unknown_date, **length_rules()
    )
    return raw_violations.unionByName(
        count_fact_violations(movies, date_keys, "movies", **length_rules())
    )


def count_fact_violations(
    movies: DataFrame, date_keys: DataFrame, table_name: str, **rules: Column
) -> DataFrame:
    """Run :func:`count_violations` on a movie table, adding a foreign key check on ``date_id``."""
    rows = movies.join(date_keys.select("date_id", "full_date"), "date_id", "left")
    unknown_date = F.col("date_id").isNotNull() & F.col("full_date").isNull()
    return count_violations(
        rows, table_name, "movie_id", unknown_date=unknown_date, **rules
    )


def count_violations(
    rows: DataFrame, table_name: str, key: str, **rules: Column
) -> DataFrame:
    """Count null keys, duplicate keys and the rows that violate each of ``rules``."""
    counts = rows.agg(
        F.count_if(F.col(key).isNull()).alias(NULL_ID),
        (F.count(key) - F.count_distinct(key)).alias("repeated_id"),
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    per_rule = counts.unpivot([], counts.columns, "rule_name", "violations")
    return per_rule.select(F.lit(table_name).alias("table_name"), "*")


def summary(raw: DataFrame, order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Return a one-row summary of the raw data: counts, columns, rating range and first titles."""
    first_rows = raw.orderBy(*order).limit(SAMPLE_TITLES)
    titles = first_rows.agg(
        F.sort_array(F.collect_list(F.struct(*order, "title")))["title"]
    ).scalar()
    rating = nan_to_null("vote_average")
    totals = raw.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("movie_count"),
        F.lit(",".join(raw.columns)).alias("column_names"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )
    return totals.withColumn("titles", titles).select(
        *totals.columns,
        *(
            F.get("titles", index).alias(f"title_{index + 1}")
            for index in range(SAMPLE_TITLES)
        ),
    )


def compute_field_coverage(raw: DataFrame) -> DataFrame:
    """Count the rows with each enrichment field populated, before and after deduplication."""
    flags = {"row_count": F.lit(True), **coverage_flags()}
    per_id = raw.groupBy("id").agg(
        *(F.count_if(flag).alias(f"all_{name}") for name, flag in flags.items()),
        *(
            F.min_by(flag, "ingest_seq").alias(f"first_{name}")
            for name, flag in flags.items()
        ),
    )
    has_id = F.col("id").isNotNull()
    all_row_counts = [
        F.coalesce(F.sum(f"all_{name}"), F.lit(0)).alias(name) for name in flags
    ]
    first_row_counts = [
        F.count_if(has_id & F.col(f"first_{name}")).alias(name) for name in flags
    ]
    counts_by_basis = F.array(
        F.struct(F.lit("all_rows").alias("basis"), *all_row_counts),
        F.struct(F.lit("first_rows").alias("basis"), *first_row_counts),
    )
    return per_id.agg(counts_by_basis.alias("bases")).select(F.inline("bases"))


def audit_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Report the data lost by keep-first deduplication for each duplicated movie id."""
    rows = replace_blanks_with_null(
        raw.filter(F.col("id").isNotNull())
    ).withColumnRenamed("id", "movie_id")
    has_budget = F.coalesce(F.col("budget") > 0, F.lit(False))
    loss_metrics = {
        "kept_seq": F.min("ingest_seq"),
        "kept_vote_count": F.min_by("vote_count", "ingest_seq"),
        "newest_vote_count": F.max_by("vote_count", KEEP_LATEST.position),
        "budget_lost": F.bool_or(has_budget) & ~F.min_by(has_budget, "ingest_seq"),
    }
    duplicates = (
        rows.groupBy("movie_id")
        .agg(
            F.count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in loss_metrics.items()),
        )
        .filter(F.col("row_count") > 1)
    )
    variant_counts = (
        rows.select("movie_id", *MOVIE_ATTRIBUTES)
        .distinct()
        .groupBy("movie_id")
        .agg(F.count("*").alias("variant_count"))
    )
    audit = duplicates.join(variant_counts, "movie_id")
    return audit.select("movie_id", "row_count", "variant_count", *loss_metrics)


def audit_genre_matches(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Count substring matches, exact matches and false positives for each genre."""
    movies_with_genres = with_genre_list(
        movies.select("movie_id", "genre_ids"), genres, name="items"
    )
    counts = (
        explode_genres(movies_with_genres, genres, MatchMode.SUBSTRING)
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("substring_count"),
            F.count_if(F.array_contains("items", F.col("genre_id"))).alias(
                "item_count"
            ),
        )
    )
    return (
        genres.join(counts, "genre_id", "left")
        .fillna(0, ["substring_count", "item_count"])
        .withColumn("false_matches", F.col("substring_count") - F.col("item_count"))
    )


def find_duplicate_titles(facts: DataFrame) -> DataFrame:
    """Return movies that share a release year and normalized title with another movie."""
    group_keys = ["release_year", "title_key"]
    keyed_movies = checkpoint_rows(
        facts.filter(F.col("release_date").isNotNull() & (F.trim("title") != ""))
        .select("movie_id", "title", "release_year")
        .withColumn("title_key", title_key(F.col("title")))
    )
    duplicate_groups = (
        keyed_movies.groupBy(group_keys)
        .agg(F.min("movie_id").alias("first_movie_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    duplicates = join_group_stats(
        keyed_movies, duplicate_groups, group_keys, ["movie_id"]
    )
    return duplicates.drop("title_key").withColumnRenamed("count", "group_size")
