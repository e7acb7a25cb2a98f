"""Resolve director identities across spelling variants of the credited name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.text import name_key
from filmmart.operators.lookup_join import lookup_join
from filmmart.operators.top_k import top_k
from filmmart.plans.reports import director_sort_order, get_established_directors
from filmmart.session import checkpoint_rows

# A name that reappears after a longer gap is treated as a different person.
MAX_CAREER_GAP_YEARS = 30
# A name in continuous use for longer than this is treated as shared, e.g. a pseudonym.
MAX_CAREER_YEARS = 70

_UNDATED_SENTINEL = 2**31 - 1
_CREDIT_KEY = ["director", "year"]
_PERSON_KEY = ["name_key", "career"]


def resolve_director_persons(facts: DataFrame) -> DataFrame:
    """Return each movie that has a director, with the person that the name resolves to.

    Spellings with the same :func:`~filmmart.functions.text.name_key` count as one name. Its movies
    are split into careers at each long gap, and each career is treated as one person. Undated
    movies are assigned to the name's career with the most movies.

    ``person_id`` is the person's lowest movie id and ``person_name`` their most frequent spelling.
    ``namesakes`` counts other people with the same name. ``is_shared_name`` flags a career that is
    too long for one person but cannot be split using the catalogue data.
    """
    credits = facts.filter(F.col("director").rlike(r"[^\p{P}\p{Z}\s]")).select(
        "movie_id",
        "director",
        F.coalesce("release_year", F.lit(_UNDATED_SENTINEL)).alias("year"),
    )
    credit_stats = (
        credits.groupBy(_CREDIT_KEY)
        .agg(F.count("*").alias("count"), F.min("movie_id").alias("first_movie_id"))
        .withColumn("name_key", name_key(F.col("director")))
    )
    persons = checkpoint_rows(_careers_to_persons(_with_career(credit_stats)))
    resolved = lookup_join(
        credits, persons, _CREDIT_KEY, ["movie_id"], "inner", key_counts=persons
    )
    return resolved.drop("year", "count")


def get_top_persons(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top directors by resolved person rather than spelling, excluding shared names."""
    persons = resolve_director_persons(facts).filter(~F.col("is_shared_name"))
    resolved_facts = facts.drop("director").join(
        persons.select("movie_id", "person_id", F.col("person_name").alias("director")),
        "movie_id",
    )
    order_by = [*director_sort_order(), F.asc("person_id")]
    return top_k(get_established_directors(resolved_facts, "person_id"), order_by, k)


def _with_career(credit_stats: DataFrame) -> DataFrame:
    """Number each name's careers from 0. Windows run on (spelling, year) aggregates, not movies."""
    name_window = Window.partitionBy("name_key")
    ordered_window = name_window.orderBy("year")
    is_dated = F.col("year") != _UNDATED_SENTINEL
    gap_years = F.col("year") - F.lag("year").over(ordered_window)
    dated_movie_count = F.sum(F.when(is_dated, F.col("count"))).over(
        Window.partitionBy(_PERSON_KEY)
    )
    largest_career = F.max_by("career", F.struct("dated_movies", "career")).over(
        name_window
    )
    return (
        credit_stats.withColumn(
            "after_break", F.when(is_dated, gap_years > MAX_CAREER_GAP_YEARS)
        )
        .withColumn("career", F.count_if("after_break").over(ordered_window))
        .withColumn("dated_movies", dated_movie_count)
        .withColumn(
            "career", F.when(is_dated, F.col("career")).otherwise(largest_career)
        )
        .withColumn("namesakes", F.max("career").over(name_window))
    )


def _careers_to_persons(careers: DataFrame) -> DataFrame:
    person_window = Window.partitionBy(_PERSON_KEY)
    spelling_window = Window.partitionBy(*_PERSON_KEY, "spelling")
    is_first_use = F.col("first_movie_id") == F.min("first_movie_id").over(
        spelling_window
    )
    known_year = F.nullif("year", F.lit(_UNDATED_SENTINEL))
    first_year = F.min(known_year).over(person_window)
    last_year = F.max(known_year).over(person_window)
    exceeds_max_career = F.coalesce(
        last_year - first_year > MAX_CAREER_YEARS, F.lit(False)
    )
    return (
        careers.withColumn(
            "spelling", F.trim(F.regexp_replace("director", r"\s+", " "))
        )
        .withColumns(
            {"uses": F.sum("count").over(spelling_window), "is_first_use": is_first_use}
        )
        .select(
            *_CREDIT_KEY,
            "count",
            F.min("first_movie_id").over(person_window).alias("person_id"),
            F.min_by("spelling", F.struct(-F.col("uses"), "spelling"))
            .over(person_window)
            .alias("person_name"),
            F.count_if("is_first_use").over(person_window).alias("spellings"),
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            "namesakes",
            exceeds_max_career.alias("is_shared_name"),
        )
    )
