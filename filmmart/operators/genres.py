"""Resolve the comma-separated ``genre_ids`` of movies against the genre table."""

from collections.abc import Collection
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import code_fragments, code_items
from filmmart.operators.lookup_join import lookup_join

# Genre tables up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_GENRES = 200


class MatchMode(Enum):
    """How a genre code is matched against ``genre_ids``."""

    ITEM = "item"
    """Match a whole comma-separated item. This is the correct interpretation of the codes."""

    SUBSTRING = "substring"
    """Match any substring, so 128 also matches 12 and 28. Used by the standard reports."""


def with_genre_list(
    movies: DataFrame,
    genres: DataFrame,
    mode: MatchMode = MatchMode.ITEM,
    name: str = "genre_list",
) -> DataFrame:
    """Add a non-null array of each movie's distinct known genre ids.

    ``MatchMode.ITEM`` preserves the input order. When the genre table is inlined this is a plain
    projection, so a subsequent aggregation by genre shuffles only a few rows per task.
    """
    return _with_genre_array(movies, genres, _collect_inline_names(genres), mode, name)


def explode_genres(
    movies: DataFrame,
    genres: DataFrame,
    mode: MatchMode = MatchMode.ITEM,
    with_overall: bool = False,
) -> DataFrame:
    """Return one row per movie and genre, with the genre's id, name and 1-based ``genre_order``.

    ``genre_count`` is the movie's number of genres. ``with_overall`` adds a row with a null genre
    for every movie, so one aggregation can produce both per-genre and overall results.
    """
    names_by_id = _collect_inline_names(genres)
    ids = F.col("genre_list")
    ids_to_explode = (
        F.array_append(ids, F.lit(None).cast("bigint")) if with_overall else ids
    )
    # posexplode_outer stops Spark from evaluating the match again to filter out empty arrays.
    movie_genres = _with_genre_array(
        movies, genres, names_by_id, mode, "genre_list"
    ).select(
        *movies.columns,
        F.size(ids).alias("genre_count"),
        F.posexplode_outer(ids_to_explode).alias("genre_order", "genre_id"),
    )
    movie_genres = movie_genres.withColumn("genre_order", F.col("genre_order") + 1)
    if not with_overall:
        movie_genres = movie_genres.filter(F.col("genre_id").isNotNull())
    if not names_by_id:
        return movie_genres.join(genres, "genre_id", "left")
    name_map = F.map_from_arrays(
        F.lit(list(names_by_id)), F.lit(list(names_by_id.values()))
    )
    return movie_genres.withColumn(
        "genre_name", name_map.cast("map<bigint, string>")[F.col("genre_id")]
    )


def _collect_inline_names(genres: DataFrame) -> dict[int, str]:
    """Collect genre names by id, or return an empty dict if there are too many to inline."""
    genre_rows = genres.select("genre_id", "genre_name").take(MAX_INLINE_GENRES + 1)
    return dict(sorted(genre_rows)) if len(genre_rows) <= MAX_INLINE_GENRES else {}


def _with_genre_array(
    movies: DataFrame,
    genres: DataFrame,
    inline_ids: Collection[int],
    mode: MatchMode,
    name: str,
) -> DataFrame:
    if inline_ids:
        enriched = movies.withColumn(
            name, _match_genre_ids(inline_ids, mode).cast("array<bigint>")
        )
    else:
        lookup = _build_genre_lookup(movies, genres, mode).toDF("genre_ids", name)
        enriched = lookup_join(movies, lookup, ["genre_ids"], spread_by=["movie_id"])
    return enriched.withColumn(name, F.coalesce(name, F.array().cast("array<bigint>")))


def _match_genre_ids(codes: Collection[int], mode: MatchMode) -> Column:
    if mode is MatchMode.ITEM:
        return code_items("genre_ids", "|".join(map(str, codes)))
    sentinel = min(codes) - 1
    match_exprs = ", ".join(
        f"if(contains(genre_ids, '{code}'), {code}, {sentinel})" for code in codes
    )
    return F.expr(f"array_remove(array({match_exprs}), {sentinel})")


def _build_genre_lookup(
    movies: DataFrame, genres: DataFrame, mode: MatchMode
) -> DataFrame:
    """Map each distinct ``genre_ids`` string to its known ids. Its length bounds the array size."""
    extract_codes = code_items if mode is MatchMode.ITEM else code_fragments
    return (
        movies.select("genre_ids")
        .distinct()
        .select(
            "genre_ids", F.posexplode(extract_codes("genre_ids")).alias("place", "code")
        )
        .join(genres, F.col("code") == F.col("genre_id").cast("string"))
        .groupBy("genre_ids")
        .agg(F.sort_array(F.collect_list(F.struct("place", "genre_id")))["genre_id"])
    )
