"""A many-to-one join that salts hot keys to distribute them across tasks.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. A
lookup table is usually an aggregate on the join key and doesn't qualify, so skew is handled here.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.operators.broadcasts import fits_broadcast
from filmmart.session import checkpoint_rows

ROWS_PER_SALT = 10_000
MAX_SALTS = 4096
# Caps the broadcast size. Any further key has at most 1/10,000 of the rows and is left unsalted.
MAX_SALTED_KEYS = 10_000


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``ROWS_PER_SALT``, capped to fit in a broadcast."""
    hot_keys = key_counts.filter(F.col("count") > ROWS_PER_SALT)
    return hot_keys.orderBy(F.desc("count"), *keys).limit(MAX_SALTED_KEYS)


def get_salt_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return F.least(F.ceil(row_count / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast("int")


def assign_salt(salt_count: Column, spread_by: Sequence[str]) -> Column:
    """Return a row's salt bucket. Hashing keeps it deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), salt_count).cast("int")


def explode_salts(salt_count: Column) -> Column:
    """Return a generator column that replicates a row once per salt bucket."""
    return F.explode(F.sequence(F.lit(0), salt_count - 1))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, salting hot keys. ``how`` is ``left`` or ``inner``.

    ``spread_by`` names the columns of ``df`` to hash for the salt; they should vary within a key.
    Passing ``key_counts`` (one row per key, with ``count``) saves a pass over ``df`` when the
    caller has a cheaper source of key frequencies. It only affects salting and may be approximate.
    """
    keys = list(keys)
    counts = df.groupBy(keys).count() if key_counts is None else key_counts
    hot_keys = find_hot_keys(counts, keys).select(
        *keys, get_salt_count(F.col("count")).alias("_salts")
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    row_salt = assign_salt(
        F.when(has_null_key, MAX_SALTS).otherwise(salt_count), spread_by
    )

    salted_df, replicated_lookup = (
        side.join(F.broadcast(hot_keys), keys, "left").select(
            *side.columns, salt.alias("_salt")
        )
        for side, salt in ((df, row_salt), (lookup, explode_salts(salt_count)))
    )
    lookup_cols = [name for name in lookup.columns if name not in keys]
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).select(
        *df.columns, *lookup_cols
    )


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to ``group_stats``, which must include each group's ``count``.

    The statistics are computed eagerly to measure their size. If small enough, they are broadcast
    to avoid shuffling ``df``; otherwise the join is salted based on their counts.
    """
    group_stats = checkpoint_rows(group_stats)
    if fits_broadcast(group_stats):
        stat_cols = [name for name in group_stats.columns if name not in keys]
        return df.join(F.broadcast(group_stats), list(keys)).select(
            *df.columns, *stat_cols
        )
    return lookup_join(
        df, group_stats, keys, spread_by, "inner", key_counts=group_stats
    )
