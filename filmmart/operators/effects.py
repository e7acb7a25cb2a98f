"""Two-way fixed effects regression for many members and a small number of periods."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.session import checkpoint_rows


def fit_member_effects(
    df: DataFrame, member_col: str, year_col: str, value_col: str, l2_penalty: float
) -> DataFrame:
    """Fit ``value = mean + member effect + year effect`` with an exact ridge regression solver.

    Returns each member with its ``row_count`` and ``adjusted``, the mean plus its effect.

    Given the year effects, each member effect has a closed form. Substituting it leaves one
    equation per year, which Spark aggregates in a single pass. The data collected and solved on
    the driver is therefore bounded by the number of years, regardless of the number of members.
    """
    member_years = df.groupBy(member_col, F.col(year_col).alias("year")).agg(
        F.count("*").alias("count"), F.sum(value_col).alias("total")
    )
    member_stats = checkpoint_rows(
        member_years.groupBy(member_col).agg(
            F.sum("count").alias("row_count"),
            F.sum("total").alias("member_total"),
            F.collect_list(F.struct("year", "count", "total")).alias("cells"),
        )
    )
    mean = (
        member_stats.agg(F.sum("member_total") / F.sum("row_count")).first()[0] or 0.0
    )
    member_stats = member_stats.withColumns(
        {
            "damped_count": F.col("row_count") + float(l2_penalty),
            "surplus": F.col("member_total") - mean * F.col("row_count"),
        }
    )

    years, year_effects = _solve_year_effects(member_stats, mean, l2_penalty)
    effect_by_year = F.map_from_arrays(F.lit(years), F.lit(year_effects)).cast(
        "map<int, double>"
    )
    year_contribution = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["count"] * effect_by_year[cell["year"]],
    )
    member_effect = (F.col("surplus") - year_contribution) / F.col("damped_count")
    return member_stats.select(
        member_col, "row_count", (mean + member_effect).alias("adjusted")
    )


def _solve_year_effects(
    member_stats: DataFrame, mean: float, l2_penalty: float
) -> tuple[list[int], list[float]]:
    member_effect = F.col("surplus") / F.col("damped_count")
    residual = F.col("total") - F.col("count") * (mean + member_effect)
    year_stats = sorted(
        member_stats.select("surplus", "damped_count", F.inline("cells"))
        .groupBy("year")
        .agg(F.sum("count"), F.sum(residual))
        .collect()
    )
    if not year_stats:
        return [], []
    years, counts, rhs = map(np.array, zip(*year_stats))

    gram_entries = _compute_year_gram_matrix(member_stats).toArrow()
    row_idx, col_idx = (
        np.searchsorted(years, gram_entries[name]) for name in ("first", "second")
    )
    normal_matrix = np.diag(counts + float(l2_penalty))
    normal_matrix[row_idx, col_idx] -= gram_entries["overlap"].to_numpy()
    return years.tolist(), np.linalg.solve(normal_matrix, rhs).tolist()


def _compute_year_gram_matrix(member_stats: DataFrame) -> DataFrame:
    """Compute the weighted Gram matrix that measures member overlap for each pair of years."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"].flatten()
            years, year_idx = np.unique(
                cells.field("year").to_numpy(), return_inverse=True
            )
            counts = np.zeros((batch.num_rows, len(years)))
            counts[batch["cells"].value_parent_indices(), year_idx] = cells.field(
                "count"
            )
            gram = counts.T @ (counts / batch["damped_count"].to_numpy()[:, None])
            row_idx, col_idx = gram.nonzero()
            yield pa.record_batch(
                {
                    "first": years[row_idx],
                    "second": years[col_idx],
                    "part": gram[row_idx, col_idx],
                }
            )

    return (
        member_stats.select("cells", "damped_count")
        .mapInArrow(compute_partial_gram, "first int, second int, part double")
        .groupBy("first", "second")
        .agg(F.sum("part").alias("overlap"))
    )
