"""Feature drift and partial dependence diagnostics for the rating model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.categories import budget_category
from filmmart.functions.measures import movie_count
from filmmart.functions.missing import nan_to_null
from filmmart.ml.features import CATEGORICAL, LABEL, NUMERIC, training_rows
from filmmart.ml.forest import DEFAULT_FOREST, PREDICTION, ForestSettings, RatingModel
from filmmart.operators.dedup import sum_per_key
from filmmart.operators.ordered import OrderedRows
from filmmart.sources.tables import from_records

_FEATURE_VALUE_KEY = ["feature", "feature_value"]
_EFFECT_SCHEMA = "feature string, percent int, feature_value double, movie_count long, avg_prediction double"


def compute_feature_drift(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """Measure the drift of each feature between the training data and the planned movies.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric features and the total variation
    distance for categorical ones. ``unseen_count`` counts the plans outside the training range or
    categories. Both are null if either dataset is empty.
    """
    training_df = training_rows(facts)
    movie_total = training_df.count()
    plan_total = plans.count()
    features = from_records(
        facts.sparkSession, zip(NUMERIC + CATEGORICAL), "feature string"
    )
    tagged_dfs = [
        df.select(
            *NUMERIC,
            *CATEGORICAL,
            F.lit(flag).alias("movies"),
            F.lit(1 - flag).alias("plans"),
        )
        for df, flag in ((training_df, 1), (plans, 0))
    ]
    combined = tagged_dfs[0].unionByName(tagged_dfs[1])
    count_cols = ["movies", "plans"]

    def abs_share_diff(num_movies: Column, num_plans: Column) -> Column:
        movie_share = F.try_divide(num_movies, F.lit(movie_total))
        return F.abs(movie_share - F.try_divide(num_plans, F.lit(plan_total)))

    cum_movies, cum_plans = (
        F.col(f"{name}_before") + F.col(name) for name in count_cols
    )
    is_out_of_range = (cum_movies == 0) | (F.col("movies_before") == movie_total)
    numeric_drift = (
        _compute_cumulative_counts(combined, NUMERIC, count_cols)
        .groupBy("feature")
        .agg(
            F.max(abs_share_diff(cum_movies, cum_plans)),
            F.sum(F.col("plans") * is_out_of_range.cast("int")),
        )
    )

    value_counts = sum_per_key(
        combined.unpivot(count_cols, list(CATEGORICAL), *_FEATURE_VALUE_KEY),
        _FEATURE_VALUE_KEY,
    )
    categorical_drift = value_counts.groupBy("feature").agg(
        F.sum(abs_share_diff(*map(F.col, count_cols))) / 2,
        F.sum(F.col("plans") * (F.col("movies") == 0).cast("int")),
    )
    drift = (
        numeric_drift.union(categorical_drift)
        .toDF("feature", "distance", "unseen_count")
        .dropna()
    )
    totals = {"movie_count": movie_total, "plan_count": plan_total}
    feature_totals = features.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in totals.items()}
    )
    return feature_totals.join(drift, "feature", "left")


def compute_partial_dependence(
    facts: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute the mean prediction over all movies with one numeric feature fixed at each percentile.
    The budget category is derived from the budget. The result is empty if there are no movies.
    """
    spark = facts.sparkSession
    training_df = training_rows(facts)
    row_count, min_label, max_label = training_df.agg(
        F.count("*"), F.min(LABEL), F.max(LABEL)
    ).first()
    if not row_count:
        return from_records(spark, [], _EFFECT_SCHEMA)
    rank = F.expr(f"(percent * {row_count}L + 99) DIV 100")
    grid = (
        _compute_cumulative_counts(
            training_df.withColumn("movies", F.lit(1)), settings.numeric, ["movies"]
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter((rank - F.col("movies_before")).between(1, F.col("movies")))
        .select(*_FEATURE_VALUE_KEY, "percent")
    )
    grid_points = grid.withColumn(
        "category", budget_category(F.col("feature_value"))
    ).collect()

    variants = [
        {feature: value}
        | ({"budget_category": category} if feature == "budget" else {})
        for feature, value, _, category in grid_points
    ]
    categorized = training_df.withColumn(
        "budget_category", budget_category(F.col("budget"))
    )
    mean_predictions = RatingModel.fit(training_df, settings).mean_predictions(
        categorized, variants
    )
    clipped_prediction = F.least(
        F.greatest(PREDICTION, F.lit(min_label)), F.lit(max_label)
    )
    indexed_grid = from_records(
        spark,
        [(index, *point[:3]) for index, point in enumerate(grid_points)],
        "variant long, feature string, feature_value double, percent int",
    )
    effects = indexed_grid.join(mean_predictions, "variant").withColumn(
        "avg_prediction", clipped_prediction
    )
    return effects.select(
        "feature", "percent", "feature_value", "movie_count", "avg_prediction"
    )


def _compute_cumulative_counts(
    df: DataFrame, numeric_cols: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Sum counts per feature value (missing as 0) and add running totals over the lower values."""
    imputed_cols = {
        name: F.zeroifnull(nan_to_null(F.col(name).cast("double")))
        for name in numeric_cols
    }
    value_counts = sum_per_key(
        df.withColumns(imputed_cols).unpivot(
            count_cols, list(numeric_cols), *_FEATURE_VALUE_KEY
        ),
        _FEATURE_VALUE_KEY,
    )
    ordered = OrderedRows.by_range(value_counts, ["feature"], ["feature_value"])
    return ordered.with_totals_before(
        **{f"{name}_before": F.col(name) for name in count_cols}
    ).rows
