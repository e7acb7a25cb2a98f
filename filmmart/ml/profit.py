"""Predict whether a movie will be profitable from its pre-release features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import code_items
from filmmart.functions.measures import has_budget_and_revenue
from filmmart.operators.ordered import OrderedRows

# Budgets below this were entered in thousands or millions and don't reflect the actual amount.
_MIN_VALID_BUDGET = 1000
_MAX_VALID_RUNTIME = 300
_NUM_HASH_FEATURES = 4096


def label_profitability(facts: DataFrame) -> DataFrame:
    """Filter to movies with a release date, budget and revenue, and add a ``profitable`` label."""
    valid_df = facts.filter(
        has_budget_and_revenue() & F.col("release_date").isNotNull()
    )
    return valid_df.withColumn("profitable", F.col("revenue") > F.col("budget"))


def fit_classifier(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on budget, runtime, year, month, language and genres."""
    if training_df.isEmpty():
        raise ValueError("there are no movies with reported money to learn from")
    labelled = _with_features(training_df).withColumn(
        "label", F.col("profitable").cast("double")
    )
    return LogisticRegression(regParam=0.01).fit(labelled)


def predict_profit_probability(
    classifier: LogisticRegressionModel, movies: DataFrame
) -> DataFrame:
    """Add the predicted ``probability`` that each movie's revenue exceeds its budget."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return classifier.transform(_with_features(movies)).select(
        *movies.columns, probability
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return the area under the ROC curve as a single-row DataFrame."""
    class_counts = predictions.groupBy("probability").agg(
        F.count_if("profitable").alias("hits"),
        F.count_if(~F.col("profitable")).alias("losses"),
    )
    ordered = OrderedRows.by_range(class_counts, [], ["probability"])
    mann_whitney_u = F.sum(
        F.col("hits") * (F.col("losses_below") + F.col("losses") / 2)
    )
    auc = F.try_divide(mann_whitney_u, F.sum("hits").cast("double") * F.sum("losses"))
    cumulative_counts = ordered.with_totals_before(losses_below=F.col("losses")).rows
    return cumulative_counts.agg(auc.alias("area_under_roc"))


def _with_features(movies: DataFrame) -> DataFrame:
    """Add the feature vector. Feature hashing needs no vocabulary and handles unseen categories."""
    has_runtime = F.coalesce(
        F.col("runtime").between(1, _MAX_VALID_RUNTIME), F.lit(False)
    )
    categorical_features = F.array(
        F.concat_ws("=", F.lit("month"), "release_month"),
        F.concat_ws("=", F.lit("language"), F.lower(F.trim("original_language"))),
    )
    numeric_features = {
        "log_budget": F.log(F.greatest("budget", F.lit(_MIN_VALID_BUDGET))),
        "has_token_budget": F.col("budget") < _MIN_VALID_BUDGET,
        "minutes": F.when(has_runtime, F.col("runtime")).otherwise(0),
        "has_runtime": has_runtime,
    }
    genres = code_items(F.coalesce("genre_ids", F.lit("")))
    inputs = movies.withColumns(
        {**numeric_features, "traits": F.concat(categorical_features, genres)}
    )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="slots",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "release_year", "slots"], outputCol="features"
    )
    return assembler.transform(hasher.transform(inputs))
