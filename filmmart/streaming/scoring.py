"""Score planned movies as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from filmmart.ml.forest import RatingModel
from filmmart.schemas import BIGINT, DOUBLE, TABLE_SCHEMAS, TEXT, struct_of
from filmmart.streaming.job import StreamJob

_SCORE_SCHEMA = struct_of(plan_id=BIGINT, title=TEXT, predicted_rating=DOUBLE)


class PlanScoringJob(StreamJob):
    """Append the predicted rating of every planned movie to ``scores``."""

    inputs = {"planned_movies": TABLE_SCHEMAS["planned_movies"]}

    def __init__(self, spark: SparkSession, folder: str, model: RatingModel) -> None:
        super().__init__(spark, folder)
        self.model = model

    def writer(self, planned_movies: DataFrame) -> DataStreamWriter:
        return self._appending(self.model.score_plans(planned_movies), "scores")

    def result(self) -> DataFrame:
        return self._appended("scores", _SCORE_SCHEMA)
