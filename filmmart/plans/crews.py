"""Crew collaboration graphs, built from the latest crew list of each movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.functions.crew import distinct_crew_names, first_director
from filmmart.operators.graphs import connected_components, page_rank
from filmmart.operators.lookup_join import lookup_join
from filmmart.plans.lookups import get_latest_credits, is_successful_response
from filmmart.session import checkpoint_rows


def find_crew_components(credit_responses: DataFrame) -> DataFrame:
    """Assign each person to a connected component of people linked through shared movies.

    The graph uses movies as nodes, with an edge from each of a person's movies to their lowest
    movie id. This needs at most one edge per credit, and none for a person with a single movie.
    """
    credits = checkpoint_rows(
        _get_latest_crews(credit_responses).select(
            "id", F.explode("persons").alias("person_name")
        )
    )
    persons = checkpoint_rows(
        credits.groupBy("person_name").agg(
            F.count("*").alias("count"), F.min("id").alias("node")
        )
    )
    multi_movie_persons = persons.filter(F.col("count") > 1)
    edges = (
        lookup_join(
            credits,
            multi_movie_persons,
            ["person_name"],
            ["id"],
            "inner",
            key_counts=multi_movie_persons,
        )
        .filter(F.col("id") != F.col("node"))
        .select(F.col("id").alias("a"), F.col("node").alias("b"))
    )
    components = connected_components(checkpoint_rows(edges))

    # A movie without edges has no component id, so treat it as its own component.
    isolated_movie = F.when(F.col("component").isNull(), F.col("node")).alias(
        "lone_movie"
    )
    component_key = F.struct("component", isolated_movie)
    members = checkpoint_rows(
        lookup_join(persons, components, ["node"], ["person_name"]).select(
            "person_name",
            F.col("count").alias("movie_count"),
            component_key.alias("circle"),
        )
    )
    component_stats = members.groupBy("circle").agg(
        F.min("person_name").alias("circle_name"), F.count("*").alias("circle_size")
    )
    return lookup_join(
        members, component_stats, ["circle"], ["person_name"], "inner"
    ).drop("circle")


def compute_influence(
    credit_responses: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the graph that links each movie's director to its crew members."""
    edges = (
        _get_latest_crews(credit_responses)
        .filter(F.col("director") != "")
        .select(F.col("director").alias("a"), F.explode("persons").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "person_name", "partner_count", "influence"
    )


def _get_latest_crews(credit_responses: DataFrame) -> DataFrame:
    crew = F.col("crew")
    successful = credit_responses.filter(is_successful_response())
    return get_latest_credits(
        successful, persons=distinct_crew_names(crew), director=first_director(crew)
    )
