"""Expressions over a crew array of ``name`` and ``job`` structs in credit order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECTOR_JOB = "Director"


def filter_directors(crew: Column | str) -> Column:
    """Return entries whose job is exactly ``Director``; ``Art Director`` does not match."""
    return F.filter(crew, lambda entry: entry["job"] == DIRECTOR_JOB)


def first_director(crew: Column | str) -> Column:
    """Return the first director's name unchanged, or null if there is no director."""
    return F.get(filter_directors(crew), 0)["name"]


def distinct_crew_names(crew: Column) -> Column:
    """Return the distinct crew names, excluding nulls and empty strings."""
    return F.array_distinct(F.filter(crew["name"], lambda name: name != ""))
