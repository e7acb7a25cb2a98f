"""Entity resolution for director credits, based on the credited name and the crew.

Names alone are unreliable: they can be misspelled or shared by several people. Directors tend to
work with regular collaborators, so two credits join the same cluster (``team``) if their names
differ by at most one typo and they share a regular collaborator. Different people with the same
name end up in separate clusters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.missing import empty_to_null, all_not_null
from filmmart.functions.text import name_key
from filmmart.operators.graphs import connected_components
from filmmart.operators.lookup_join import join_group_stats, lookup_join
from filmmart.session import checkpoint_rows

# Minimum share of a crew member's credits with one director to count as a regular collaborator.
MIN_COLLABORATOR_SHARE = 0.25
# Below this range, a one-letter edit gives a different name. Longer strings are not real names.
_FUZZY_NAME_LENGTH_RANGE = (8, 60)
# A collaborator's director names are compared in one row. Above this count, they are bucketed.
NAMES_PER_PART = 200


def resolve_credit_persons(credits: DataFrame) -> DataFrame:
    """Return each named credit with ``person_id`` (the person's lowest credit id),
    ``person_name`` (their most frequent spelling) and the match type in ``evidence``.

    Clustered credits match by ``crew``. Other credits match by ``name``: they join the cluster
    with the majority of that name's clustered credits, or are grouped together if the name has no
    cluster. If no cluster has a majority, as with a shared pseudonym, the credit is left unmerged
    and marked ``ambiguous``.
    """
    without_initials = F.regexp_replace(
        name_key(F.col("credited_name")), r"(?<= )\p{L} | ", ""
    )
    named_credits = checkpoint_rows(
        credits.withColumn("name", empty_to_null(without_initials))
    )
    named_credits = named_credits.filter(all_not_null("name"))
    clusters = connected_components(_link_by_shared_collaborators(named_credits)).toDF(
        "credit_id", "team"
    )
    clustered_credits = checkpoint_rows(
        named_credits.drop("crew_names").join(clusters, "credit_id", "left")
    )

    cluster_sizes = clustered_credits.groupBy("name", "team").agg(
        F.count("*").alias("all"), F.count("team").alias("n")
    )
    name_stats = cluster_sizes.groupBy("name").agg(
        F.sum("all").alias("count"),
        F.max(F.struct("n", "team")).alias("leading"),
        F.sum("n").alias("in_teams"),
    )
    is_unambiguous = (F.col("in_teams") == 0) | (
        2 * F.col("leading.n") > F.col("in_teams")
    )
    evidence = (
        F.when(all_not_null("team"), "crew")
        .when(is_unambiguous, "name")
        .otherwise("ambiguous")
    )
    cluster_id = F.coalesce("team", F.when(is_unambiguous, F.col("leading.team"))).cast(
        "string"
    )
    person_key = F.coalesce(
        cluster_id,
        F.concat_ws(" ", "name", F.when(~is_unambiguous, F.col("credit_id"))),
    )
    resolved = join_group_stats(
        clustered_credits, name_stats, ["name"], ["credit_id"]
    ).select(
        "credit_id",
        "movie_id",
        "credited_name",
        person_key.alias("person"),
        evidence.alias("evidence"),
    )

    spellings = resolved.groupBy("person", "credited_name").agg(
        F.count("*").alias("uses"), F.min("credit_id").alias("first")
    )
    persons = spellings.groupBy("person").agg(
        F.sum("uses").alias("count"),
        F.min("first").alias("person_id"),
        F.min_by("credited_name", F.struct(-F.col("uses"), "first")).alias(
            "person_name"
        ),
    )
    return join_group_stats(resolved, persons, ["person"], ["credit_id"]).drop(
        "person", "count"
    )


def _link_by_shared_collaborators(named_credits: DataFrame) -> DataFrame:
    """Return edges connecting credits that have similar names and share a regular collaborator."""
    credit_members = named_credits.select(
        "name", F.explode("crew_names").alias("member"), F.col("credit_id").alias("a")
    ).filter(F.trim("member") != "")
    first_credits = checkpoint_rows(
        credit_members.groupBy("name", "member").agg(
            F.min("a").alias("b"), F.count("*").alias("count")
        )
    )
    member_stats = first_credits.groupBy("member").agg(
        F.max("count").alias("most"),
        F.sum("count").alias("total"),
        F.count("*").alias("count"),
    )
    # A crew member with a single credit cannot produce an edge.
    collaborators = member_stats.filter(
        F.col("most") >= MIN_COLLABORATOR_SHARE * F.col("total")
    ).filter("total > 1")
    pair_counts = first_credits.withColumnRenamed("count", "uses")
    collaborations = checkpoint_rows(
        join_group_stats(
            pair_counts, collaborators["member", "count"], ["member"], ["name"]
        )
    )
    repeated_pairs = collaborations.filter("uses > 1").select("name", "member", "b")
    exact_edges = lookup_join(
        credit_members,
        repeated_pairs,
        ["name", "member"],
        ["a"],
        "inner",
        key_counts=first_credits,
    )
    fuzzy_edges = _link_similar_names(collaborations.filter("count > 1"))
    return checkpoint_rows(
        exact_edges["a", "b"].union(fuzzy_edges).filter("a <> b").distinct()
    )


def _link_similar_names(collaborations: DataFrame) -> DataFrame:
    """Compare each crew member's ``count`` director names and return edges between the first
    credits ``b`` of names that share a deletion variant.

    Variants are many times larger than the names, so only the names are shuffled. Each name is
    replicated to the buckets its variants hash to, which co-locates all names sharing a variant.
    """
    num_buckets = F.ceil(F.col("count") / NAMES_PER_PART)
    bucket_ids = F.transform(
        _generate_deletion_variants(F.col("name")),
        lambda variant: F.pmod(F.xxhash64(variant), num_buckets),
    )
    bucket = F.explode(
        F.when(num_buckets > 1, F.array_distinct(bucket_ids)).otherwise(F.lit([0]))
    )
    groups = collaborations.withColumn("part", bucket).groupBy("member", "part")
    names = groups.agg(F.collect_list(F.struct("name", "b")).alias("names"))

    def expand_variants(first_credit: Column) -> Column:
        credit = first_credit["b"].alias("credit")
        return F.transform(
            _generate_deletion_variants(first_credit["name"]),
            lambda variant: F.struct(variant.alias("form"), credit),
        )

    def build_edge(current: Column, following: Column) -> Column:
        edge = F.struct(following["credit"].alias("a"), current["credit"].alias("b"))
        return F.when(current["form"] == following["form"], edge)

    variants = names.select(
        F.sort_array(F.flatten(F.transform("names", expand_variants))).alias("forms")
    )
    edges = F.zip_with("forms", F.slice("forms", 2, F.size("forms")), build_edge)
    return variants.select(F.inline(F.array_compact(edges)))


def _generate_deletion_variants(name: Column) -> Column:
    """Return the name and, if its length allows fuzzy matching, its single-character deletions.
    Names share a variant if one deletion, insertion, substitution or adjacent transposition apart.
    """
    variants = F.transform(
        F.sequence(F.lit(1), F.length(name) + 1),
        lambda pos: F.overlay(name, F.lit(""), pos, 1),
    )
    is_fuzzy_eligible = F.length(name).between(*_FUZZY_NAME_LENGTH_RANGE)
    return F.when(is_fuzzy_eligible, F.array_distinct(variants)).otherwise(
        F.array(name)
    )
