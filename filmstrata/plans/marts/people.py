"""Actor and director performance and collaboration metrics. `credits` is a DataFrame from `filmstrata.plans.weighted`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import rounded_ratio, to_wide_decimal
from filmstrata.operators.graph import connected_components
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.overlap import join_on_shared_items
from filmstrata.operators.ranking import (
    TopKSpec,
    ranking_order,
    build_top_k_lists,
    top_k_rows,
)
from filmstrata.plans.weighted import ROLE_SQL
from filmstrata.sources.scratch import materialize


def people_performance(
    credits: DataFrame,
    min_acted: int = 5,
    min_directed: int = 3,
    person: Sequence[str] = ("primaryname",),
) -> DataFrame:
    """Compute movie count, average rating and total votes for each actor and director with enough movies.

    By default, people with the same name are grouped together; pass `person=("nconst", "primaryname")` to separate them.
    """
    person_stats = credits.groupBy("role", *person).agg(
        F.count_distinct("tconst").alias("movie_count"),
        rounded_ratio(F.sum("rating_sum"), F.sum("rated"), 2).alias("avg_rating"),
        F.sum("vote_sum").try_cast("bigint").alias("total_votes"),
    )
    return person_stats.where(
        F.col("movie_count")
        >= F.when(F.col("role") == "actor", min_acted).otherwise(min_directed)
    )


def people_counts(performance: DataFrame) -> DataFrame:
    """Count the actors and directors in `people_performance`."""
    return performance.selectExpr(
        "count_if(role = 'actor') AS actors", "count_if(role = 'director') AS directors"
    )


def top_people(
    performance: DataFrame, role: str, measure: str, k: int = 15
) -> DataFrame:
    """Return the top `k` actors or directors by `avg_rating` or `total_votes`."""
    candidates = performance.where(
        (F.col("role") == role) & F.col(measure).isNotNull()
    ).drop("role")
    return top_k_rows(candidates, ranking_order(measure, "primaryname"), k)


def people_leaders(performance: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` actors by rating, directors by rating and directors by votes."""
    specs = {
        "actors_by_rating": TopKSpec("avg_rating", k, "role = 'actor'"),
        "directors_by_rating": TopKSpec("avg_rating", k, "role = 'director'"),
        "directors_by_votes": TopKSpec("total_votes", k, "role = 'director'"),
    }
    return build_top_k_lists(performance, specs, ties=["primaryname"]).drop("role")


def actor_director_combos(
    credits: DataFrame, min_movies: int = 2, person: str = "primaryname"
) -> DataFrame:
    """Return actor-director pairs with at least `min_movies` shared movies, and those movies' average rating.

    Credits are pre-aggregated per movie, role and person, so duplicates weight the average without adding pairs.
    """
    # Wrap the person key in a struct so that joins on it are null-safe.
    grouped_credits = credits.groupBy(
        "tconst", "role", F.struct(F.col(person).alias("id")).alias("person")
    )
    credit_totals = materialize(
        grouped_credits.agg(
            *(
                F.sum(column).alias(column)
                for column in ("copies", "rated", "rating_sum")
            )
        )
    )
    actors = credit_totals.where("role = 'actor'").selectExpr(
        "tconst", "person AS actor", "rated", "rating_sum"
    )
    directors = credit_totals.where("role = 'director'").selectExpr(
        "tconst", "person AS director", "copies"
    )
    collaborations = join_on_shared_items(
        actors, "actor", directors, "director", "tconst", min_movies
    )
    total_weight = F.sum(to_wide_decimal("rated") * F.col("copies"))
    pairs = collaborations.groupBy(
        F.expr("actor.id AS actor"), F.expr("director.id AS director")
    ).agg(
        F.count("*").alias("movies_together"),
        rounded_ratio(F.expr("sum(rating_sum * copies)"), total_weight, 2).alias(
            "avg_rating"
        ),
    )
    return pairs.where(F.col("movies_together") >= min_movies)


def top_pairs(pairs: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` actor-director pairs by number of shared movies."""
    return top_k_rows(pairs, ranking_order("movies_together", "actor", "director"), k)


def collaboration_groups(
    popular_credits: DataFrame, name_basics: DataFrame, min_movies: int = 2
) -> DataFrame:
    """Find connected components of repeat actor-director collaborators in `name_basics`, keyed by `nconst`."""
    matched_credits = join_skewed(
        popular_credits, name_basics.select("nconst").distinct(), "nconst", "left_semi"
    )
    roles = materialize(
        matched_credits.selectExpr("tconst", "nconst", ROLE_SQL).distinct()
    )
    actors = roles.where("role = 'actor'").selectExpr("tconst", "nconst AS actor")
    directors = roles.where("role = 'director'").selectExpr(
        "tconst", "nconst AS director"
    )
    collaborations = join_on_shared_items(
        actors, "actor", directors, "director", "tconst", min_movies
    ).where("actor != director")
    pairs = (
        collaborations.groupBy("actor", "director")
        .count()
        .where(F.col("count") >= min_movies)
    )
    edges = materialize(
        pairs.selectExpr(
            "least(actor, director) AS source", "greatest(actor, director) AS target"
        ).distinct()
    )
    endpoints = edges.selectExpr("explode(array(source, target)) AS node")
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("partners"))
    return (
        connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS nconst", "component AS group_id", "size AS group_size", "partners"
        )
    )
