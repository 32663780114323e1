"""Approximate distinct raters per genre and year, using HyperLogLog sketches stored for each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.operators.joins import build_key_filter
from filmstrata.operators.rows import union_all
from filmstrata.plans import silver
from filmstrata.plans.weighted import genre_ratings_from_bronze
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.batches import start_foreach_batch

STREAM_NAME = "audience_summaries"
CONSUMED_SCHEMA = (
    "movie_id bigint, loaded_at timestamp_ntz, rating_year bigint, ratings bigint"
)
SUMMARIES_SCHEMA = "loaded_at timestamp_ntz, genre string, rating_year bigint, rating_count bigint, users binary"

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# A task falls back to sort-based aggregation above this many groups. Spark's default of 128 is lower than the
# number of genre-year pairs in a single load. This many sketches use at most 128 MB.
SKETCHES_PER_TASK = 8192


def get_summaries_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "audience_summaries", SUMMARIES_SCHEMA)


def summarise(ratings_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute the rating count and an HLL sketch of user IDs per load, genre and year.

    Each row of `ratings_df` is weighted by its `ratings` count.
    """
    return (
        genre_ratings_from_bronze(ratings_df, listings_df)
        .groupBy("loaded_at", "genre", "rating_year")
        .agg(
            F.expr("sum(ratings * copies) AS rating_count"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def summarise_new_deliveries(warehouse: Warehouse) -> DataFrame:
    """Incrementally summarise new ratings and listings, and return all summaries.

    New ratings are joined to all listings, and new listings to previously consumed ratings, so either can arrive first.
    """
    summaries_table = get_summaries_table(warehouse)
    listings_table = warehouse.table(
        "streams", f"{STREAM_NAME}/listings", "movie_id bigint, genres string"
    )
    consumed_table = warehouse.table(
        "streams", f"{STREAM_NAME}/consumed", CONSUMED_SCHEMA
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Streaming queries run in a cloned session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
            SKETCHES_PER_TASK,
        )
        ratings_df = batch_df.where("genres IS NULL").drop("genres")
        new_listings_df = listings_table.append(
            batch_df.where("genres IS NOT NULL").select("movie_id", "genres"), label
        )
        summaries_df = summarise(
            ratings_df.withColumn("ratings", F.lit(1)), listings_table.read()
        )
        if consumed_table.version(label) and not new_listings_df.isEmpty():
            # User IDs come from bronze. Including unconsumed rows is safe because sketches ignore duplicates.
            movie_filter = build_key_filter(new_listings_df.select("movie_id"))
            users_df = movie_filter(
                _with_rating_year(warehouse.bronze()["ml_ratings"])
            ).withColumn("ratings", F.lit(0))
            summaries_df = summaries_df.union(
                summarise(
                    union_all([consumed_table.read(label, movie_filter), users_df]),
                    new_listings_df,
                )
            )
        counts_df = ratings_df.groupBy("movie_id", "loaded_at", "rating_year").agg(
            F.count("*").alias("ratings")
        )
        run_in_parallel(
            batch_df.sparkSession,
            [
                lambda: summaries_table.append(summaries_df, label),
                lambda: consumed_table.append(
                    counts_df.sortWithinPartitions("movie_id"), label
                ),
            ],
        )
        for table in (summaries_table, listings_table, consumed_table):
            table.compact()

    movie_genres_df = (
        warehouse.bronze_changes("ml_movies").select("movie_id", "genres").dropna()
    )
    stream_df = union_all(
        [_with_rating_year(warehouse.bronze_changes("ml_ratings")), movie_genres_df]
    )
    start_foreach_batch(
        stream_df, warehouse.checkpoint(STREAM_NAME), process_batch
    ).awaitTermination()
    return summaries_table.read()


def _with_rating_year(ml_ratings_df: DataFrame) -> DataFrame:
    dated_df = silver.dated_ratings(ml_ratings_df, carry=["loaded_at"]).where(
        "rating_year IS NOT NULL"
    )
    return dated_df.select("loaded_at", "rating_year", "movie_id", "user_id")


def genre_audience(summaries_df: DataFrame) -> DataFrame:
    """Return rating counts and approximate distinct users per genre, for each year and across all years (`ALL`)."""
    periods_df = summaries_df.withColumn(
        "period", F.expr("explode(array(STRING(rating_year), 'ALL'))")
    )
    return periods_df.groupBy("genre", "period").agg(
        F.sum("rating_count").alias("rating_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
