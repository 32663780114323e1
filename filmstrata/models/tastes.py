"""A latent factor rating model: global mean + movie bias + user bias + the dot product of their factor vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.arithmetic import mean_of_tenths, to_tenths
from filmstrata.functions.times import at
from filmstrata.models.blocks import (
    RatingBlocks,
    RatingBatch,
    Vectors,
    partition_ratings,
    initialize_vectors,
)
from filmstrata.operators.joins import join_skewed
from filmstrata.sources.scratch import IterationState, materialize

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

# Shrink each bias towards zero as if there were this many extra ratings with a zero residual.
DAMPING = {"movie_id": 3, "user_id": 2}
OPPOSITE_KEY = {"movie_id": "user_id", "user_id": "movie_id"}


@dataclass(frozen=True)
class LatentFactorModel:
    """A trained matrix factorization model with biases.

    `users` and `movies` have one row per id: its number of training `ratings`, their `plain_mean`, its `bias` and
    its factor vector (`taste`).
    """

    mean: float
    rank: int
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating`, `user_history` and `movie_mean`. Unknown users and movies are treated as average."""
        users = self.users.selectExpr(
            "user_id", "ratings AS user_history", "bias AS _leniency", "taste AS _likes"
        )
        movies = self.movies.selectExpr(
            "movie_id",
            "plain_mean AS movie_mean",
            "bias AS _quality",
            "taste AS _offers",
        )
        joined = join_skewed(
            join_skewed(pairs, users, "user_id", "left"),
            movies,
            "movie_id",
            "left",
            probe=pairs,
        )
        dot_product = " + ".join(
            f"_likes[{dim}] * _offers[{dim}]" for dim in range(self.rank)
        )
        rating = (
            F.expr(
                f"coalesce(_leniency, 0) + coalesce(_quality, 0) + coalesce({dot_product}, 0)"
            )
            + self.mean
        )
        return joined.select(
            *pairs.columns,
            F.zeroifnull("user_history").alias("user_history"),
            clip_rating(rating).alias("predicted_rating"),
            F.coalesce("movie_mean", F.lit(self.mean)).alias("movie_mean"),
        )


def clip_rating(rating: Column) -> Column:
    """Clip a predicted rating to the valid rating range."""
    return F.least(F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))


def aggregate_rating_pairs(ml_ratings: DataFrame) -> DataFrame:
    """Aggregate the valid ratings of each user-movie pair into a count (`ratings`) and a mean (`actual_rating`)."""
    in_range = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    valid_ratings = ml_ratings.dropna(subset=["user_id", "movie_id"]).where(in_range)
    return valid_ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("ratings"),
        mean_of_tenths(F.sum(to_tenths("rating")), F.count("*")).alias("actual_rating"),
    )


def train(
    ml_ratings: DataFrame, rank: int = 8, iterations: int = 5, reg_param: float = 0.1
) -> LatentFactorModel:
    """Fit the biases by aggregation, then the latent factors by alternating least squares (ALS) on the residuals.

    The ratings are stored in blocks, once by movie and once by user, and are never shuffled again. An id's normal
    equations are sums over its ratings, so even a movie with a third of all ratings is never gathered in one task,
    and the partitioning has no effect on the model.
    """
    pairs = materialize(aggregate_rating_pairs(ml_ratings))
    mean = pairs.selectExpr(
        "try_divide(sum(actual_rating * ratings), sum(ratings))"
    ).first()[0]
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
    blocks = partition_ratings(pairs, list(OPPOSITE_KEY))
    biases = {}
    for key, damping in DAMPING.items():
        biases[key] = _fit_biases(
            blocks[key], [fitted.sent for fitted in biases.values()], mean, damping
        )

    init_sql = ", ".join(
        f"xxhash64(id, {dim}) / {2**63}D * {(3 / rank) ** 0.5}D" for dim in range(rank)
    )
    states = {key: IterationState() for key in OPPOSITE_KEY}
    vectors = {}
    sent = initialize_vectors(
        biases["user_id"].sent, f"array({init_sql})", states["user_id"]
    )
    for steps_left, (key, partner) in zip(
        reversed(range(2 * iterations)), cycle(OPPOSITE_KEY.items())
    ):
        kept, sent = blocks[key].fit(
            *_make_least_squares_solver(mean, rank, reg_param),
            states[key],
            partners=[biases[partner].sent, sent],
            own=biases[key].kept,
            keep=steps_left < 2,
            send=rank if steps_left else 0,
        )
        vectors[key] = blocks[key].unpack(kept)
    columns = (
        "BIGINT(vector[1]) AS ratings",
        "vector[2] AS plain_mean",
        "vector[0] AS bias",
    )
    jobs = (
        partial(
            materialize,
            vectors[key].selectExpr(
                f"id AS {key}", *columns, f"slice(vector, 4, {rank}) AS taste"
            ),
        )
        for key in ("user_id", "movie_id")
    )
    return LatentFactorModel(
        mean, rank, *run_in_parallel(ml_ratings.sparkSession, jobs)
    )


def _fit_biases(
    blocks: RatingBlocks, partner_biases: list[DataFrame], mean: float, damping: float
) -> Vectors:
    """Compute each id's bias (its damped mean residual after `partner_biases`), rating count and mean rating."""

    # Nested, like the solver functions below, so they are pickled by value and executors don't need this package.
    def aggregate(batch: RatingBatch) -> np.ndarray:
        residuals = batch.values - mean - sum(bias[:, 0] for bias in batch.partners)
        offsets = batch.pairs.cumsum() - batch.pairs
        return np.column_stack(
            [
                batch.pairs,
                batch.ratings,
                batch.total,
                np.add.reduceat(residuals, offsets),
            ]
        )

    def solve(sums: np.ndarray) -> np.ndarray:
        pair_count, rating_count, rating_sum, residual_sum = sums.T
        return np.column_stack(
            [
                residual_sum / (pair_count + damping),
                rating_count,
                rating_sum / rating_count,
            ]
        )

    return blocks.fit(aggregate, solve, IterationState(), partner_biases, send=1)


def _make_least_squares_solver(
    mean: float, rank: int, reg_param: float
) -> tuple[Callable, Callable]:
    """Return functions that build and solve each id's normal equations, regressing residuals on partner factors."""
    rows, columns = np.triu_indices(rank)

    def aggregate(batch: RatingBatch) -> np.ndarray:
        biases, factors = batch.partners
        residuals = (
            batch.values - mean - biases[:, 0] - np.repeat(batch.own[:, 0], batch.pairs)
        )
        dims = factors.T.copy()
        offsets = batch.pairs.cumsum() - batch.pairs
        terms = [(residuals, dim) for dim in dims] + [
            (dims[row], dims[column]) for row, column in zip(rows, columns)
        ]
        return np.array(
            [
                batch.pairs,
                *(np.add.reduceat(left * right, offsets) for left, right in terms),
            ]
        ).T

    def solve(sums: np.ndarray) -> np.ndarray:
        counts, rhs, gram = np.hsplit(sums, [1, 1 + rank])
        matrices = np.empty((len(sums), rank, rank))
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            gram + reg_param * counts * (rows == columns)
        )
        return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]

    return aggregate, solve


def backtest(ml_ratings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the ratings loaded before `cutoff`, and predict each user-movie pair loaded at or after it."""
    before_cutoff = F.col("loaded_at") < at(cutoff)
    model, test_pairs = run_in_parallel(
        ml_ratings.sparkSession,
        [
            lambda: train(ml_ratings.where(before_cutoff)),
            lambda: materialize(
                aggregate_rating_pairs(ml_ratings.where(~before_cutoff)).drop("ratings")
            ),
        ],
    )
    return model.predict(test_pairs).withColumn("overall_mean", F.lit(model.mean))


def prediction_errors(predictions: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Compute the RMSE of a `backtest` and its two baselines, for all users and those with at least `min_ratings`."""
    cohort = f"explode(IF(user_history >= {min_ratings}, array('all', 'established'), array('all')))"
    metrics = {
        "model_rmse": "predicted_rating",
        "movie_mean_rmse": "movie_mean",
        "overall_mean_rmse": "overall_mean",
    }
    return (
        predictions.withColumn("users", F.expr(cohort))
        .groupBy("users")
        .agg(
            F.count("*").alias("pairs"),
            *(
                F.expr(f"sqrt(avg(pow({column} - actual_rating, 2))) AS {name}")
                for name, column in metrics.items()
            ),
        )
    )
