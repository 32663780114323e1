"""Exact top-k unrated movies per user by predicted rating, without scoring every pair.

A movie's score for a user is its bias plus the dot product of their factor vectors. Its upper bound is the bias plus
the product of the vectors' norms. Movies are assigned to blocks by descending bound. Every user is scored against the
first block, and then only against blocks whose bound exceeds their k-th best score so far. This is the length
pruning of Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast retrieval of large entries in a matrix product", 2015.

The tail blocks are also partitioned by direction: movies with similar bounds are grouped by their factors' signs.
A block's bound for a user then includes only the dimensions where the user and some movie in the block agree in sign.
Tail blocks are large to limit each user's fan-out, and each task prunes by norm again within its own block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.models.tastes import LatentFactorModel, clip_rating
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.ranking import (
    ascending,
    ranking_order,
    add_row_number,
    top_k_per_group,
)
from filmstrata.operators.rows import repeat_rows, union_all
from filmstrata.plans import keyed
from filmstrata.session import shuffle_partitions
from filmstrata.sources.scratch import materialize

# Movies are ranked by their score upper bound at these fractions of the maximum user norm.
LENGTH_SHARES = (0.0, 0.125, 0.25, 0.5, 1.0)

# A task scores one tile at a time: about this many users, against this many movies from each ranking.
USERS_PER_TILE = 4096
PLACES_PER_BLOCK = 1024

# Multipliers for the number of users and movies per tile in the tail blocks.
FURTHER_USERS, FURTHER_MOVIES = 8, 64

# A score matrix of this many users by this many movies fits in the CPU cache.
USERS_IN_CACHE, MOVIES_IN_CACHE = 64, 1024

_CHOICE = ("user_id", "position", "movie_id", "score")


def recommend(
    model: LatentFactorModel,
    ml_ratings: DataFrame,
    ml_movies: DataFrame,
    k: int = 10,
    block_size: int = PLACES_PER_BLOCK,
) -> DataFrame:
    """Return each user's top `k` listed movies by predicted rating, excluding movies they have already rated."""
    listings = keyed.get_latest_versions(keyed.listing_versions(ml_movies), "movie_id")
    rated = ml_ratings.where("user_id IS NOT NULL").select("user_id", "movie_id")
    movies = materialize(_with_factors(listings, model.movies, "movie_id", model.rank))
    users = materialize(
        _with_factors(
            rated.select("user_id").distinct(), model.users, "user_id", model.rank
        )
    )
    top_k = recommend_top_k(users, movies, rated, k, block_size)
    # Far fewer movies are recommended than listed, so their titles can usually be broadcast to avoid a shuffle.
    titles = movies.select("movie_id", "title", "genres").join(
        top_k.select("movie_id").distinct(), "movie_id"
    )
    enriched = join_skewed(top_k, materialize(titles), "movie_id")
    predicted = clip_rating(F.col("score") + model.mean).alias("predicted_rating")
    return enriched.select(
        "user_id", "position", "movie_id", "title", "genres", predicted
    )


def recommend_top_k(
    users: DataFrame, movies: DataFrame, rated: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the `position`, `movie_id` and `score` of each user's top `k` movies, excluding the pairs in `rated`.

    `users` and `movies` have one row per id, with its `bias`, factor vector (`taste`) and vector norm (`length`).
    """
    max_norm = users.agg(F.max("length")).first()[0] or 1.0
    norms = [max_norm * fraction for fraction in LENGTH_SHARES]
    blocked, upper_bounds = _assign_blocks(movies, norms, block_size)
    head = materialize(blocked.where("block = 0"))
    seen = join_skewed(rated, head.select("movie_id", "block"), "movie_id")
    scored = _top_k_per_block(
        users.selectExpr("*", "0L AS block"), head, seen, k, USERS_PER_TILE
    )
    head_top_k = materialize(
        scored.select(
            *_CHOICE, _last_candidate_block(upper_bounds, norms).alias("last_block")
        )
    )
    valid = head_top_k.where("movie_id IS NOT NULL")
    final, provisional = (
        valid.where(f"last_block {op} 0").select(*_CHOICE) for op in "=>"
    )

    cutoffs = head_top_k.where(f"position = {k} AND last_block > 0").selectExpr(
        "user_id", "score AS to_beat", "last_block"
    )
    cutoffs = materialize(cutoffs)
    if not (max_block := cutoffs.agg(F.max("last_block")).first()[0]):
        return final
    pending_users = materialize(users.join(cutoffs, "user_id"))
    candidate_movies = blocked.where(F.col("block").between(1, max_block))
    tail, last_block_by_tier = _reblock_by_direction(
        candidate_movies, FURTHER_MOVIES * block_size
    )
    last_tail_block = last_block_by_tier[F.expr(_tier_sql("last_block"))]
    tail_users = pending_users.withColumn("last_block", last_tail_block)
    pending_rated = join_skewed(
        rated, cutoffs.select("user_id", last_tail_block.alias("last_block")), "user_id"
    )
    seen = join_skewed(
        pending_rated, tail.select("movie_id", "block"), "movie_id", probe=rated
    )
    requests = _prune_requests(
        repeat_rows(tail_users, "last_block", number="block"), tail, norms
    )
    tail_top_k = _top_k_per_block(
        requests,
        tail,
        seen.where("block <= last_block"),
        k,
        FURTHER_USERS * USERS_PER_TILE,
    )
    candidates = provisional.union(tail_top_k.select(*_CHOICE))
    reranked = materialize(
        top_k_per_group(candidates, ["user_id"], ranking_order("score", "movie_id"), k)
    )
    return final.unionByName(reranked)


def _with_factors(ids: DataFrame, factors: DataFrame, key: str, rank: int) -> DataFrame:
    """Add each id's bias, factor vector and norm. Ids not seen in training get zeros."""
    joined = ids.join(factors.select(key, "bias", "taste"), key, "left")
    filled = joined.fillna({"bias": 0.0}).withColumn(
        "taste", F.coalesce("taste", F.array_repeat(F.lit(0.0), rank))
    )
    return filled.withColumn(
        "length",
        F.expr("sqrt(aggregate(taste, 0D, (total, axis) -> total + axis * axis))"),
    )


def _assign_blocks(
    movies: DataFrame, norms: list[float], block_size: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Assign each movie a `block` by its best position across the rankings for the given user `norms`.

    Also returns, for blocks 1, 2, 4, 8 and so on, the upper bound at each norm over that block and all later ones.
    """
    count = max(movies.count(), 1)
    entries = movies.select(
        "*", F.posexplode(F.lit(norms)).alias("ranking", "user_length")
    )
    entries = entries.selectExpr(
        "movie_id", "ranking", "bias + user_length * length AS ceiling"
    )
    numbered = add_row_number(
        entries,
        [F.col("ranking"), *ranking_order("ceiling", "movie_id")],
        "number",
        start=0,
    )
    ranked = numbered.selectExpr(
        "*", f"number % {count} AS place", f"number % {count} DIV {block_size} AS block"
    )

    bounds = defaultdict(list)
    starts = ranked.where(f"place % {block_size} = 0 AND bit_count(block) = 1").select(
        "block", "ranking", "ceiling"
    )
    for block, _, bound in sorted(starts.collect()):
        bounds[block].append(bound)
    blocks = ranked.groupBy("movie_id").agg(F.min("block").alias("block"))
    return (
        materialize(
            movies.select("movie_id", "bias", "taste", "length").join(
                blocks, "movie_id"
            )
        ),
        bounds,
    )


def _last_candidate_block(
    bounds_by_block: dict[int, list[float]], norms: list[float]
) -> Column:
    """Return the last block that may contain a score above the user's `to_beat` threshold."""
    last_block = F.lit(0)
    for block, bounds in sorted(bounds_by_block.items()):
        upper_bound = _interpolate_upper_bound(F.col("length"), norms, bounds)
        last_block = F.when(
            F.col("bias") + upper_bound > F.col("to_beat"), 2 * block - 1
        ).otherwise(last_block)
    return last_block.cast("bigint")


def _interpolate_upper_bound(
    length: Column, norms: list[float], bounds: list[float | Column]
) -> Column:
    """Interpolate between known bounds. Each movie's bound is linear in the user norm, so this bounds them all."""
    segments = pairwise(zip(norms, bounds))
    return F.greatest(
        *(
            y0 + (length - x0) * ((y1 - y0) / (x1 - x0))
            for (x0, y0), (x1, y1) in segments
        )
    )


def _tier_sql(block: str) -> str:
    """Return SQL for a block's tier: 1 for block 1, 2 for the next two blocks, 3 for the next four, and so on."""
    return f"length(bin({block}))"


def _reblock_by_direction(movies: DataFrame, size: int) -> tuple[DataFrame, Column]:
    """Reassign movies to blocks numbered from 1, by tier and then factor signs. Also returns each tier's last block."""
    with_signs = movies.selectExpr(
        "*",
        f"{_tier_sql('block')} AS tier",
        "transform(taste, axis -> axis > 0) AS signs",
    )
    numbered = add_row_number(
        with_signs, ascending("tier", "signs", "movie_id"), "number", start=size
    )
    blocked = numbered.withColumn("block", F.expr(f"number DIV {size}"))
    tier_ends = dict(blocked.groupBy("tier").agg(F.max("block")).collect())
    last_block_by_tier = accumulate((tier_ends.get(tier, 0) for tier in range(64)), max)
    return blocked.select(*movies.columns), F.expr(
        f"array({', '.join(f'{block}L' for block in last_block_by_tier)})"
    )


def _prune_requests(
    requests: DataFrame, movies: DataFrame, norms: list[float]
) -> DataFrame:
    """Keep requests whose block may contain a score above `to_beat`, given its factor range in each dimension."""
    rank = movies.agg(F.max(F.size("taste"))).first()[0] or 1
    block_stats = movies.groupBy("block").agg(
        *(
            F.expr(f"{agg}(taste[{dim}]) AS _{agg}{dim}")
            for dim in range(rank)
            for agg in ("min", "max")
        ),
        *(
            F.max(F.col("bias") + norm * F.col("length")).alias(f"_height{n}")
            for n, norm in enumerate(norms)
        ),
    )
    max_terms = [
        f"greatest(taste[{dim}] * _min{dim}, taste[{dim}] * _max{dim})"
        for dim in range(rank)
    ]
    aligned_sq = " + ".join(
        f"IF({term} > 0, pow(taste[{dim}], 2), 0)" for dim, term in enumerate(max_terms)
    )
    bounds = [F.col(f"_height{n}") for n in range(len(norms))]
    # Bind the long sum in a lambda so that it is evaluated once, not once per interpolation segment.
    norm_bound = F.transform(
        F.expr(f"array(sqrt({aligned_sq}))"),
        lambda length: _interpolate_upper_bound(length, norms, bounds),
    )[0]
    upper_bound = F.least(norm_bound, F.expr(" + ".join(["_height0", *max_terms])))
    joined = join_skewed(requests, materialize(block_stats), "block")
    return joined.where(F.col("bias") + upper_bound > F.col("to_beat")).select(
        *requests.columns
    )


def _top_k_per_block(
    requests: DataFrame, movies: DataFrame, seen: DataFrame, k: int, users_per_tile: int
) -> DataFrame:
    """For each requested user and `block`, return the block's top `k` movies that the user has not `seen`.

    If the requests have a `to_beat` threshold, only movies scoring above it are returned. Otherwise every request
    gets `k` rows, padded with a null `movie_id` and a score of negative infinity if too few movies remain. Each row
    also has the user's `bias` and `length`, and the k-th best score as `to_beat`.
    """
    tile_counts = materialize(
        requests.groupBy("block").agg(
            F.ceil(F.count("*") / users_per_tile).alias("tiles")
        )
    )
    # Use an empty `taste` array, because Spark takes quadratic time to convert consecutive null arrays to Arrow.
    seen = (
        seen.select("user_id", "movie_id", "block")
        .distinct()
        .withColumn("taste", F.array().cast("array<double>"))
    )
    user_rows = union_all([requests, seen])
    salted = join_skewed(user_rows, tile_counts, "block").withColumn(
        "tile", F.expr("pmod(xxhash64(user_id), tiles)")
    )
    replicated = movies.join(tile_counts, "block").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    # The rows are small but expensive to process, so their partitions must not be coalesced by size.
    tiles = union_all([salted, replicated]).drop("tiles")
    tiles = tiles.repartition(
        shuffle_partitions(requests.sparkSession), "block", "tile"
    ).groupBy("block", "tile")
    schema = "user_id bigint, position int, movie_id bigint, score double, bias double, length double, to_beat double"
    return tiles.applyInArrow(_make_tile_scorer(k), schema)


def _make_tile_scorer(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the tile scoring function. It is nested so it is pickled by value and executors don't need the package."""

    def get_factors(rows: pa.Table) -> np.ndarray:
        return pc.list_flatten(rows["taste"]).to_numpy().reshape(len(rows), -1)

    def prune(
        user_mat: np.ndarray,
        movie_mat: np.ndarray,
        indices: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return the movie `indices` that score above the threshold of at least one of these users."""
        chunks = np.array_split(indices, len(indices) // MOVIES_IN_CACHE + 1)
        return np.concatenate(
            [
                idx[(user_mat @ movie_mat.take(idx, 0).T > thresholds[:, None]).any(0)]
                for idx in chunks
            ]
        )

    def score_tile(tile: pa.Table) -> pa.Table:
        has_user = pc.field("user_id").is_valid()
        has_movie = pc.field("movie_id").is_valid()
        users = tile.filter(~has_movie).sort_by("length")
        movies = tile.filter(~has_user).sort_by("movie_id")
        if not len(users) or not len(movies):
            return pa.table({})
        user_ids = users["user_id"].to_numpy()
        movie_ids = movies["movie_id"].to_numpy()
        seen = tile.select(["user_id", "movie_id"]).filter(
            pc.field("user_id").isin(user_ids) & has_movie
        )
        seen = seen.append_column(
            "place", pc.index_in(seen["user_id"], users["user_id"])
        ).sort_by("place")
        seen_user_idx = seen["place"].to_numpy()
        seen_movie_idx = np.searchsorted(movie_ids, seen["movie_id"])
        (user_bias, user_norm), (movie_bias, movie_norm) = (
            np.array([t["bias"], t["length"]]) for t in (users, movies)
        )
        user_mat = np.column_stack([get_factors(users), user_bias, np.ones(len(users))])
        movie_mat = np.column_stack(
            [get_factors(movies), np.ones(len(movies)), movie_bias]
        )
        thresholds = (
            users["to_beat"].to_numpy() if "to_beat" in tile.column_names else None
        )

        top_idx = np.zeros((len(users), k), np.int64)
        top_scores = np.full((len(users), k), -np.inf)
        for start in range(0, len(users), USERS_IN_CACHE):
            batch = slice(start, start + USERS_IN_CACHE)
            candidates = np.arange(len(movies))
            if thresholds is not None:
                eligible = candidates[
                    movie_bias + user_norm[batch].max() * movie_norm
                    >= (thresholds[batch] - user_bias[batch]).min()
                ]
                if not len(
                    candidates := prune(
                        user_mat[batch], movie_mat, eligible, thresholds[batch]
                    )
                ):
                    continue
            scores = user_mat[batch] @ movie_mat.take(candidates, 0).T
            seen_slice = slice(
                *np.searchsorted(seen_user_idx, np.int32([batch.start, batch.stop]))
            )
            columns = np.searchsorted(candidates, seen_movie_idx[seen_slice])
            is_candidate = (
                candidates.take(columns, mode="clip") == seen_movie_idx[seen_slice]
            )
            scores[
                seen_user_idx[seen_slice][is_candidate] - start, columns[is_candidate]
            ] = -np.inf
            rows = np.arange(len(scores))
            for position in range(k):
                best_cols = scores.argmax(axis=1)
                top_idx[batch, position], top_scores[batch, position] = (
                    candidates[best_cols],
                    scores[rows, best_cols],
                )
                scores[rows, best_cols] = -np.inf

        top_k = pa.table(
            {
                "user_id": np.repeat(user_ids, k),
                "position": np.tile(np.arange(1, k + 1, dtype=np.int32), len(users)),
                "movie_id": pa.array(
                    movie_ids[top_idx.ravel()], mask=np.isneginf(top_scores.ravel())
                ),
                "score": top_scores.ravel(),
                **{
                    name: np.repeat(users[name].to_numpy(), k)
                    for name in ("bias", "length")
                },
                "to_beat": np.repeat(top_scores[:, -1], k),
            }
        )
        return (
            top_k
            if thresholds is None
            else top_k.filter(top_scores.ravel() > np.repeat(thresholds, k))
        )

    return score_tile
