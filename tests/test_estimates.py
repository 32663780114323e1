"""Test sketch estimates against exact results, and the rating model against held-out ratings."""

import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.models import blocks, recommendations, tastes
from filmstrata.queries import audience, audience_sql, movies, movies_sql
from filmstrata.sources.scratch import materialize
from filmstrata.streaming.audience_summaries import (
    genre_audience,
    summarise_new_deliveries,
)
from tests.odd_rows import generate_edge_case_tables
from tests.plan_checks import checking_every_write, counting_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    JANUARY,
    assert_matches_sql,
    data_folder,
    append_to_bronze,
    make_table_df,
    rating,
    make_df,
    run_sql,
    settings,
    collect_sorted,
    write_export,
)

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def export(request, spark, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.01")
    return write_export(
        tmp_path_factory.mktemp(request.param),
        **(generate_edge_case_tables(seed=5) if request.param == "odd" else {}),
    )


def test_audience_estimates_are_within_tolerance(spark, export):
    _, exact_rows = run_sql(export, audience_sql.EXACT_GENRE_AUDIENCE)
    approx_rows = collect_sorted(audience.approx_genre_audience(spark, export))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_summaries_merge_across_deliveries_idempotently(warehouse):
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 1, "genres": "Drama"})
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(1, 1, 4.0, loaded_at=JANUARY),
        rating(2, 1, 4.0, loaded_at=JANUARY),
    )
    summarise_new_deliveries(warehouse)
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(1, 1, 3.0),
        rating(1, 1, 3.0, rating_timestamp=10**9),
    )
    for _ in range(2):
        audience_df = genre_audience(summarise_new_deliveries(warehouse))
        assert collect_sorted(audience_df) == [
            ("Drama", "1970", 3, 2),
            ("Drama", "2001", 1, 1),
            ("Drama", "ALL", 4, 2),
        ]
    assert all("audience_summaries" in file for file in audience_df.inputFiles())


def test_ratings_are_counted_when_movie_arrives_late(warehouse):
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 1, "genres": "Drama"})
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(0, 1, 4.0),
        *(rating(user_id, 2, 4.0) for user_id in range(1, 100)),
    )
    summarise_new_deliveries(warehouse)
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 2, "genres": "Drama"})
    assert collect_sorted(genre_audience(summarise_new_deliveries(warehouse)))[1] == (
        "Drama",
        "ALL",
        100,
        100,
    )


def test_audience_estimates_are_independent_of_batching_and_order(
    spark, warehouse, tmp_path
):
    feeds = {
        feed: generate_edge_case_tables(seed=2)[feed]
        for feed in ("ml_ratings", "ml_movies")
    }
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    for batch_index in range(3):
        for feed, rows in feeds.items():
            append_to_bronze(warehouse, feed, *rows[batch_index::3])
        summaries = summarise_new_deliveries(warehouse)
    expected_df = audience.approx_genre_audience(
        spark, write_export(tmp_path / "export", **feeds)
    )
    assert collect_sorted(genre_audience(summaries)) == collect_sorted(expected_df)


def test_roi_quartiles_are_within_rank_error_bound(spark, export):
    roi_by_period = dict(run_sql(export, movies_sql.SORTED_RETURNS)[1])
    approx_rows = collect_sorted(movies.approx_roi_quantiles(spark, export))
    assert {period: count for period, count, *_ in approx_rows} == {
        period: len(values) for period, values in roi_by_period.items()
    }
    for period, count, *quartiles in approx_rows:
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranked_values = enumerate(roi_by_period[period], 1)
            ranks = [
                rank
                for rank, value in ranked_values
                if math.isclose(value, quartile, rel_tol=1e-15)
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_every_held_out_pair_has_prediction_in_rating_range(spark, export):
    predictions_df = audience.predict_ratings(spark, export)
    held_out_sql = f"SELECT * EXCLUDE (overall_mean, movie_mean) FROM ({audience_sql.HELD_OUT_RATINGS})"
    assert_matches_sql(predictions_df.drop("predicted_rating"), export, held_out_sql)
    assert all(
        0.5 <= prediction <= 5
        for (prediction,) in collect_sorted(predictions_df, "predicted_rating")
    )


def test_model_outperforms_both_baselines_on_held_out_ratings(spark):
    folder = data_folder("sf0.01")
    errors = {
        row.users: row for row in audience.prediction_errors(spark, folder).collect()
    }
    _, [(overall_mean_rmse, movie_mean_rmse)] = run_sql(
        folder,
        f"""
        SELECT sqrt(avg((overall_mean - actual_rating) ** 2)),
            sqrt(avg((coalesce(movie_mean, overall_mean) - actual_rating) ** 2) FILTER (user_history >= 10))
        FROM ({audience_sql.HELD_OUT_RATINGS})""",
    )
    assert errors["all"].overall_mean_rmse == pytest.approx(overall_mean_rmse)
    assert errors["established"].movie_mean_rmse == pytest.approx(movie_mean_rmse)
    assert errors["all"].model_rmse <= 0.85 * overall_mean_rmse
    assert errors["established"].model_rmse <= 0.95 * movie_mean_rmse


def test_recommends_up_to_ten_unrated_catalog_movies_per_user(spark, export):
    rated_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user_id, movie_id in run_sql(
        export, "SELECT user_id, movie_id FROM ml_ratings WHERE user_id IS NOT NULL"
    )[1]:
        rated_by_user[user_id].add(movie_id)
    catalog_ids = {
        movie_id
        for (movie_id,) in run_sql(
            export, "SELECT movie_id FROM ml_movies WHERE movie_id IS NOT NULL"
        )[1]
    }
    for user_id, *rec in collect_sorted(
        audience.recommend_for_users(spark, export),
        "user_id",
        "position",
        "movie_id",
        "predicted_rating",
    ):
        recs_by_user[user_id].append(rec)
    assert recs_by_user.keys() == {
        user_id for user_id in rated_by_user if catalog_ids - rated_by_user[user_id]
    }
    for user_id, recs in recs_by_user.items():
        positions, movie_ids, predictions = zip(*recs)
        assert positions == tuple(
            range(1, min(10, len(catalog_ids - rated_by_user[user_id])) + 1)
        )
        assert (
            len(set(movie_ids)) == len(movie_ids)
            and set(movie_ids) <= catalog_ids - rated_by_user[user_id]
        )
        assert list(predictions) == sorted(predictions, reverse=True)


def make_polarized_ratings():
    """Generate ratings that are high when user and movie ID parity match, so user and movie means carry no signal."""
    rng = random.Random(0)
    return [
        rating(
            2**40 + user_index,
            movie_id,
            4.5 if (user_index + movie_id) % 2 == 0 else 1.5,
            **({"loaded_at": JANUARY} if n < 4 else {}),
        )
        for user_index in range(120)
        for n, movie_id in enumerate(rng.sample(range(80), 30))
    ]


def test_model_learns_latent_factors_regardless_of_partitioning(spark):
    ratings_df = make_table_df(
        spark,
        "ml_ratings",
        [*make_polarized_ratings(), *(rating(n, 0, 3.0 + n % 2) for n in range(2000))],
    )
    single_partition_df = tastes.backtest(ratings_df.coalesce(1), NEW_YEAR)
    assert (
        single_partition_df.agg(
            F.expr("sqrt(avg(pow(predicted_rating - actual_rating, 2)))")
        ).first()[0]
        < 0.75
    )
    columns = ("user_id", "movie_id", "predicted_rating")
    with settings(spark, LARGE_DATA_SETTINGS):
        repartitioned_rows = collect_sorted(
            tastes.backtest(ratings_df.repartition(7), NEW_YEAR), *columns
        )
    assert repartitioned_rows == [
        (user_id, movie_id, pytest.approx(prediction, abs=1e-9))
        for user_id, movie_id, prediction in collect_sorted(
            single_partition_df, *columns
        )
    ]


def test_training_iteration_shuffles_about_one_row_per_id(spark):
    rng = random.Random(5)
    num_users = 200
    num_movies = 100
    shuffle_counts = []
    ratings = [
        rating(user_id, movie_id, rng.randint(1, 5))
        for user_id in range(num_users)
        for movie_id in rng.sample(range(num_movies), 20)
    ]
    for iterations in (1, 2):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ), counting_rows(spark) as metrics:
            tastes.train(
                make_table_df(spark, "ml_ratings", ratings), iterations=iterations
            )
        shuffle_counts.append(metrics.shuffled)
    assert shuffle_counts[1] - shuffle_counts[0] < 1.2 * (num_users + num_movies)


def test_training_iteration_does_not_shuffle_ratings_with_broadcast_disabled(
    spark, as_if_large
):
    rng, run_metrics = random.Random(6), []
    ratings = [
        rating(user_id, movie_id, rng.randint(1, 5))
        for user_id in range(200)
        for movie_id in range(200)
    ]
    for iterations in (1, 2):
        with counting_rows(spark) as metrics:
            tastes.train(
                make_table_df(spark, "ml_ratings", ratings), iterations=iterations
            )
        run_metrics.append(metrics)
    assert run_metrics[1].shuffled - run_metrics[0].shuffled < len(ratings) / 10
    assert run_metrics[1].bytes - run_metrics[0].bytes < 10 * len(ratings)


def test_more_blocks_do_not_increase_factor_replication(spark, monkeypatch):
    # At this size all copies of a factor vector would share a Parquet page, where compression hides the duplication.
    monkeypatch.setitem(blocks._SMALL_ROW_GROUPS, "compression", "none")
    ratings_df = spark.range(400_000).selectExpr(
        "id DIV 16 AS user_id",
        "pmod(xxhash64(id), 2000) AS movie_id",
        "1 + pmod(xxhash64(id, 1), 5) AS rating",
    )
    byte_counts = []
    for num_blocks in (2, 12):
        monkeypatch.setattr(blocks, "FEWEST_BLOCKS", num_blocks)
        with counting_rows(spark) as metrics:
            tastes.train(ratings_df, iterations=2)
        byte_counts.append(metrics.bytes)
    assert byte_counts[1] < 1.15 * byte_counts[0]


def test_multiple_block_groups_match_single_block_model(
    spark, as_if_large, monkeypatch
):
    rng, model_params = random.Random(8), []
    pairs = [(rng.randrange(300), rng.randrange(40)) for _ in range(600)]
    pairs += [pair for n in range(200) for pair in ((0, n), (n, 0))]
    ratings_df = make_table_df(
        spark, "ml_ratings", [rating(*pair, rng.randint(1, 5)) for pair in pairs]
    )
    for num_blocks in (1, blocks.BLOCKS_PER_GROUP + 3):
        monkeypatch.setattr(blocks, "FEWEST_BLOCKS", num_blocks)
        model = tastes.train(ratings_df, iterations=2)
        factor_rows = [
            row
            for factors_df in (model.users, model.movies)
            for row in sorted(factors_df.collect())
        ]
        model_params.append(
            np.array([[*scalars, *factors] for *scalars, factors in factor_rows])
        )
    assert model_params[1] == pytest.approx(model_params[0], abs=1e-12)


def test_blocked_training_with_skewed_keys_matches_reference_least_squares(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "PAIRS_PER_BATCH", 16)
    rng = random.Random(7)
    keys = ("user_id", "movie_id")
    pairs = {(rng.randrange(150), rng.randrange(150)) for _ in range(600)}
    pairs = sorted(pairs | {pair for n in range(200) for pair in ((0, n), (n, 0))})
    rating_values = np.array([rng.randint(1, 5) for _ in pairs], float)
    ratings_df = make_table_df(
        spark,
        "ml_ratings",
        [rating(*pair, float(value)) for pair, value in zip(pairs, rating_values)],
    )
    with counting_rows(spark) as metrics, checking_every_write():
        model = tastes.train(ratings_df, iterations=2)
    assert metrics.shuffled < 5 * len(pairs)

    ids = dict(zip(keys, np.array(pairs).T))
    factor_rows = {
        key: factors_df.orderBy(key).collect()
        for key, factors_df in zip(keys, (model.users, model.movies))
    }
    residuals = rating_values - rating_values.mean()
    for key, damping in tastes.DAMPING.items():
        biases = np.bincount(ids[key], residuals) / (np.bincount(ids[key]) + damping)
        assert [row.bias for row in factor_rows[key]] == pytest.approx(
            biases, abs=1e-12
        )
        residuals = residuals - biases[ids[key]]
    movie_factors = np.array([row.taste for row in factor_rows["movie_id"]])[
        ids["movie_id"]
    ]
    for user in factor_rows["user_id"]:
        user_mask = ids["user_id"] == user.user_id
        normal_matrix = movie_factors[user_mask].T @ movie_factors[
            user_mask
        ] + 0.1 * user_mask.sum() * np.eye(model.rank)
        assert user.taste == pytest.approx(
            np.linalg.solve(
                normal_matrix, residuals[user_mask] @ movie_factors[user_mask]
            ),
            abs=1e-12,
        )


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    def collect_predictions(rows):
        return collect_sorted(
            tastes.backtest(make_table_df(spark, "ml_ratings", rows), NEW_YEAR),
            "user_id",
            "movie_id",
            "predicted_rating",
        )

    altered_ratings = [
        {**row, "rating": 0.5} if "loaded_at" in row else row
        for row in make_polarized_ratings()
    ]
    assert [row[2] for row in collect_predictions(altered_ratings)] == pytest.approx(
        [row[2] for row in collect_predictions(make_polarized_ratings())], abs=1e-4
    )


def test_recommendations_match_user_preference_cluster(spark):
    ratings_df = make_table_df(spark, "ml_ratings", make_polarized_ratings())
    movies_df = make_table_df(
        spark, "ml_movies", ({"movie_id": movie_id} for movie_id in range(80))
    )
    recs_df = recommendations.recommend(tastes.train(ratings_df), ratings_df, movies_df)
    assert recs_df.count() == 1200
    assert recs_df.where("(user_id + movie_id) % 2 != 0").isEmpty()


def test_title_join_does_not_shuffle_final_recommendations(spark):
    num_users, num_movies = 2000, 20_000
    ratings_df = make_table_df(
        spark,
        "ml_ratings",
        [
            rating(user_id, user_id % 20, 1 + user_id % 5)
            for user_id in range(num_users)
        ],
    )
    movies_df = make_table_df(
        spark,
        "ml_movies",
        (
            {"movie_id": movie_id, "title": f"Film {movie_id}"}
            for movie_id in range(num_movies)
        ),
    )
    model = tastes.train(ratings_df, iterations=1)
    shuffle_counts = []
    for k in (1, 21):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
            recs_df = recommendations.recommend(model, ratings_df, movies_df, k)
            with counting_rows(spark) as metrics:
                assert materialize(recs_df).count() == k * num_users
        shuffle_counts.append(metrics.shuffled)
    assert shuffle_counts[1] - shuffle_counts[0] < num_users


def generate_latent_factors(rng, count, edge_cases):
    """Map IDs to `count` random (bias, factor vector) pairs with widely varying norms, followed by `edge_cases`."""
    scales = rng.choices([0.1, 0.5, 2], k=count)
    samples = [
        (rng.gauss(0, 0.4), [rng.gauss(0, scale) for _ in range(3)]) for scale in scales
    ]
    return dict(enumerate([*samples, *edge_cases]))


@pytest.mark.parametrize("places_per_block", [1, 16, recommendations.PLACES_PER_BLOCK])
def test_top_k_unrated_movies_match_brute_force_search(
    spark, as_if_large, monkeypatch, places_per_block
):
    monkeypatch.setattr(recommendations, "USERS_PER_TILE", 100)
    rng, zero_vector = random.Random(1), [0.0] * 3
    user_factors = generate_latent_factors(rng, 150, [(0.0, zero_vector)])
    movie_factors = generate_latent_factors(
        rng, 120, [(0.0, zero_vector), (3.0, zero_vector), (-9.0, [30.0, 0.0, 0.0])]
    )
    # Some rated movies are not in the catalog. One user has rated every movie, one all but two, and one none.
    rated_by_user = {
        user_id: rng.choices(range(140), k=rng.randrange(1, 200))
        for user_id in user_factors
    }
    rated_by_user |= {0: list(movie_factors), 1: list(movie_factors)[2:], 2: [None]}

    def make_factors_df(id_column, factors):
        rows = (
            (entity_id, bias, vector, math.hypot(*vector))
            for entity_id, (bias, vector) in factors.items()
        )
        return make_df(
            spark,
            f"{id_column} bigint, bias double, taste array<double>, length double",
            rows,
        )

    def brute_force_top_k(user_id):
        user_bias, user_vector = user_factors[user_id]
        scores = {
            movie_id: user_bias + movie_bias + math.sumprod(user_vector, movie_vector)
            for movie_id, (movie_bias, movie_vector) in movie_factors.items()
        }
        top_ids = sorted(
            scores.keys() - set(rated_by_user[user_id]), key=scores.get, reverse=True
        )[:5]
        return [
            (user_id, position, movie_id, pytest.approx(scores[movie_id]))
            for position, movie_id in enumerate(top_ids, 1)
        ]

    rated_df = make_df(
        spark,
        "user_id bigint, movie_id bigint",
        (
            (user_id, movie_id)
            for user_id in rated_by_user
            for movie_id in rated_by_user[user_id]
        ),
    )
    factor_dfs = make_factors_df("user_id", user_factors), make_factors_df(
        "movie_id", movie_factors
    )
    with checking_every_write():
        recs_df = recommendations.recommend_top_k(
            *factor_dfs, rated_df, 5, places_per_block
        )
    expected = [rec for user_id in user_factors for rec in brute_force_top_k(user_id)]
    assert (
        collect_sorted(recs_df, "user_id", "position", "movie_id", "score") == expected
    )


def test_recommendation_ratings_match_model_predictions(spark):
    ratings_df = make_table_df(
        spark, "ml_ratings", [*make_polarized_ratings(), rating(7, None, None)]
    )
    model = tastes.train(ratings_df)
    recs_df = recommendations.recommend(
        model,
        ratings_df,
        make_table_df(spark, "ml_movies", ({"movie_id": n} for n in range(90))),
    )
    columns = ("user_id", "movie_id", "predicted_rating")
    predicted_rows = collect_sorted(
        model.predict(recs_df.select("user_id", "movie_id")), *columns
    )
    assert collect_sorted(recs_df, *columns) == [
        (user_id, movie_id, pytest.approx(prediction))
        for user_id, movie_id, prediction in predicted_rows
    ]
