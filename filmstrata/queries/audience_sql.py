"""DuckDB reference queries for the user rating and tag reports."""

from filmstrata.queries.common_sql import (
    MONTH_START,
    union_named_lists,
    mean,
    pieces,
    top_k_sql,
    rounded_ratio,
)
from filmstrata.queries.silver_sql import SILVER_TAGS, SILVER_USER_RATINGS

_AVG_RATING = f"{mean('rating', 2, decimals=1)} AS avg_rating"
_PER_GENRE = (
    f"SELECT *, unnest({pieces('genres', '|')}) AS genre FROM ({SILVER_USER_RATINGS})"
)

RATING_DISTRIBUTION = f"SELECT rating, count(*) AS rating_count FROM ({SILVER_USER_RATINGS}) GROUP BY rating"

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS rating_count, {_AVG_RATING}, min(rating_date) AS first_rating, max(rating_date) AS last_rating
FROM ({SILVER_USER_RATINGS}) GROUP BY user_id"""

TOP_USERS = top_k_sql(
    f"SELECT user_id, rating_count, avg_rating FROM ({USER_ACTIVITY})",
    "rating_count DESC, user_id",
    10,
)

RATING_TOTALS = f"""
SELECT sum(rating_count)::BIGINT AS total_ratings, count(*) AS unique_users,
    {rounded_ratio("sum(rating_count * round(users.avg_rating * 100)::BIGINT)", "100 * sum(rating_count)", 2)} AS avg_rating
FROM ({USER_ACTIVITY}) users"""

RATINGS_BY_YEAR = f"""
SELECT rating_year AS year, count(*) AS total_ratings, count(DISTINCT user_id) AS active_users, {_AVG_RATING}
FROM ({SILVER_USER_RATINGS}) WHERE rating_year IS NOT NULL GROUP BY rating_year"""

ACTIVITY_TREND = f"""
SELECT *, total_ratings / 1e3 AS ratings_k, active_users / 1e3 AS users_k FROM ({RATINGS_BY_YEAR}) WHERE year >= 2000"""

ENGAGEMENT_BY_GENRE = f"""
SELECT genre, count(*) AS rating_count, count(DISTINCT user_id) AS unique_users, {_AVG_RATING}
FROM ({_PER_GENRE}) GROUP BY genre"""

MOST_ENGAGING_GENRES = top_k_sql(
    f"SELECT genre, rating_count, rating_count / 1e3 AS ratings_k FROM ({ENGAGEMENT_BY_GENRE})",
    "rating_count DESC, genre",
    15,
)

# The exact counts that `approx_genre_audience` estimates.
EXACT_GENRE_AUDIENCE = f"""
SELECT genre, coalesce(rating_year::VARCHAR, 'ALL') AS period, count(*) AS rating_count,
    count(DISTINCT user_id) AS users
FROM ({_PER_GENRE}) WHERE rating_year IS NOT NULL GROUP BY genre, ROLLUP (rating_year)"""

TOP_RATED = f"""
SELECT movie_id, title, {_AVG_RATING}, count(rating) AS rating_count, genres
FROM ml_ratings JOIN ml_movies USING (movie_id) GROUP BY movie_id, title, genres HAVING rating_count >= 50"""

RATED_GENRES = (
    f"SELECT DISTINCT unnest({pieces('genres', '|')}) AS genre FROM ({TOP_RATED})"
)

_CANDIDATES = f"SELECT * FROM ({RATED_GENRES}) JOIN ({TOP_RATED}) ON contains(genres, genre) AND rating_count >= 100"

RECOMMEND_BY_GENRE = f"""
SELECT genre, position, movie_id, title, avg_rating, rating_count, genres
FROM ({top_k_sql(_CANDIDATES, "avg_rating DESC, rating_count DESC, movie_id, title, genres", 10, per="genre")})"""


def _shortlist_sql(condition: str, metric: str, k: int) -> str:
    return top_k_sql(
        f"SELECT * FROM ({TOP_RATED}) WHERE {condition}",
        f"{metric} DESC, movie_id, title, genres",
        k,
    )


MOVIE_SHORTLISTS = union_named_lists(
    most_rated=_shortlist_sql("true", "rating_count", 15),
    popular_but_disliked=_shortlist_sql(
        "avg_rating < 2.5 AND rating_count > 100", "rating_count", 10
    ),
    best=_shortlist_sql("avg_rating >= 4 AND rating_count >= 500", "rating_count", 15),
    hidden_gems=_shortlist_sql(
        "avg_rating >= 4 AND rating_count <= 200", "avg_rating", 15
    ),
)

MOVIES_BY_TAG = f"""
SELECT tag, title, count(*) AS tag_count, count(DISTINCT user_id) AS unique_users FROM ({SILVER_TAGS}) GROUP BY ALL"""

TOP_TAG_MOVIES = f"""
SELECT (dense_rank() OVER (ORDER BY tag_total DESC, tag))::INTEGER AS tag_position, tag, tag_total,
    (row_number() OVER (PARTITION BY tag ORDER BY tag_count DESC, title))::INTEGER AS position,
    title, tag_count, unique_users
FROM (SELECT *, (sum(tag_count) OVER (PARTITION BY tag))::BIGINT AS tag_total FROM ({MOVIES_BY_TAG}))
QUALIFY tag_position <= 20 AND position <= 10"""

MOST_TAGGED_MOVIES = top_k_sql(
    f"""SELECT title, sum(tag_count)::BIGINT AS tag_count, sum(unique_users)::BIGINT AS unique_users
    FROM ({MOVIES_BY_TAG}) GROUP BY title""",
    "tag_count DESC, title",
    15,
)

# The held-out user-movie pairs scored by `predict_ratings`, with both baseline predictions.
HELD_OUT_RATINGS = f"""
WITH usable AS (FROM ml_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
training AS (FROM usable WHERE loaded_at < {MONTH_START})
SELECT user_id, movie_id, avg(rating) AS actual_rating,
    (SELECT count(*) FROM training WHERE user_id = later.user_id) AS user_history,
    (SELECT avg(rating) FROM training) AS overall_mean,
    (SELECT avg(rating) FROM training WHERE movie_id = later.movie_id) AS movie_mean
FROM usable later WHERE loaded_at >= {MONTH_START} GROUP BY user_id, movie_id"""
