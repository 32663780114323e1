"""DuckDB SQL for the movie, genre and financial reports."""

from filmstrata.queries.common_sql import (
    json_array_names,
    union_named_lists,
    mean,
    top_k_sql,
    rounded_ratio,
)
from filmstrata.queries.ingestion_sql import feed_rows
from filmstrata.queries.silver_sql import (
    SILVER_IMDB_MOVIES,
    SILVER_MOVIE_RATINGS,
    SILVER_MOVIES_METADATA,
)

_TOP_MOVIE_COLUMNS = "tconst, title, numvotes, imdb_rating, release_year, genres"
_SCORED_MOVIES = f"SELECT {_TOP_MOVIE_COLUMNS} FROM ({SILVER_IMDB_MOVIES})"

TOP_MOVIES = union_named_lists(
    by_votes=top_k_sql(_SCORED_MOVIES, f"numvotes DESC, {_TOP_MOVIE_COLUMNS}", 100),
    by_rating=top_k_sql(
        f"{_SCORED_MOVIES} WHERE imdb_rating IS NOT NULL",
        f"imdb_rating DESC, {_TOP_MOVIE_COLUMNS}",
        100,
    ),
)

MOST_POPULAR_BY_YEAR = f"""
SELECT release_year, tconst, title, numvotes, imdb_rating
FROM ({top_k_sql(_SCORED_MOVIES, "numvotes DESC, tconst, title, imdb_rating", 1, per="release_year")})"""

YEAR_WINNERS = f"{MOST_POPULAR_BY_YEAR} WHERE release_year BETWEEN 2000 AND 2023"

MOVIES_WITH_GENRES = f"SELECT tconst, title, imdb_rating, numvotes, release_year, genres FROM ({SILVER_IMDB_MOVIES})"

_PER_GENRE = f"SELECT *, unnest({json_array_names('genres')}) AS genre FROM ({SILVER_MOVIES_METADATA})"

GENRE_PERFORMANCE = f"""
SELECT *, (rank() OVER (ORDER BY total_votes DESC NULLS FIRST))::INTEGER AS genre_popularity_rank
FROM (
    SELECT genre, count(*) AS total_movies, {mean("vote_average", 2, decimals=9)} AS avg_rating,
        {mean("revenue", 0)} AS avg_revenue, {mean("budget", 0)} AS avg_budget,
        {rounded_ratio("sum(revenue) * count(budget) - sum(budget) * count(revenue)", "count(revenue) * count(budget)", 0)}
            AS avg_profit,
        {mean("runtime", 1)} AS avg_runtime, TRY_CAST(sum(vote_count) AS BIGINT) AS total_votes
    FROM ({_PER_GENRE}) GROUP BY genre
)"""

GENRE_BY_YEAR = f"""
SELECT genre, release_year, count(*) AS movie_count, {mean("vote_average", 2, decimals=9)} AS avg_rating,
    {mean("revenue", 0)} AS avg_revenue
FROM ({_PER_GENRE}) WHERE release_year IS NOT NULL GROUP BY genre, release_year"""

GENRE_OPTIONS = f"SELECT DISTINCT genre FROM ({GENRE_BY_YEAR})"

_GENRE_MOVIES = f"SELECT * FROM ({GENRE_OPTIONS}) JOIN ({_SCORED_MOVIES}) ON contains(genres, genre)"

POPULAR_IN_GENRE = f"""
SELECT genre, position, tconst, title, imdb_rating, numvotes, release_year
FROM ({top_k_sql(_GENRE_MOVIES, "numvotes DESC, tconst, title, imdb_rating, release_year", 10, per="genre")})"""

GENRE_LEADERS = f"""
SELECT *, (row_number() OVER (ORDER BY avg_rating DESC, genre))::INTEGER AS rating_position,
    (row_number() OVER (ORDER BY avg_revenue DESC, genre))::INTEGER AS revenue_position,
    (row_number() OVER (ORDER BY total_movies DESC, genre))::INTEGER AS movies_position
FROM (
    SELECT genre, sum(movie_count)::BIGINT AS total_movies, {mean("avg_rating", 2, decimals=2)} AS avg_rating,
        {mean("avg_revenue", 0)} AS avg_revenue
    FROM ({GENRE_BY_YEAR}) GROUP BY genre
)"""

GENRE_HEADLINES = f"""
SELECT count(*) AS genres, min(genre) FILTER (rating_position = 1 AND avg_rating IS NOT NULL) AS best_rated,
    min(genre) FILTER (movies_position = 1) AS most_movies
FROM ({GENRE_LEADERS})"""

GENRE_TREND_MATRIX = f"""
SELECT release_year, count(*) FILTER (genre = 'Drama') AS drama, count(*) FILTER (genre = 'Comedy') AS comedy,
    count(*) FILTER (genre = 'Action') AS action
FROM ({_PER_GENRE}) WHERE release_year BETWEEN 1980 AND 2023
GROUP BY release_year HAVING drama + comedy + action > 0"""

_COMPARISON_COLUMNS = (
    "tconst, movie_id, scored.title, imdb_rating, avg_rating AS movielens_rating"
)

RATING_COMPARISON = f"""
SELECT {_COMPARISON_COLUMNS}
FROM ({SILVER_IMDB_MOVIES}) scored JOIN ({SILVER_MOVIE_RATINGS}) rated ON lower(scored.title) = lower(rated.title)"""

RATING_COMPARISON_BY_LINKS = f"""
SELECT {_COMPARISON_COLUMNS}
FROM (SELECT DISTINCT movie_id, printf('tt%07d', imdb_id) AS tconst FROM ({feed_rows("ml_links")}) WHERE imdb_id > 0)
    JOIN ({SILVER_IMDB_MOVIES}) scored USING (tconst) JOIN ({SILVER_MOVIE_RATINGS}) USING (movie_id)"""

MOVIE_FINANCIALS = f"""
SELECT movie_id, title, budget, revenue, revenue - budget AS profit,
    {rounded_ratio("100 * profit::HUGEINT", "budget", 2)} AS roi,
    {rounded_ratio("revenue", "budget", 2)} AS revenue_to_budget_ratio,
    {rounded_ratio("100 * profit::HUGEINT", "revenue", 2)} AS profit_margin, release_year, genres, production_companies
FROM ({SILVER_MOVIES_METADATA}) WHERE budget > 0 AND revenue > 0"""

FINANCIAL_SUMMARY = f"""
SELECT count(*) AS total, {mean("revenue", 0)} AS avg_rev, {mean("profit", 0)} AS avg_profit,
    {rounded_ratio("2 * median(round(roi * 100))", "200", 0)} AS med_roi
FROM ({MOVIE_FINANCIALS})"""

_LEADER_CANDIDATES = f"SELECT movie_id, title, budget, revenue, profit, roi, release_year FROM ({MOVIE_FINANCIALS})"
_LEADER_TIEBREAKERS = "movie_id, title, budget, revenue, release_year"

FINANCIAL_LEADERS = union_named_lists(
    revenue=top_k_sql(_LEADER_CANDIDATES, f"revenue DESC, {_LEADER_TIEBREAKERS}", 500),
    profit=top_k_sql(_LEADER_CANDIDATES, f"profit DESC, {_LEADER_TIEBREAKERS}", 10),
    roi=top_k_sql(
        f"{_LEADER_CANDIDATES} WHERE budget >= 1000000",
        f"roi DESC, {_LEADER_TIEBREAKERS}",
        10,
    ),
)

BUDGET_AGAINST_REVENUE = f"""
SELECT position, budget, revenue, budget / 1e6 AS budget_m, revenue / 1e6 AS revenue_m
FROM ({FINANCIAL_LEADERS}) WHERE list_name = 'revenue'"""

REVENUE_TREND = f"""
SELECT release_year, {mean("revenue", 0)} AS avg_revenue, avg_revenue / 1e6 AS avg_revenue_m
FROM ({MOVIE_FINANCIALS}) WHERE release_year BETWEEN 1980 AND 2023 GROUP BY release_year"""

# The sorted ROI values whose quartiles `approx_roi_quantiles` estimates.
SORTED_RETURNS = f"""
SELECT period, list(roi ORDER BY roi) AS returns
FROM (SELECT roi, unnest([release_year::VARCHAR, 'ALL']) AS period FROM ({MOVIE_FINANCIALS}))
WHERE period IS NOT NULL GROUP BY period"""
