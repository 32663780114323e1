"""The star schema in DuckDB SQL."""

from filmstrata.queries.common_sql import (
    json_array_names,
    pieces,
    rounded_ratio,
    union_all,
)
from filmstrata.queries.silver_sql import (
    SILVER_CAST_CREW,
    SILVER_CATALOG,
    SILVER_IMDB_MOVIES,
    SILVER_MOVIES_METADATA,
    SILVER_USER_RATINGS,
)


def movie_dimension(metadata_sql: str, ratings_sql: str) -> str:
    columns = """movie_id, title, original_language, status, runtime, release_date, release_year, budget, revenue,
        imdb_id, tconst, imdb_rating, numvotes, tmdb_popularity, tmdb_vote_average, tmdb_vote_count,
        production_companies, genres_json"""
    return f"""
    SELECT row_number() OVER (ORDER BY {columns}) AS movie_sk, {columns}
    FROM (
        SELECT *, popularity AS tmdb_popularity, vote_average AS tmdb_vote_average,
            vote_count AS tmdb_vote_count, genres AS genres_json
        FROM ({metadata_sql}) LEFT JOIN (SELECT tconst, imdb_rating, numvotes FROM ({ratings_sql})) ON imdb_id = tconst
    )"""


DIM_MOVIES = movie_dimension(SILVER_MOVIES_METADATA, SILVER_IMDB_MOVIES)

DIM_GENRES = f"""
SELECT row_number() OVER (ORDER BY genre) AS genre_sk, genre
FROM (
    SELECT unnest({json_array_names("genres")}) AS genre FROM ({SILVER_MOVIES_METADATA})
    UNION SELECT unnest({pieces("genres", ",")}) FROM ({SILVER_IMDB_MOVIES})
) WHERE genre != ''"""

DIM_ACTORS = f"""
SELECT row_number() OVER (ORDER BY primaryname, nconst, category) AS actor_sk, nconst, primaryname, category
FROM ({SILVER_CAST_CREW}) WHERE category != 'director' GROUP BY nconst, primaryname, category"""

DIM_DIRECTORS = f"""
SELECT row_number() OVER (ORDER BY primaryname, nconst) AS director_sk, nconst, primaryname
FROM ({SILVER_CAST_CREW}) WHERE category = 'director' GROUP BY nconst, primaryname"""

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_sk, d::DATE AS full_date, year(d) AS year, quarter(d) AS quarter,
    month(d) AS month, strftime(d, '%b') AS month_name, day(d) AS day, dayofweek(d) AS day_of_week,
    strftime(d, '%a') AS day_name, week(d) AS week_of_year
FROM range(DATE '1950-01-01', DATE '2030-01-01', INTERVAL 1 DAY) calendar(d)"""

DIM_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY country) AS country_sk, country
FROM (SELECT unnest({pieces("country", ",")}) AS country FROM ({SILVER_CATALOG}))
WHERE country != '' GROUP BY country"""

FACT_RATINGS = SILVER_USER_RATINGS

FACT_CATALOG = SILVER_CATALOG

FACT_CAST_PERFORMANCE = f"SELECT * EXCLUDE (job, characters) FROM ({SILVER_CAST_CREW})"

FACT_MOVIE_FINANCIALS = f"""
SELECT movie_sk, movie_id, title, budget, revenue, revenue - budget AS profit,
    {rounded_ratio("100 * profit::HUGEINT", "budget", 2)} AS roi,
    {rounded_ratio("100 * profit::HUGEINT", "revenue", 2)} AS profit_margin,
    release_year, imdb_rating, numvotes, tmdb_popularity
FROM ({DIM_MOVIES}) WHERE budget > 0 AND revenue > 0"""

BRIDGE_MOVIE_GENRE = f"""
SELECT movie_sk, movie_id, title, genre_sk, genre
FROM (SELECT *, unnest({json_array_names("genres_json")}) AS genre FROM ({DIM_MOVIES})) JOIN ({DIM_GENRES}) USING (genre)"""

STAR_PROFIT_BY_GENRE_QUARTER = f"""
SELECT genre, quarter, count(*) AS fact_rows, count(DISTINCT fact.movie_id) AS movie_count,
    TRY_CAST(sum(fact.revenue) AS BIGINT) AS total_revenue, TRY_CAST(sum(profit) AS BIGINT) AS total_profit,
    sum(roi::DECIMAL(28,2))::DOUBLE / count(*) AS avg_roi
FROM ({FACT_MOVIE_FINANCIALS}) fact JOIN ({BRIDGE_MOVIE_GENRE}) USING (movie_sk) JOIN ({DIM_MOVIES}) USING (movie_sk)
    JOIN ({DIM_DATE}) ON full_date = release_date
GROUP BY genre, quarter"""

BUILD_STAR_SCHEMA = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys FROM ({query})"
    for table, key, query in (
        ("dim_movies", "movie_sk", DIM_MOVIES),
        ("dim_genres", "genre_sk", DIM_GENRES),
        ("dim_actors", "actor_sk", DIM_ACTORS),
        ("dim_directors", "director_sk", DIM_DIRECTORS),
        ("dim_date", "date_sk", DIM_DATE),
        ("dim_countries", "country_sk", DIM_COUNTRIES),
        ("fact_ratings", "movie_id", FACT_RATINGS),
        ("fact_movie_financials", "movie_sk", FACT_MOVIE_FINANCIALS),
        ("fact_catalog", "show_id", FACT_CATALOG),
        ("fact_cast_performance", "tconst", FACT_CAST_PERFORMANCE),
        ("bridge_movie_genre", "movie_sk", BRIDGE_MOVIE_GENRE),
    )
)
