"""The silver datasets in DuckDB SQL."""

from filmstrata.queries.common_sql import integer, number


def _utc_date(seconds: str) -> str:
    date_expr = f"DATE '1970-01-01' + floor({seconds} / 86400)::INTEGER"
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN {date_expr} END"


def typed_metadata(source: str) -> str:
    """Build the SQL that casts raw movie metadata to typed columns, retaining `loaded_at`."""
    release_date = """CASE WHEN regexp_full_match(raw.release_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        AND trim(raw.release_date) NOT LIKE '0000%' THEN TRY_CAST(trim(raw.release_date) AS DATE) END"""
    return f"""
    SELECT {integer("id")} AS movie_id, title, {integer("budget")} AS budget, {integer("revenue")} AS revenue,
        {number("popularity", "DOUBLE")} AS popularity, {number("vote_average", "DOUBLE")} AS vote_average,
        {integer("vote_count")} AS vote_count, genres, production_companies, {integer("runtime")} AS runtime,
        {release_date} AS release_date, year({release_date}) AS release_year, original_language, status, imdb_id, loaded_at
    FROM {source} raw WHERE movie_id IS NOT NULL AND title IS NOT NULL"""


def clean_catalog(source: str) -> str:
    date_added = """CASE WHEN regexp_full_match(raw.date_added, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *')
        THEN try_strptime(trim(raw.date_added), '%B %d, %Y')::DATE END"""
    return f"""
    SELECT show_id, type, title, director, cast_list AS cast_members, country, {date_added} AS date_added,
        year({date_added}) AS added_year, {integer("release_year")} AS release_year, rating AS maturity_rating,
        duration, listed_in AS genre, description
    FROM {source} raw WHERE title IS NOT NULL"""


SILVER_MOVIES_METADATA = (
    f"SELECT * EXCLUDE (loaded_at) FROM ({typed_metadata('movies_metadata')})"
)

SILVER_IMDB_MOVIES = """
SELECT tconst, primarytitle AS title, originaltitle, genres, startyear AS release_year,
    runtimeminutes AS runtime, averagerating AS imdb_rating, numvotes
FROM title_basics JOIN title_ratings USING (tconst)
WHERE titletype = 'movie' AND startyear IS NOT NULL AND numvotes >= 100"""

SILVER_MOVIE_RATINGS = """
SELECT movie_id, title, genres, sum(rating * 10)::DOUBLE / (10 * count(rating)) AS avg_rating,
    count(rating) AS rating_count, count(DISTINCT user_id) AS unique_users
FROM ml_ratings JOIN ml_movies USING (movie_id)
GROUP BY ALL HAVING rating_count >= 50"""

SILVER_CATALOG = clean_catalog("show_catalog")

SILVER_USER_RATINGS = f"""
SELECT user_id, movie_id, rating, {_utc_date("rating_timestamp")} AS rating_date,
    year(rating_date) AS rating_year, month(rating_date) AS rating_month, title, genres
FROM ml_ratings JOIN ml_movies USING (movie_id) WHERE rating_timestamp > 0"""

SILVER_TAGS = f"""
SELECT user_id, movie_id, tag, {_utc_date("tag_timestamp")} AS tag_date, title, genres
FROM ml_tags JOIN ml_movies USING (movie_id) WHERE tag IS NOT NULL"""

SILVER_CAST_CREW = """
SELECT tconst, nconst, category, job, characters, primaryname, primarytitle AS title, startyear AS release_year,
    averagerating AS imdb_rating, numvotes
FROM title_principals JOIN name_basics USING (nconst) JOIN title_basics USING (tconst)
    JOIN title_ratings USING (tconst)
WHERE category IN ('actor', 'actress', 'director') AND titletype = 'movie' AND numvotes >= 1000"""
