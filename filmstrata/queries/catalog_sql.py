"""DuckDB reference queries for the streaming catalog reports."""

from filmstrata.queries.common_sql import pieces
from filmstrata.queries.silver_sql import SILVER_CATALOG

CATALOG_SUMMARY = f"""
SELECT count(*) AS total_titles, sum(if(type = 'Movie', 1, 0))::BIGINT AS movies_count,
    sum(if(type = 'TV Show', 1, 0))::BIGINT AS tv_shows_count, 100 * movies_count / total_titles AS movie_share
FROM ({SILVER_CATALOG})"""

CATALOG_TYPE_COUNTS = f"""
SELECT unnest(['Movie', 'TV Show']) AS type, unnest([movies_count, tv_shows_count]) AS title_count
FROM ({CATALOG_SUMMARY})"""

CATALOG_ADDED_BY_YEAR = f"""
SELECT added_year, count(*) AS titles_added, count(*) FILTER (type = 'Movie') AS movies_added,
    count(*) FILTER (type = 'TV Show') AS tv_shows_added
FROM ({SILVER_CATALOG}) WHERE added_year IS NOT NULL GROUP BY added_year"""

CATALOG_GROWTH = f"{CATALOG_ADDED_BY_YEAR} HAVING added_year >= 2010"

CATALOG_BREAKDOWN = f"""
WITH titles AS ({SILVER_CATALOG})
SELECT facet, label, count(*) AS title_count,
    (row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, label))::INTEGER AS position
FROM (
    SELECT 'country' AS facet, unnest({pieces("country", ",")}) AS label FROM titles
    UNION ALL SELECT 'genre', unnest({pieces("genre", ",")}) FROM titles
    UNION ALL SELECT 'maturity', maturity_rating FROM titles WHERE maturity_rating IS NOT NULL
) GROUP BY facet, label"""
