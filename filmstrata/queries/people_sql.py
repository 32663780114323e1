"""DuckDB SQL for the actor and director reports."""

from filmstrata.queries.common_sql import union_named_lists, mean, top_k_sql
from filmstrata.queries.silver_sql import SILVER_CAST_CREW

PEOPLE_PERFORMANCE = f"""
SELECT replace(category, 'actress', 'actor') AS role, primaryname, count(DISTINCT tconst) AS movie_count,
    {mean("imdb_rating", 2, decimals=1)} AS avg_rating, TRY_CAST(sum(numvotes) AS BIGINT) AS total_votes
FROM ({SILVER_CAST_CREW}) GROUP BY role, primaryname HAVING movie_count >= if(role = 'actor', 5, 3)"""

PEOPLE_COUNTS = f"""
SELECT count(*) FILTER (role = 'actor') AS actors, count(*) FILTER (role = 'director') AS directors
FROM ({PEOPLE_PERFORMANCE})"""


def _leaders_sql(role: str, metric: str) -> str:
    candidates_sql = f"SELECT * EXCLUDE (role) FROM ({PEOPLE_PERFORMANCE}) WHERE role = '{role}' AND {metric} IS NOT NULL"
    return top_k_sql(candidates_sql, f"{metric} DESC, primaryname", 15)


PEOPLE_LEADERS = union_named_lists(
    actors_by_rating=_leaders_sql("actor", "avg_rating"),
    directors_by_rating=_leaders_sql("director", "avg_rating"),
    directors_by_votes=_leaders_sql("director", "total_votes"),
)

_ACTOR_DIRECTOR_JOIN = f"""
(SELECT * FROM ({SILVER_CAST_CREW}) WHERE category != 'director') acting
JOIN (SELECT * FROM ({SILVER_CAST_CREW}) WHERE category = 'director') directing USING (tconst)"""

ACTOR_DIRECTOR_COMBOS = f"""
SELECT acting.primaryname AS actor, directing.primaryname AS director, count(DISTINCT tconst) AS movies_together,
    {mean("acting.imdb_rating", 2, decimals=1)} AS avg_rating
FROM {_ACTOR_DIRECTOR_JOIN} GROUP BY 1, 2 HAVING movies_together >= 2"""

TOP_PAIRS = top_k_sql(
    ACTOR_DIRECTOR_COMBOS, "movies_together DESC, actor, director", 15
)

COLLABORATION_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT acting.nconst AS person, directing.nconst AS partner FROM {_ACTOR_DIRECTOR_JOIN}
    WHERE acting.nconst != directing.nconst GROUP BY 1, 2 HAVING count(DISTINCT tconst) >= 2
),
links AS (SELECT * FROM (SELECT person, partner FROM pairs UNION SELECT partner, person FROM pairs)),
reached(origin, person) AS (
    SELECT person, person FROM links GROUP BY person HAVING person < min(partner)
    UNION SELECT origin, partner FROM reached JOIN links USING (person) WHERE partner > origin
)
SELECT person AS nconst, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, partners
FROM (SELECT person, min(origin) AS group_id FROM reached GROUP BY person)
    JOIN (SELECT person, count(*) AS partners FROM links GROUP BY person) USING (person)"""
