"""DuckDB reference queries for the corpus reports, written independently of the operators' algorithms."""

from filmstrata.llm.queries import SITE_RULES
from filmstrata.llm.url_filter import BLOCKLIST_VOCABULARY

_RULES = ", ".join(str(tuple(rule)) for rule in SITE_RULES)
_TERMS = ", ".join(
    map(
        str,
        [
            *((term, 1.0) for term in sorted(BLOCKLIST_VOCABULARY.strict)),
            *BLOCKLIST_VOCABULARY.soft.items(),
        ],
    )
)
_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id, coalesce(url, '') AS whole,
        translate(regexp_extract(whole, '://([^/?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(whole, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fits AS (
    SELECT page_id, site || folder AS rule, verdict
    FROM parts JOIN (VALUES {_RULES}) rules(verdict, site, folder)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), hits AS (
    SELECT page_id, term, weight::DOUBLE AS weight, count(*) AS n
    FROM (SELECT page_id, unnest(regexp_extract_all(lower(url_decode(whole)), '\pL+')) AS term FROM parts)
    JOIN (VALUES {_TERMS}) terms(term, weight) USING (term)
    GROUP BY ALL
), tallies AS (
    SELECT page_id, coalesce(sum(n) FILTER (weight = 1), 0)::INT AS strict_hits,
        coalesce(sum(n) FILTER (weight < 1), 0)::INT AS soft_hits,
        coalesce(sum(weight) FILTER (weight < 1), 0) AS soft_weight,
        coalesce(string_agg(term, ',' ORDER BY term), '') AS terms
    FROM parts LEFT JOIN hits USING (page_id) GROUP BY page_id
)
SELECT page_id, host, path, rule,
    coalesce(verdict, IF(strict_hits > 0 OR soft_weight >= 1, 'block', 'allow')) AS verdict,
    strict_hits, soft_hits, soft_weight, terms
FROM parts JOIN tallies USING (page_id) LEFT JOIN fits USING (page_id)
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(10, n_words)
), stretches AS (
    SELECT id AS doc_id, place, run[:size] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON len(run) >= size WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM stretches JOIN windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id WHERE NOT is_item GROUP BY id
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS run
    FROM placed
), judged AS (
    SELECT *, place + 49 <= size AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM ahead
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
