"""Classify pages by URL alone, before any content processing.

Site rules take precedence. Other URLs are matched against a weighted vocabulary with a single Aho-Corasick automaton,
so the cost doesn't grow with the vocabulary size. There is no shuffle, so hot hosts cause no skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import sanitize_text

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "struct<strict_hits: int, soft_hits: int, soft_weight: double, terms: array<string>>"


class SiteRule(NamedTuple):
    """The `verdict` for a lower-case `host` and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Lower-case terms. A URL is blocked by any `strict` term, or by distinct `soft` terms with total weight >= 1."""

    strict: frozenset[str]
    soft: Mapping[str, float]

    def __post_init__(self) -> None:
        if not self.strict and not self.soft:
            raise ValueError("a vocabulary needs a term")
        if not all(0 < weight < 1 for weight in self.soft.values()):
            raise ValueError("a soft term must weigh more than 0 and less than 1")


# Terms that indicate adult, gambling, drug, piracy and advertising sites, grouped by decreasing confidence.
STRICT_TERMS = "camgirl casino cialis hentai keygen porn porno viagra warez xxx"
STRONG_TERMS = "ads adult bet bets betting cheap escort free jackpot nude payday pills poker replica sex slots spam"
WEAK_TERMS = "bonus click crack dating discount girls hot loans pharmacy prize torrent track webcam win"
BLOCKLIST_VOCABULARY = Vocabulary(
    frozenset(STRICT_TERMS.split()),
    dict.fromkeys(STRONG_TERMS.split(), 0.625)
    | dict.fromkeys(WEAK_TERMS.split(), 0.375),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = BLOCKLIST_VOCABULARY,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and the `term_hits` fields for each row.

    The host follows the first `://` and has its ASCII letters lower-cased; the path runs from the end of the host to
    `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule applies, with ties broken
    by input order. If no rule matches, `rule` is null and the verdict falls back to the vocabulary, which allows
    null URLs.
    """
    url = sanitize_text("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_urls = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        term_hits(F.col("url"), vocabulary).alias("hits"),
    )
    term_verdict = F.when(
        F.expr("hits.strict_hits > 0 OR hits.soft_weight >= 1"), BLOCK
    ).otherwise(ALLOW)
    return parsed_urls.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", term_verdict).alias("verdict"),
        "hits.*",
    )


def term_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct with `strict_hits` and `soft_hits` counts, the distinct matched `terms` and their `soft_weight`.

    The whole URL is searched after percent-decoding and lower-casing. A term matches only if it has no letter on
    either side, so `sex` does not match in `essex`, but `casino` matches in `casino24`.
    """

    @F.arrow_udf(_HITS_SCHEMA)
    def term_hits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary.strict | vocabulary.soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        fields = {
            "strict_hits": pa.int32(),
            "soft_hits": pa.int32(),
            "soft_weight": pa.float64(),
        }
        result_type = pa.struct(fields | {"terms": pa.list_(pa.string())})
        for urls in batches:
            yield pa.array(
                [
                    _summarize_hits(
                        _find_whole_word_terms(automaton, raw_url), vocabulary
                    )
                    for raw_url in urls.to_pylist()
                ],
                result_type,
            )

    return term_hits_udf(sanitize_text(url))


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    dotted_host = F.concat(F.lit("."), "host")
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule can {ALLOW} or {BLOCK}, not {verdict}")
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
    return matched_rule


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    padded = f" {unquote(url).lower()} "
    return [
        term
        for end_idx, term in automaton.iter(padded, 1, len(padded) - 1)
        if not padded[end_idx - len(term)].isalpha()
        and not padded[end_idx + 1].isalpha()
    ]


def _summarize_hits(
    hits: list[str], vocabulary: Vocabulary
) -> tuple[int, int, float, list[str]]:
    soft_hits = [term for term in hits if term not in vocabulary.strict]
    soft_weight = sum(vocabulary.soft[term] for term in sorted(set(soft_hits)))
    return len(hits) - len(soft_hits), len(soft_hits), soft_weight, sorted(set(hits))
