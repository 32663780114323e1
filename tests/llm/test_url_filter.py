"""Test site rules and weighted vocabulary matching on synthetic, hand-classified URLs."""

import pytest

from filmstrata.llm.queries import SITE_RULES
from filmstrata.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted

RULE_MATCH_CASES = {
    "https://A.Example.COM/en/Page?q=1#top": (
        "a.example.com",
        "/en/Page",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/casino": (
        "m.www.example.com",
        "/en/casino",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.net?next=/es/": ("example.net", "", None, "allow"),
    "http://net/fr/a://b/c\nd": ("net", "/fr/a://b/c\nd", "net/fr/", "block"),
    "http://ÉX.example.net:80/fr/": ("Éx.example.net:80", "/fr/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
TERM_MATCH_CASES = {
    "http://CASINO24.example.org/": ("block", 1, 0, ["casino"]),
    "xxx": ("block", 1, 0, ["xxx"]),
    "http://example.org/?q=c%61sino": ("block", 1, 0, ["casino"]),
    "http://essex.example.org/freedom/alphabets/sexé": ("allow", 0, 0, []),
    "http://example.org/free/free/free": ("allow", 0, 3, ["free"]),
    "http://example.org/hot-track": ("allow", 0, 2, ["hot", "track"]),
    "http://example.org/win-hot-prize": ("block", 0, 3, ["hot", "prize", "win"]),
    "http://free-bets.example.org/": ("block", 0, 2, ["bets", "free"]),
    f"http://example.org/{'long/' * 300_000}porn": ("block", 1, 0, ["porn"]),
}


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(pages(spark, enumerate(RULE_MATCH_CASES)), SITE_RULES)
    assert [row[1:5] for row in collect_sorted(classified_df)] == list(
        RULE_MATCH_CASES.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    classified_df = classify_urls(pages(spark, enumerate(TERM_MATCH_CASES)))
    actual = collect_sorted(
        classified_df, "page_id", "verdict", "strict_hits", "soft_hits", "terms"
    )
    assert [row[1:] for row in actual] == list(TERM_MATCH_CASES.values())


def test_matches_overlapping_multiword_terms(spark):
    vocabulary = Vocabulary(frozenset(), {"get-rich": 0.5, "rich-quick": 0.5})
    classified_df = classify_urls(
        pages(spark, [(1, "http://example.org/get-rich-quick")]), (), vocabulary
    )
    assert classified_df.first().verdict == "block"


def test_classifies_rows_with_null_or_duplicate_ids(spark):
    classified_df = classify_urls(pages(spark, [(None, "xxx"), (1, "a"), (1, "a")]))
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (None, "block"),
        (1, "allow"),
        (1, "allow"),
    ]
    assert classify_urls(pages(spark, [])).collect() == []


def test_invalid_config_raises_value_error(spark):
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [SiteRule("deny", "org")])
    with pytest.raises(ValueError):
        Vocabulary(frozenset(), {"free": 1.0})
