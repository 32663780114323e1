"""Detect and redact passwords, keys and tokens, using only built-in Spark functions.

Three regex rules match known secret formats. Any other long token is scored by two character-level Markov models, one
for random strings and one for ordinary identifiers, and is flagged if it is far more likely under the first.
Scanning is a single pass with no shuffle. The models are stored as one 66 by 66 table, regardless of training data.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import sample_texts, sanitize_text
from filmstrata.llm.expressions import let, prefix_scan, span, substrings

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_RUN = "[0-9a-f]{32,}"
LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}+={0,2}"
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

TRAINING_TEXTS = 1_000
TRAINING_STRINGS = 20_000
MIN_LOG_RATIO = 10.0
REDACTION_PLACEHOLDER = "[SECRET]"

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+", "/_-")
_CLASS_OF = {character: members for members in _CLASSES for character in members}
_ALPHABET = "".join(_CLASSES)
# Interpolation weight of the character-class model, so that words in an unseen language are not flagged as random.
_CLASS_SHARE = 0.5
# Weight of the uniform distribution, so that no single unseen bigram dominates a token's score.
_UNIFORM_SHARE = 0.02


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratios of each character transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]
    min_log_ratio: float = MIN_LOG_RATIO

    @classmethod
    def fit(cls, samples: DataFrame) -> StringModel:
        """Train on all rows of `sample` and `is_random`. If either label is missing, the model flags nothing."""
        bigrams = samples.select(
            "is_random",
            F.explode(F.regexp_extract_all("sample", F.lit("(?=(..))"))).alias("pair"),
        )
        valid_bigrams = bigrams.where(F.translate("pair", _ALPHABET, "") == "").dropna()
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            valid_bigrams.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][tuple(bigram)] = count
        if not all(counts.values()):
            return cls((0.0,) * len(_ALPHABET) ** 2)
        return cls(
            tuple(
                math.log(p / q)
                for p, q in zip(
                    _transition_probabilities(counts[True]),
                    _transition_probabilities(counts[False]),
                )
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Compute the log-likelihood ratio of random versus ordinary, skipping characters outside the alphabet."""
        table = F.split(
            F.lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        codes = F.transform(
            F.split(token, ""),
            lambda character: F.instr(F.lit(_ALPHABET), character) - 1,
        )

        def add_transition(acc: Column, code: Column) -> Column:
            ratio = F.coalesce(table[acc.previous * len(_ALPHABET) + code], F.lit(0.0))
            return F.struct(code.alias("previous"), (acc.total + ratio).alias("total"))

        initial = F.struct(
            F.lit(None).cast("int").alias("previous"), F.lit(0.0).alias("total")
        )
        return F.aggregate(
            F.filter(codes, lambda code: code >= 0), initial, add_transition
        ).total

    def looks_random(self, token: Column) -> Column:
        return self.log_ratio(token) >= self.min_log_ratio


def build_training_strings(
    documents: DataFrame,
    texts: int = TRAINING_TEXTS,
    max_samples: int = TRAINING_STRINGS,
) -> DataFrame:
    """Generate synthetic samples for `StringModel.fit` from an unlabeled corpus, at most `max_samples` per label.

    Negatives are three-word phrases from at most `texts` documents, excluding rule matches, formatted in common
    identifier styles. Positives are digests of those phrases in common key encodings.
    """
    clean_text = F.regexp_replace(
        sanitize_text(), f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_RUN}", " "
    )
    phrase_regex = F.lit(
        r"(?<![A-Za-z0-9])[A-Za-z0-9]{1,40}+(?:[^A-Za-z0-9]++[A-Za-z0-9]{1,40}+){2}"
    )
    matches = sample_texts(documents.select("text"), texts).select(
        F.explode(F.regexp_extract_all(clean_text, phrase_regex, 0))
    )
    phrases = matches.select(
        F.regexp_replace("col", "[^A-Za-z0-9]+", " ").alias("phrase")
    ).distinct()
    phrase = F.col("phrase")
    phrase_hash = F.abs(F.hash("phrase").cast("bigint"))
    identifiers = [
        *(
            F.translate(F.lower(phrase), " ", separator)
            for separator in ("", "_", "-", "/")
        ),
        F.translate(F.upper(phrase), " ", "_"),
        F.translate(F.initcap(phrase), " ", ""),
        F.concat(
            F.lower(F.left(phrase, F.lit(1))),
            F.substr(F.translate(F.initcap(phrase), " ", ""), F.lit(2)),
        ),
        F.concat(
            F.translate(phrase, " ", "_"),
            F.lit("_"),
            (phrase_hash % 99_991).cast("string"),
        ),
    ]
    digest = F.left(F.sha2(phrase, 256), F.lit(48))
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
    ]
    negative, positive = (
        F.array(*styles)[(phrase_hash % len(styles)).cast("int")]
        for styles in (identifiers, keys)
    )
    labeled_samples = F.stack(
        F.lit(2), negative, F.lit(False), positive, F.lit(True)
    ).alias("sample", "is_random")
    return (
        phrases.orderBy(F.xxhash64(phrase), phrase)
        .limit(max_samples)
        .select(labeled_samples)
    )


def secret_spans(
    text: Column, model: StringModel, whole_matches: bool = False
) -> Column:
    """Return the `start`, `end` and `kind` of each secret in a text, sorted by start and then by `KINDS` order.

    Offsets are in code points, with an exclusive end. An `assign` span covers only the value, unless `whole_matches`
    is set, in which case it starts at the key name. Spans of different kinds may overlap. A null text has no spans.
    """

    def extract_assigned_secret(assignment: Column) -> Column:
        value = F.regexp_extract(assignment, ASSIGNMENT, 1)
        return let(
            value,
            lambda v: F.when(
                F.length(v) >= MIN_VALUE_LENGTH, assignment if whole_matches else v
            ),
        )

    def find_sorted_spans(sanitized: Column) -> Column:
        spans = F.concat(
            _find_match_spans(sanitized, "assign", ASSIGNMENT, extract_assigned_secret),
            _find_match_spans(sanitized, "access", ACCESS_KEY),
            _find_match_spans(sanitized, "hex", HEX_RUN),
            _find_match_spans(
                sanitized,
                "random",
                LONG_TOKEN,
                lambda token: F.when(model.looks_random(token), token),
            ),
        )
        return F.transform(
            F.sort_array(spans), lambda secret: secret.dropFields("rank")
        )

    return let(sanitize_text(text), find_sorted_spans)


def scan_secrets(
    documents: DataFrame, model: StringModel, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and `secrets` (see `secret_spans`) for each row, including duplicates."""
    return documents.select(
        "doc_id", secret_spans(F.col("text"), model, whole_matches).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, model: StringModel, placeholder: str = REDACTION_PLACEHOLDER
) -> DataFrame:
    """Replace secrets in `text` with `placeholder`, merging overlapping spans, and update `n_chars` if present.

    Rows without secrets, including those with a null text, are returned unchanged.
    """
    text = sanitize_text("row.text")
    secrets = F.col("secrets")
    row = F.col("row")
    scanned = documents.select(
        F.struct("*").alias("row"), secret_spans(F.col("text"), model).alias("secrets")
    )
    gap_starts = F.concat(F.array(F.lit(0)), prefix_scan(secrets.end, F.greatest))
    gaps = F.zip_with(gap_starts, F.array_append(secrets.start, F.length(text)), span)
    segments = substrings(text, F.filter(gaps, lambda gap: gap.end >= gap.start))
    redacted = scanned.select(
        row,
        F.when(F.size(secrets) > 0, F.array_join(segments, placeholder)).alias(
            "blanked"
        ),
    )
    columns = {name: row[name] for name in documents.columns}
    updates = {"text": F.col("blanked"), "n_chars": F.length("blanked")}
    columns |= {
        name: F.coalesce(updated, row[name])
        for name, updated in updates.items()
        if name in columns
    }
    return redacted.select(*(column.alias(name) for name, column in columns.items()))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    extract_secret: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Find the spans of leftmost, non-overlapping matches. `extract_secret` returns a match's secret suffix, or null.

    Spark doesn't return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        rank = F.lit(KINDS.index(kind)).alias("rank")
        kind_col = F.lit(kind).alias("kind")
        spans = F.zip_with(
            ends,
            lengths,
            lambda end, n: F.struct(
                (end - n).alias("start"), rank, end.alias("end"), kind_col
            ),
        )
        secrets = F.filter(spans, lambda candidate: candidate.start.isNotNull())
        return F.when(F.array_max(lengths) > 0, secrets).otherwise(F.array())

    def locate_secrets(matches: Column) -> Column:
        return let(
            F.transform(matches, lambda match: F.length(extract_secret(match))),
            lambda lengths: build_spans(matches, lengths),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_secrets)


def _transition_probabilities(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Compute character transition probabilities, smoothed with character-class transition probabilities."""
    char_totals = Counter()
    class_transitions = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CLASS_OF[first]] += count
        class_transitions[_CLASS_OF[first], _CLASS_OF[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_OF[first]
        target = _CLASS_OF[second]
        class_prob = (
            (class_transitions[source, target] + 1)
            / (class_totals[source] + len(_CLASSES))
            / len(target)
        )
        bigram_prob = (counts[first, second] + class_prob) / (char_totals[first] + 1)
        smoothed = _CLASS_SHARE * class_prob + (1 - _CLASS_SHARE) * bigram_prob
        return (1 - _UNIFORM_SHARE) * smoothed + _UNIFORM_SHARE / len(_ALPHABET)

    return [
        estimate_probability(first, second)
        for first, second in product(_ALPHABET, repeat=2)
    ]
