"""Score documents for toxicity by matching their clauses against a weighted pattern grammar.

Training on labelled documents learns which words or stems are insults, in any language, and calibrates the total
weight of a document's matched clauses to a probability. Scoring is a single pass over whole texts with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filmstrata.llm.abuse_grammar import (
    HARM,
    INSULT,
    OTHER,
    WORDS_BY_ROLE,
    build_clause_grammar,
)
from filmstrata.llm.arrays import text_chunks
from filmstrata.llm.corpus import store, sanitize_text
from filmstrata.llm.fingerprints import sketch
from filmstrata.llm.transducers import Transducer
from filmstrata.session import shuffle_partitions
from filmstrata.sources.scratch import scratch_scope

TRAINING_DOCUMENTS = 20_000
CANDIDATE_STEMS = 2_000
REJECT_AT = 0.3
# A learned insult must be this many times as frequent in toxic documents as in non-toxic ones, with a statistically
# significant log-likelihood ratio.
MIN_RATE_RATIO = 8
MIN_LOG_LIKELIHOOD = 7
# This many insults explain a toxic label, so that it is not attributed to the document's other words.
ENOUGH_INSULTS = 2
STEM_LETTERS = range(4, 11)

_SKETCH_SIZE = 16
_WORD_END = "$"
_CLAUSE_END = r"[.!?;\n]"
_TOKEN = re.compile(r"""[^\W\d_]+(?:'t\b)?|["“”„«»,]""")
_PRIOR = (-3.5, 1.5, 0.75)
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult `stems` and logistic regression `weights` (intercept, log evidence, log evidence density).

    A stem matches words by prefix, or exactly if it ends in `$`. The untrained model uses only the grammar's English
    vocabulary.
    """

    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = _PRIOR

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: int = TRAINING_DOCUMENTS,
    ) -> ToxicityModel:
        """Train on at most `sample_size` of the documents that `labels` marks as `toxic` (1) or not (0).

        Null labels and ids are skipped, an id with conflicting labels is treated as toxic, and near-duplicate texts
        count once. Returns the untrained model if there are no labels.
        """
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.expr("max(INT(toxic)) > 0 AS toxic"))
        )
        sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
        texts = documents.select("doc_id", sanitize_text().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        with scratch_scope():
            sample = _deduplicate_sample(texts)
            model = cls(_choose_stems(_candidate_stems(sample)))
            with_weight = sample.withColumn(
                "weight", model.evidence(F.col("text")).weight
            )
            features = with_weight.select(
                "name", "toxic", *_features(F.col("weight"), F.length("text"))
            )
            rows = np.array(
                features.orderBy("name").drop("name").take(sample_size), float
            ).reshape(-1, 4)
        return replace(model, weights=_calibrate(rows[:, 1:], rows[:, 0]))

    def evidence(self, text: Column) -> Column:
        """Return a struct with the number of matched `clauses` in the text and their total `weight`."""
        stems = self.stems
        grammar = build_clause_grammar()

        @F.arrow_udf("struct<clauses: bigint, weight: double>")
        def evidence_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(_compute_evidence(texts, stems, grammar)))

        return evidence_udf(sanitize_text(text))

    def probability(self, weight: Column, text_length: Column) -> Column:
        log_odds = sum(
            coef * feature
            for coef, feature in zip(self.weights, _features(weight, text_length))
        )
        return 1 / (1 + F.exp(-log_odds))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the number of matched `clauses`, their `weight` and a `score` from 0 to 1 for each row.

    Duplicate rows are preserved, and the score depends only on the text. All texts without a matched clause,
    including null and empty ones, get the same low score.
    """
    return _with_scores(documents.select("doc_id", "text"), model).select(
        "row.doc_id", "evidence.*", "score"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_AT
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return (
        _with_scores(documents, model).where(F.col("score") < threshold).select("row.*")
    )


def _with_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    with_evidence = documents.select(
        F.struct("*").alias("row"), model.evidence(F.col("text")).alias("evidence")
    )
    text_length = F.coalesce(F.length("row.text"), F.lit(0))
    return with_evidence.withColumn(
        "score", model.probability(F.col("evidence.weight"), text_length)
    )


def _features(weight: Column, text_length: Column) -> list[Column]:
    return [F.lit(1.0), F.log1p(weight), F.log1p(1000 * weight / (text_length + 500))]


def _compute_evidence(
    texts: pa.Array, stems: tuple[str, ...], grammar: Transducer
) -> Iterator[pa.StructArray]:
    role_by_word = {
        word: role for role, words in WORDS_BY_ROLE.items() for word in words.split()
    }
    # The grammar cannot match a clause without one of these terms, so only clauses that contain one are tokenized.
    prefilter_pattern = "|".join(
        [*WORDS_BY_ROLE[INSULT].split(), *WORDS_BY_ROLE[HARM].split(), *stems]
    ).replace(_WORD_END, "")

    def get_role(word: str) -> str:
        return role_by_word.get(word) or (
            INSULT if (word + _WORD_END).startswith(stems) else OTHER
        )

    for chunk in text_chunks(texts):
        lowercased = pc.utf8_lower(chunk)
        candidate_idx = np.flatnonzero(
            pc.match_substring_regex(lowercased, prefilter_pattern)
        )
        clauses = pc.split_pattern_regex(lowercased.take(candidate_idx), _CLAUSE_END)
        is_candidate = pc.match_substring_regex(clauses.flatten(), prefilter_pattern)
        row_idx = candidate_idx[
            clauses.value_parent_indices().filter(is_candidate).to_numpy()
        ]
        candidate_clauses = clauses.flatten().filter(is_candidate).to_pylist()
        weights = np.array(
            [
                grammar.weigh(map(get_role, _TOKEN.findall(clause.replace("’", "'"))))
                for clause in candidate_clauses
            ]
        )
        match_counts = np.bincount(row_idx[weights > 0], minlength=len(chunk))
        total_weights = np.bincount(row_idx, weights, minlength=len(chunk)).astype(
            float
        )
        yield pa.StructArray.from_arrays(
            [match_counts, total_weights], ["clauses", "weight"]
        )


def _deduplicate_sample(texts: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping texts that rank first within their label for most of their sketch hashes.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("name"), "text", "toxic")
    # The data is small but CPU-intensive, so set the partition count explicitly to prevent size-based coalescing.
    partitioned = keyed.repartition(shuffle_partitions(texts.sparkSession), "name")
    sample = store(
        partitioned.distinct().withColumn("sketch", sketch(F.col("text"), _SKETCH_SIZE))
    )
    hashes = sample.selectExpr(
        "struct(name, size(sketch) AS size) AS owner",
        "toxic",
        "explode_outer(sketch) AS hash",
    )
    first_seen_counts = (
        hashes.groupBy("toxic", "hash")
        .agg(F.min("owner").alias("owner"))
        .groupBy("owner")
        .count()
    )
    canonical_keys = store(
        first_seen_counts.where("2 * count > owner.size").select("owner.name")
    )
    return sample.join(F.broadcast(canonical_keys), "name", "left_semi")


def _candidate_stems(sample: DataFrame) -> list[Row]:
    """Return the stems most associated with toxic documents, in rank order.

    Each row includes the stem's counts in the toxic `documents` and `uses_needed`, the minimum number of toxic
    occurrences given its non-toxic count.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    words = sample.select(
        F.when(F.col("toxic"), F.col("name")).alias("document"),
        F.explode(tokens).alias("word"),
    )
    # All non-toxic documents are aggregated under a single null key.
    word_counts = store(words.groupBy("document", "word").count())
    non_toxic_count = F.coalesce(
        F.sum(F.when(F.isnull("document"), F.col("count"))), F.lit(0)
    )
    total_words, non_toxic_words = word_counts.agg(
        F.sum("count"), non_toxic_count
    ).first()
    if not non_toxic_words or total_words == non_toxic_words:
        return []
    prefixes = [
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in STEM_LETTERS
    ]
    stems = word_counts.select(
        "*",
        F.explode(F.array(F.concat("word", F.lit(_WORD_END)), *prefixes)).alias("stem"),
    )
    stem_counts = (
        stems.dropna(subset="stem")
        .groupBy("stem", "document")
        .agg(F.sum("count").alias("count"))
    )
    capped_toxic_count = F.when(
        F.isnotnull("document"), F.least("count", F.lit(2 * ENOUGH_INSULTS))
    )
    stem_stats = stem_counts.groupBy("stem").agg(
        F.collect_list(
            F.when(F.isnotnull("document"), F.struct("document", "count"))
        ).alias("documents"),
        F.sum(capped_toxic_count).alias("uses"),
        non_toxic_count.alias("other_uses"),
    )
    toxic_uses = F.col("uses")
    non_toxic_uses = F.col("other_uses")
    non_toxic_share = non_toxic_words / total_words
    log_likelihood_ratio = sum(
        F.coalesce(
            count * F.log(count / (toxic_uses + non_toxic_uses) / share), F.lit(0.0)
        )
        for count, share in (
            (toxic_uses, 1 - non_toxic_share),
            (non_toxic_uses, non_toxic_share),
        )
    )
    uses_needed = (
        (non_toxic_uses + 1) * MIN_RATE_RATIO * (1 - non_toxic_share) / non_toxic_share
    ).alias("uses_needed")
    is_significant = (
        (toxic_uses >= uses_needed)
        & (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD)
        & (F.size("documents") > 1)
    )
    is_known_insult = F.col("stem").isin(
        [word + _WORD_END for word in WORDS_BY_ROLE[INSULT].split()]
    )
    sort_order = [
        is_known_insult.desc(),
        log_likelihood_ratio.desc(),
        F.length("stem").desc(),
        F.col("stem"),
    ]
    return (
        stem_stats.where(is_known_insult | is_significant)
        .orderBy(*sort_order)
        .select("stem", "documents", uses_needed)
        .take(CANDIDATE_STEMS)
    )


def _choose_stems(candidates: Iterable[Row]) -> tuple[str, ...]:
    """Greedily select stems that cover more than one document not yet explained by higher-ranked stems.

    A stem that is a prefix of already selected stems is evaluated on its additional matches and, if selected,
    replaces them.
    """
    selected: dict[str, Row] = {}
    insult_counts = Counter()
    for candidate in candidates:
        subsumed = [
            other for stem, other in selected.items() if stem.startswith(candidate.stem)
        ]
        marginal_counts = Counter(dict(candidate.documents))
        for other in subsumed:
            marginal_counts -= dict(other.documents)
        is_frequent = marginal_counts.total() > candidate.uses_needed - sum(
            other.uses_needed for other in subsumed
        )
        adds_coverage = (
            sum(insult_counts[doc_key] < ENOUGH_INSULTS for doc_key in marginal_counts)
            > 1
        )
        if (
            is_frequent
            and adds_coverage
            and not candidate.stem.startswith(tuple(selected))
        ):
            selected = {
                stem: other
                for stem, other in selected.items()
                if not stem.startswith(candidate.stem)
            }
            selected[candidate.stem] = candidate
            insult_counts.update(marginal_counts)
    return tuple(selected)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with L2 regularization towards the prior weights."""
    weights = np.array(_PRIOR)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (weights - _PRIOR)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, math.hypot(*step))
    return tuple(weights.round(6).tolist())
