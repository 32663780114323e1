"""Bottom-k sketches: the k smallest hashes of a text's distinct shingles, as a sorted array.

A sketch is a uniform sample of shingles that is consistent across texts, so two sketches can estimate Jaccard
similarity and containment, and the sketches of chunks can be merged into the sketch of the full text.
Estimates have a standard error of at most 1 / (2 sqrt(k)), and are exact for texts of fewer than k shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm import arrays
from filmstrata.llm.corpus import sanitize_text
from filmstrata.llm.expressions import let
from filmstrata.operators.ranking import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_RANGE = 2.0**63
_LOWERCASE_TABLE = arrays.make_translation_table(arrays.WHITESPACE, lower=True)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, tokenizing on ASCII whitespace and lowercasing A to Z.

    A text shorter than `shingle_words` is a single shingle. A null text or one with no words has an empty sketch.
    """

    @F.arrow_udf("array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_sketches(chunk, k, shingle_words)
                for chunk in arrays.text_chunks(texts)
            ]
        )

    return sketch_udf(sanitize_text(text))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `sketch` and the estimated number of distinct `shingles` for each row, including duplicates."""
    sketched = documents.select(
        "doc_id", sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketched.withColumn(
        "shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge the sketches of two chunks. No shingles are lost if the chunks overlap by one word less than a shingle."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_group_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` column per group, such as a source. A task shuffles at most k hashes even for a hot key.

    Null keys form a group, and null sketches are treated as empty.
    """
    hashes = sketches.select(
        *keys, F.explode_outer("sketch").alias("sketch")
    ).distinct()
    bottom_k = top_k_per_group(hashes, keys, [F.asc_nulls_last("sketch")], k, "_place")
    return bottom_k.groupBy(*keys).agg(
        F.sort_array(F.collect_list("sketch")).alias("sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches, returning 1 if both are empty."""
    sample_size = _count_in_shared_range(F.array_union(left, right), left, right, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), sample_size), F.lit(1.0)
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns null if `query` is empty, or too small relative to `reference` to be sampled.
    """
    return F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_in_shared_range(query, query, reference, k),
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        (k - 1) * _HASH_RANGE / (hashes[k - 1] + 1.0)
    )


def _count_in_shared_range(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the `hashes` that fall within the hash range covered by both sketches."""
    upper_bound = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1))
    return let(
        upper_bound,
        lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
    )


def _compute_sketches(texts: pa.Array, k: int, shingle_words: int) -> pa.ListArray:
    words = arrays.TokenizedTexts.of(texts, _LOWERCASE_TABLE)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], padding), 0)
    hashes = (arrays.rolling_hashes(padded, shingle_words) >> 1).view(np.int64)
    offsets = words.firsts + arrays.sizes_to_offsets(padding)
    sketches = []
    for start, end in zip(
        offsets.tolist(),
        np.maximum(offsets[:-1], offsets[1:] - shingle_words + 1).tolist(),
    ):
        sorted_hashes = np.sort(hashes[start:end])
        sketches.append(sorted_hashes[arrays.run_starts(sorted_hashes)][:k])
    return pa.ListArray.from_arrays(
        arrays.sizes_to_offsets([*map(len, sketches)]).astype(np.int32),
        np.concatenate(sketches),
    )
