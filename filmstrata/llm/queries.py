"""Report queries that run each operator on an export's corpus, replacing long outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm.decontamination import find_contamination
from filmstrata.llm.mixing import mix_sources, assign_cyclic_weights
from filmstrata.llm.secret_scan import (
    RULE_KINDS,
    StringModel,
    build_training_strings,
    scan_secrets,
)
from filmstrata.llm.simhash import near_duplicate_groups
from filmstrata.llm.substring_dedup import remove_repeated_passages
from filmstrata.llm.suffix_dedup import remove_repeated_bytes
from filmstrata.llm.toxicity import REJECT_AT, ToxicityModel, score_toxicity
from filmstrata.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from filmstrata.sources.exports import table_path

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the export without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 25% held-out test split. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the export's labels, excluding the held-out split."""
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return ToxicityModel.fit(read_table(spark, folder, "documents"), labels)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, with the matching rule or terms."""
    classified = classify_urls(read_table(spark, folder, "pages"), SITE_RULES)
    return classified.withColumn("terms", F.array_join("terms", ","))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 200-byte sequences duplicated in the corpus, and hash the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the rule-based matches, and all spans."""
    documents = read_table(spark, folder, "documents")
    scanned = scan_secrets(
        documents,
        StringModel.fit(build_training_strings(documents)),
        whole_matches=True,
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("bigint").alias("n_random"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, whether it is rejected, and whether it was held out of training."""
    return score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"),
        F.col("clauses").alias("n_clauses"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(hit_words)) AS n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-grams shared with an earlier document, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, folder, "documents")
    shares = mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).shares
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")
