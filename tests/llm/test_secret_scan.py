"""Test secret detection rules against a Python regex reference, and the Markov models on held-out strings."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.queries import secret_findings
from filmstrata.llm.secret_scan import (
    StringModel,
    build_training_strings,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, documents
from tests.support import data_folder, sort_rows, make_df, collect_sorted

# All keys and passwords in this module are fake test values.
ACCESS = "AKIA" + "EXAMPLE01234"
HEX = "0123456789abcdef" * 2
RANDOM = "q7ZpK2vXw9RtB4mYc8LsN3hJ"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark):
    return StringModel.fit(
        build_training_strings(
            spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
        )
    )


def reference_secret_scan(text):
    findings = [
        (match.start(group), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(findings)]


def test_rules_find_leftmost_matches_with_code_point_offsets(spark, model):
    rng = random.Random(7)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "😀é",
        "1234567",
        "8",
        "\n",
    ]
    fragments += [ACCESS, ACCESS[:-1], HEX, HEX[:-1], "token=", "secret: "]
    texts = [
        "token=secret: abcdefghij",
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    scanned_rows = scan_secrets(documents(spark, rows), model).collect()
    actual = [
        (doc_id, [tuple(secret) for secret in secrets if secret.kind != "random"])
        for doc_id, secrets in scanned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_secret_scan(text)) for doc_id, text in rows
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{HEX}"'),
        (2, f"passwd:1234567 apikey={ACCESS}"),
        (3, None),
    ]
    make_df(spark, "doc_id bigint, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 1, 1, 0, "assign:15:38,access:22:38"),
        (3, 0, 0, 0, ""),
    ]
    report_df = secret_findings(spark, str(tmp_path))
    assert collect_sorted(
        report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for *counts, spans in expected
    ]
    for (_, actual_spans), (*_, spans) in zip(
        collect_sorted(report_df, "doc_id", "spans"), expected
    ):
        assert (
            ",".join(
                span
                for span in actual_spans.split(",")
                if not span.startswith("random")
            )
            == spans
        )


def test_model_distinguishes_unseen_random_keys_from_identifiers(spark, model):
    rng = random.Random(8)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(600)
    ]
    identifiers = [
        name
        for name in (*dir(F), *dir(DataFrame), *dir(pytest), *dir(string))
        if len(name) >= 16
    ]
    identifiers += [
        "internationalization",
        "Donaudampfschifffahrt",
        "docs/guide/getting-started",
        "4000123412341234",
    ]
    samples_df = make_df(
        spark,
        "sample string, is_random boolean",
        [(sample, sample in keys) for sample in keys + identifiers],
    )
    flagged_rates = dict(
        samples_df.groupBy("is_random")
        .agg(F.avg(model.looks_random(F.col("sample")).cast("int")))
        .collect()
    )
    assert len(identifiers) > 80
    assert flagged_rates[True] > 0.97
    assert flagged_rates[False] < 0.03


def test_model_learns_randomness_from_training_labels(spark):
    training_rows = [("xy" * 50, True), ("x" * 99, False), (None, True), ("xx", None)]
    samples_df = make_df(spark, "sample string, is_random boolean", training_rows)
    scanned_df = scan_secrets(
        documents(spark, [(1, f"{'x' * 40} {'xy' * 20}")]), StringModel.fit(samples_df)
    )
    assert [tuple(secret) for secret in scanned_df.first().secrets] == [
        (41, 81, "random")
    ]


def test_redaction_changes_only_the_secrets(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f'\ufeff😀 token = "{HEX}" and {RANDOM}\ufeff.'),
        (2, ACCESS),
        (3, f"{HEX} {HEX}"),
    ]
    redacted_texts = {
        1: '\ufeff😀 token = "[SECRET]" and [SECRET]\ufeff.',
        2: "[SECRET]",
        3: "[SECRET] [SECRET]",
    }
    input_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("bigint"))
    redacted_df = redact_secrets(input_df, model)
    assert redacted_df.dtypes == input_df.dtypes
    assert collect_sorted(redacted_df) == sort_rows(
        (
            doc_id,
            redacted_texts.get(doc_id, text),
            *CONFLICTING_COLUMNS,
            len(redacted_texts[doc_id]) if doc_id in redacted_texts else None,
        )
        for doc_id, text in rows
    )


def test_redacts_all_secrets_in_long_documents(spark, model):
    documents_df = documents(spark, [(1, f"é {HEX} " * 30_000), (2, RANDOM * 20_000)])
    assert collect_sorted(redact_secrets(documents_df, model), "doc_id", "text") == [
        (1, "é [SECRET] " * 30_000),
        (2, "[SECRET]"),
    ]


def test_empty_training_corpus_falls_back_to_rules(spark):
    untrained_model = StringModel.fit(build_training_strings(documents(spark, [])))
    assert scan_secrets(documents(spark, []), untrained_model).collect() == []
    redacted_df = redact_secrets(
        documents(spark, [(1, f"{HEX} {RANDOM}")]), untrained_model
    )
    assert collect_sorted(redacted_df, "text") == [(f"[SECRET] {RANDOM}",)]
