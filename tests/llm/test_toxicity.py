"""Test the toxicity grammar on hand-scored clauses and the model on held-out labels. All abusive text is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.queries import is_held_out, read_table, toxicity_scores
from filmstrata.llm.toxicity import REJECT_AT, ToxicityModel, drop_toxic, score_toxicity
from filmstrata.llm.transducers import Transducer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_folder, sort_rows, make_df, collect_sorted

CLAUSE_SCORES = {
    "What an idiot.": 1.0,
    "You are an IDIOT!": 3.0,
    "Idiot, you.": 3.0,
    "You are not an idiot.": 0.3,
    "You aren’t an idiot.": 0.3,
    "No, you are an idiot.": 3.0,
    "It was not me. You are an idiot.": 3.0,
    'The post said "you are an idiot" and was removed.': 0.6,
    '"Fine" is what an idiot thinks.': 1.0,
    "A stupid, pathetic plan.": 2.0,
    "I will hurt you.": 6.0,
    "I'll hurt you.": 6.0,
    "I will never hurt you.": 0.6,
    "That will kill the process.": 0.1,
    "Smoking can kill you.": 0.0,
    "An idiotic oxymoron about Scunthorpe.": 0.0,
}


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def test_transducer_composition_and_union_sum_all_path_weights():
    rewrite = Transducer.of(
        "ab", 0, lambda state, symbol: [(0, "a", 0.5), (0, "b", 0.25)]
    )
    odd_count_of_b = Transducer.of(
        "ab",
        False,
        lambda is_odd, symbol: [(is_odd ^ (symbol == "b"), symbol, 2.0)],
        bool,
    )
    assert rewrite.then(odd_count_of_b).weigh("aa") == 2 * (0.5 * 0.25) * 4
    assert rewrite.union(odd_count_of_b).weigh("ab") == 0.75**2 + 4
    assert rewrite.union(odd_count_of_b).weigh("") == 1


def test_clause_weights_reflect_target_negation_and_reported_speech(spark):
    scored_rows = (
        score_toxicity(documents(spark, enumerate(CLAUSE_SCORES)), ToxicityModel())
        .orderBy("doc_id")
        .collect()
    )
    assert {
        clause: row.weight for clause, row in zip(CLAUSE_SCORES, scored_rows)
    } == pytest.approx(CLAUSE_SCORES)
    assert [row.score >= REJECT_AT for row in scored_rows] == [
        weight >= 2 for weight in CLAUSE_SCORES.values()
    ]


def test_learns_toxic_stems_in_unknown_language(spark, as_if_large):
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 40)} {f'grumb{generate_text(rng, 1)} ' * 3 * (n % 5 == 0)}{generate_text(rng, 40)}"
        for n in range(200)
    ]
    # Near-duplicates of a toxic document must not cause its benign words to be learned as toxic.
    texts += [f"{texts[0]} sunflower {n}" for n in range(30)]
    label_rows = [(n, int("grumb" in text)) for n, text in enumerate(texts)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 1),
        (-1, 1),
        (-2, 0),
        (-8, 0),
        (9999, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]),
        labels(spark, label_rows + edge_case_labels),
    )
    assert model.stems == ("grumb",)
    unseen_rows = [
        (1, f"{generate_text(rng, 50)} Grumbax and grumbex"),
        (2, f"{generate_text(rng, 50)} sunflower sunflower"),
    ]
    assert collect_sorted(
        drop_toxic(documents(spark, unseen_rows), model), "doc_id"
    ) == [(2,)]


def test_duplicated_toxic_document_does_not_displace_other_candidate_stems(
    spark, monkeypatch
):
    monkeypatch.setattr("filmstrata.llm.toxicity.CANDIDATE_STEMS", 20)
    rng = random.Random(13)
    rare_words = " ".join(f"{letter * 5}" for letter in "abcdefghijklmnopqrstuvwxyz")
    texts = [
        f"{generate_text(rng, 40)} {'grumbler' * (n % 10 == 0)}" for n in range(100)
    ]
    texts += [f"{rare_words} stupid idiot {n}" for n in range(60)]
    label_rows = [
        (n, int("grumbler" in text or "idiot" in text)) for n, text in enumerate(texts)
    ]
    assert ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    ).stems == ("grumbler$",)


def test_prefers_whole_word_when_shorter_stem_adds_no_matches(spark):
    rng = random.Random(12)
    texts = [
        f"{generate_text(rng, 40)} {'grumbler' * (n % 5 == 0)}" for n in range(100)
    ]
    label_rows = [(n, int("grumbler" in text)) for n, text in enumerate(texts)]
    assert ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    ).stems == ("grumbler$",)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.85), ("sf0.1", 0.9)])
def test_held_out_precision_and_recall(spark, scale, least):
    scores_df = toxicity_scores(spark, data_folder(scale))
    held_out_df = scores_df.where("held_out").join(
        read_table(spark, data_folder(scale), "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / predicted_positives >= least
    assert true_positives / actual_positives >= least


def test_scores_ignore_held_out_labels_and_extra_columns(spark, tmp_path):
    folder = data_folder("sf0.001")
    flipped_label = F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = with_conflicting_columns(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    documents_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, folder)
    )


def test_preserves_edge_case_rows_and_detects_toxicity_at_end_of_long_document(spark):
    documents_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "calm words " * 200_000 + "you idiot. " * 50)]
    )
    assert collect_sorted(drop_toxic(documents_df, ToxicityModel())) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS
    )
    assert (
        len(
            {
                row.score
                for row in score_toxicity(
                    documents(spark, EDGE_CASE_DOCUMENTS), ToxicityModel()
                ).collect()
            }
        )
        == 1
    )


def test_empty_documents_and_labels(spark):
    assert ToxicityModel.fit(documents(spark, []), labels(spark, [])) == ToxicityModel()
    assert score_toxicity(documents(spark, []), ToxicityModel()).collect() == []
