"""Tests for the quality ranker on held-out documents and for thresholding on the full corpus."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from marginbook.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
)


def junk(number: int) -> str:
    """Generate low-quality text by applying one of three corruptions."""
    text = prose(80, number)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 80,
    ][number % 3]


@pytest.fixture(scope="module")
def ranker(spark):
    texts = [
        junk(doc_id) if doc_id % 4 == 0 else prose(20 + doc_id, doc_id)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
    # Uninformative labels: tied, null, out of range, or without a matching document.
    labels += [(1, 0), (2, None), (3, 7), (None, 1), (999, 0)]
    return quality.fit_ranker(
        table(spark, "documents", make_document_rows(texts) * 2),
        table(spark, "labels", labels),
        150,
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(500, 3))
    true_weights = np.array([1.5, -0.7, 0.0])
    left, right = rng.integers(0, 500, (2, 40_000))
    left_wins = rng.random(40_000) < 1 / (
        1 + np.exp(-(features[left] - features[right]) @ true_weights)
    )
    fitted = quality.fit_bradley_terry(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted == pytest.approx(true_weights, abs=0.08)


def test_pairwise_ranker_learns_majority_preference(spark):
    texts = [
        junk(doc_id) if doc_id % 2 else prose(60 + doc_id, doc_id)
        for doc_id in range(120)
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", make_document_rows(texts))
    )
    correct_pairs = [(doc_id, doc_id + 1) for doc_id in range(0, 80, 2)]
    invalid_pairs = [(None, 1), (2, 2), (999, 0)]
    judgments = [
        *correct_pairs * 3,
        *(pair[::-1] for pair in correct_pairs),
        *invalid_pairs,
    ]

    ranker = quality.fit_ranker_to_pairs(
        documents_df, spark.createDataFrame(judgments, "winner int, loser int")
    )
    filtered_df = quality.filter_by_quality(
        documents_df.filter("doc_id >= 80"), ranker, reject_share=0.5
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(80, 120, 2)
    )
    untrained = quality.fit_ranker_to_pairs(
        documents_df, spark.createDataFrame(invalid_pairs, "winner int, loser int")
    )
    assert not untrained.weights.any()


def test_held_out_accuracy_without_label_leakage(spark, sample, corpus):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    documents, labels = (
        pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    assert len(scores) == len(documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    is_correct = [
        scores[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if scores[row["doc_id"]].held_out
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97

    flipped_labels = [
        (row["doc_id"], row["quality"] ^ scores[row["doc_id"]].held_out)
        for row in labels
    ]
    data_dir = corpus(
        documents=[(row["doc_id"], row["text"]) for row in documents[::-1]],
        labels=flipped_labels,
    )
    assert {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    } == scores


def test_threshold_adapts_to_corpus_or_uses_given_quantile(spark, ranker):
    clean_texts = [prose(50 + i, -i) for i in range(1, 61)]
    noisy_df = table(
        spark,
        "documents",
        make_document_rows(clean_texts[:10] + [junk(i) for i in range(300, 350)]),
    )
    assert sorted(
        row.text for row in quality.filter_by_quality(noisy_df, ranker).collect()
    ) == sorted(clean_texts[:10])

    documents_df = table(spark, "documents", make_document_rows(clean_texts))
    assert quality.filter_by_quality(documents_df, ranker).count() == 60
    for reject_share, num_rejected in [(0, 0), (0.25, 15), (1, 60)]:
        scores = (
            quality.score_documents(documents_df, ranker, reject_share)
            .orderBy("strength")
            .collect()
        )
        assert (
            [row.kept for row in scores]
            == [row.score >= 0.3 for row in scores]
            == [rank >= num_rejected for rank in range(60)]
        )


def test_edge_case_rows_are_scored_and_filtered_without_modification(spark, ranker):
    rows = [*make_document_rows([*EDGE_CASE_TEXTS, prose(200_000, "long")]) * 2, ()]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    scores = quality.score_documents(documents_df, ranker).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (None, 0, 1)}) == 1
    kept_ids = {row.doc_id for row in scores if row.kept}
    assert len(EDGE_CASE_TEXTS) in kept_ids
    assert sort_rows(quality.filter_by_quality(documents_df, ranker)) == [
        row for row in sort_rows(documents_df) if row[0] in kept_ids
    ]


def test_keeps_all_documents_without_preference_pairs(spark, corpus):
    positive_only_dir = corpus(
        documents=make_document_rows(["some text", None]), labels=[(0, 1), (1, 1)]
    )
    assert (
        sort_rows(
            queries.quality_scores(spark, positive_only_dir).select(
                "score", "predicted"
            )
        )
        == [(pytest.approx(0.5), 1)] * 2
    )
    assert queries.quality_scores(spark, corpus()).isEmpty()


def test_bradley_terry_matches_newtons_method_on_explicit_differences():
    rng = np.random.default_rng(7)
    features, (winners, losers) = rng.normal(size=(40, 4)), rng.integers(
        0, 40, (2, 300)
    )
    differences = features[winners] - features[losers]
    weights = np.zeros(4)
    for _ in range(20):
        residuals = 1 / (1 + np.exp(differences @ weights))
        gradient = quality.L2_PENALTY * weights - residuals @ differences / 300
        hessian = (
            quality.L2_PENALTY * np.eye(4)
            + differences.T * (residuals * (1 - residuals)) @ differences / 300
        )
        weights -= np.linalg.solve(hessian, gradient)
    assert quality.fit_bradley_terry(features, winners, losers) == pytest.approx(
        weights, abs=1e-5
    )
