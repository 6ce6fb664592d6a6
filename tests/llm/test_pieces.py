"""Test sampled segmentations against exhaustive enumeration, and check round trips through both decoders."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from marginbook.llm import lattice, queries
from marginbook.llm.pieces import decode_pieces, sample_segmentations
from marginbook.llm.vocabulary import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    load_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )


def compute_segmentation_probabilities(
    text: str, processor, vocabulary, sharpness: float
) -> dict[tuple, float]:
    def list_segmentations(suffix: str) -> list[tuple]:
        splits = (
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        segmentations = [
            (head, *tail)
            for head, rest in splits
            if head != processor.unk_id()
            for tail in list_segmentations(rest)
        ]
        return segmentations if suffix else [()]

    weights = {
        ids: math.exp(sharpness * vocabulary.scores[list(ids)].sum())
        for ids in list_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, processor, vocabulary
):
    expected = compute_segmentation_probabilities("on  the", processor, vocabulary, 1.0)
    samples = sample_segmentations(
        table(spark, "documents", [(1, "on  the")]), vocabulary, samples=500
    ).collect()
    assert len(samples) == len(expected) > 20
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in samples
    } == pytest.approx(expected)
    assert [
        row.sample_no
        for row in sorted(samples, key=lambda row: -row.perturbed_log_prob)
    ] == list(range(1, len(samples) + 1))
    assert [row.log_inclusion for row in samples] == pytest.approx([0] * len(samples))


def test_sample_distribution_matches_sampling_without_replacement(
    spark, processor, vocabulary
):
    num_trials, text = 12_000, "at once"
    probabilities = compute_segmentation_probabilities(
        text, processor, vocabulary, 0.15
    )
    docs_df = spark.range(num_trials).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    samples = (
        sample_segmentations(docs_df, vocabulary, samples=3, sharpness=0.15)
        .toArrow()
        .to_pylist()
    )
    assert (
        len({(row["doc_id"], tuple(row["piece_ids"])) for row in samples})
        == 3 * num_trials
    )

    counts = Counter((row["sample_no"], tuple(row["piece_ids"])) for row in samples)
    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for first_ids, p in probabilities.items()
            if first_ids != ids
        )
        for sample_no, expected in [(1, prob), (2, second_draw_prob)]:
            assert (
                abs(counts[sample_no, ids] - num_trials * expected)
                < 4.5 * math.sqrt(num_trials * expected) + 1
            )

    estimated_mean = (
        sum(
            row["n_pieces"] * math.exp(row["log_prob"] - row["log_inclusion"])
            for row in samples
        )
        / num_trials
    )
    assert estimated_mean == pytest.approx(
        sum(len(ids) * prob for ids, prob in probabilities.items()), rel=0.03
    )


def test_every_sample_decodes_to_original_text(spark, corpus, processor, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "ends in space ",
        " starts with one",
        "\U0010ffff",
        prose(200_000, "long"),
    ]
    texts.append("没有空格的a1b2文本" * 20_000 + "end")
    result_df = queries.sampled_segmentations(
        spark, corpus(documents=make_document_rows(texts))
    )
    samples_by_text = defaultdict(set)
    for row in (
        result_df.withColumn("decoded", decode_pieces("piece_ids", vocabulary))
        .toArrow()
        .to_pylist()
    ):
        text, ids = texts[row["doc_id"]], row["piece_ids"]
        assert (
            row["round_trip"]
            and row["decoded"] == text
            and row["n_pieces"] == len(ids or [])
        )
        assert text is None or processor.decode(ids) == text
        assert np.isfinite(
            [row["log_prob"], row["perturbed_log_prob"], row["log_inclusion"]]
        ).all()
        samples_by_text[text].add(tuple(ids or []))
    assert [len(samples_by_text[text]) for text in texts] == [
        2 if text and text != "\U0010ffff" else 1 for text in texts
    ]


def test_samples_depend_only_on_key_text_and_seed(spark, vocabulary):
    rows = [
        *make_document_rows([prose(60, i % 20) for i in range(40)]),
        (None, prose(60, 1)),
    ]
    docs_df = table(spark, "documents", rows)
    baseline = sort_rows(sample_segmentations(docs_df.coalesce(1), vocabulary))
    assert len({tuple(row[2]) for row in baseline}) == len(baseline)
    duplicated_df = with_conflicting_columns(docs_df.union(docs_df)).repartition(5)
    assert sort_rows(sample_segmentations(duplicated_df, vocabulary)) == sort_rows(
        baseline * 2
    )
    assert sort_rows(sample_segmentations(docs_df, vocabulary, seed=1)) != baseline
    assert sample_segmentations(docs_df.filter("doc_id < 0"), vocabulary).isEmpty()


def test_decodes_ids_from_other_encoders(spark, processor, vocabulary):
    valid_ids = [
        processor.encode("Grüße,  世界 🙂\n", add_bos=True, add_eos=True),
        [processor.piece_to_id("<0xFF>")],
        [],
    ]
    invalid_ids = [None, [5, None], [-1], [32_000]]
    decoded_df = spark.createDataFrame(
        pa.table({"ids": valid_ids + invalid_ids})
    ).select(decode_pieces("ids", vocabulary))
    assert [text for (text,) in decoded_df.collect()] == [
        "Grüße,  世界 🙂\n",
        "�",
        "",
        None,
        None,
        None,
        None,
    ]


def test_vectorized_and_per_word_scoring_and_sampling_match_on_long_words(
    vocabulary, monkeypatch
):
    texts = pa.array([prose(200, 1), "=" * 3_000, "a" * 2_000, None, "字" * 500])
    results = []
    for threshold in (0, 2, 10**9):
        monkeypatch.setattr(lattice, "FEW_WORDS", threshold)
        text_lattice = lattice.Lattice(texts, vocabulary, 1.0)
        results.append(
            [
                values.tolist()
                for values in (
                    text_lattice.log_prob,
                    *text_lattice.draw_words(np.arange(5, dtype="u8")),
                )
            ]
        )
    assert results[0] == results[1] == results[2]
