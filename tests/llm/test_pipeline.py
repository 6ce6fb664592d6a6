"""Test that each stage of the corpus pipeline processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from marginbook.llm.pieces import decode_pieces
from marginbook.llm.vocabulary import load_vocabulary
from marginbook.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_quality import junk


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, corpus, tmp_path
):
    clean_texts = [prose(100 + 10 * i, i) for i in range(90)]
    passage = prose(60, "passage")
    clean_texts[0], clean_texts[1] = f"{clean_texts[0]} {passage}", prose(4_000, "long")
    text_with_passage = f"{prose(200, 'quoting')} {passage}"
    texts = [
        *clean_texts,
        text_with_passage,
        passage,
        clean_texts[2],
        f"{clean_texts[1]} more",
        *map(junk, range(30)),
    ]
    labels = [(doc_id, int(doc_id < 94)) for doc_id in range(len(texts))]
    encoded_df = corpus_pipeline.run(
        spark, corpus(documents=make_document_rows(texts), labels=labels), str(tmp_path)
    )

    filtered_df, deduped_df, passage_deduped_df, mixed_df = (
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        df.toArrow().schema == DOCUMENTS_SCHEMA
        for df in (filtered_df, deduped_df, passage_deduped_df, mixed_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(94))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(92))
    expected_texts = [*clean_texts, text_with_passage.removesuffix(passage)]
    assert sorted(passage_deduped_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    ]

    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(words_of(row.text))
    assert [
        round(8 * word_counts[f"source {i}"] / word_counts.total()) for i in range(3)
    ] == [5, 2, 1]
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("piece_ids", load_vocabulary())
    )
    assert sorted(decoded_df.collect()) == sorted(
        mixed_df.select("doc_id", "text").collect()
    )
    copies = Counter(row.doc_id for row in mixed_df.collect())
    rows = encoded_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, i) for doc_id in sorted(copies) for i in range(copies[doc_id])
    ]
    assert max(copies.values()) > 1 and len(
        {tuple(row.piece_ids) for row in rows}
    ) == len(rows)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, corpus):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, prose(30_000, "long")]) * 2,
        (),
        (None, prose(60, 1)),
    ]
    docs_df = with_conflicting_columns(table(spark, "documents", rows)).selectExpr(
        "*", "1 AS passages", "2 AS strength"
    )
    input_dtypes = docs_df.dtypes
    data_dir = corpus()
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert {row.round_trip for row in docs_df.select("round_trip").collect()} == {True}

    filtered, deduped, passage_deduped, mixed, encoded = stage_counts
    assert filtered == dict.fromkeys([*range(11), None], 2)
    # The first three texts and the all-null row have no words, so they are near-duplicates of each other.
    assert deduped == passage_deduped == dict.fromkeys([0, *range(3, 11), None], 1)
    # The long text's source is far larger than the others, so they are upsampled to the maximum number of copies.
    assert mixed == encoded and all(
        mixed[doc_id] == 3 for doc_id in (0, 3, 5, 6, 8, 9, None)
    )


def test_empty_corpus_produces_no_tokens(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).isEmpty()
