"""Tests for batched word tokenization and hashing against row-by-row reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import arrays
from marginbook.llm.rows import COPIES_PER_BLOCK, repeat_rows
from marginbook.llm.words import Words, chunk_slices, count_words, single_spaced
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    table,
    words_of,
)

TEXTS = st.lists(
    st.none() | st.text("ab \n\té字 ", max_size=30), min_size=2, max_size=8
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenizes_and_hashes_sliced_batch(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts[1:])
        for word in words_of(text)
    ]
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.owner, decoded)) == expected
    assert words.lengths().tolist() == [len(word) for word in decoded]
    assert (
        len(set(zip(decoded, words.hashes())))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=40), st.integers(1, 20))
@settings(database=None, deadline=None)
def test_rolling_hashes_and_minima(values, window_size):
    windows = [
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    ]
    polynomials = [
        sum(
            value * int(arrays.GOLDEN_GAMMA) ** power
            for power, value in enumerate(window[::-1])
        )
        for window in windows
    ]
    assert arrays.rolling_hashes(np.array(values, np.uint64), window_size).tolist() == [
        p % 2**64 for p in polynomials
    ]
    assert arrays.rolling_minima(np.array(values, np.uint64), window_size).tolist() == [
        min(window) for window in windows
    ]


def test_chunks_cover_every_row_once():
    texts = pa.array([None, "x" * 5_000, *["short"] * 30, ""])
    chunks = list(chunk_slices(texts, 1_000))
    assert len(chunks) > 5 and [
        row_index for chunk in chunks for row_index in range(33)[chunk]
    ] == list(range(33))


def test_spark_expressions_match_reference_tokenization(spark):
    result_df = table(spark, "documents", make_document_rows(EDGE_CASE_TEXTS)).select(
        count_words("text"), single_spaced("text")
    )
    assert sort_rows(result_df) == sort_rows(
        (len(words), " ".join(words)) for words in map(words_of, EDGE_CASE_TEXTS)
    )


def test_rows_are_repeated_across_blocks(spark):
    counts = [0, 1, COPIES_PER_BLOCK, 2 * COPIES_PER_BLOCK + 1]
    repeated_df = repeat_rows(
        spark.createDataFrame(pa.table({"times": counts})), "times"
    )
    assert sort_rows(repeated_df) == sort_rows(
        (count, copy_index) for count in counts for copy_index in range(count)
    )
