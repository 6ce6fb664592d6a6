"""Whitespace tokenization, as Spark expressions and as vectorized batch operations inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)

from marginbook.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = b" \n"

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 256


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def single_spaced(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return coalesce(trim(regexp_replace(text, whitespace_pattern, " ")), lit(""))


class Words:
    """A batch of tokenized texts stored as flat arrays. A null text has no words.

    ``data`` holds the newline-terminated UTF-8 texts, and ``offsets`` holds their start offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.to_bytes_and_offsets(texts)
        self.data = np.insert(data, offsets[1:], NEWLINE)
        self.offsets = offsets + np.arange(len(offsets))
        self.in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets into those bytes."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = SPACE, True
        return data[keep_mask], arrays.lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word is hashed once."""
        encoded = arrays.to_binary_array(*self.spaced()).dictionary_encode()
        data, offsets = arrays.to_bytes_and_offsets(encoded.dictionary)
        return arrays.hash_spans(data.tobytes(), offsets[:-1], offsets[1:])[
            encoded.indices.to_numpy()
        ]

    def lengths(self) -> np.ndarray:
        """Return the number of code points in each word."""
        leading_bytes = self.in_word & (self.data & 0xC0 != 0x80)
        return np.add.reduceat(leading_bytes, self.starts, dtype=np.int64)

    def windows(self, length: int) -> np.ndarray:
        """Return the starting word index of each n-gram of ``length`` words. N-grams never span texts."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(arrays.lengths_to_offsets(word_values)[self.bounds])


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split the rows into contiguous slices of about ``target_bytes`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` in chunks to a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )

    return arrow_udf(apply, result_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func`` over chunks of a DataFrame with a ``text`` column. ``func`` returns a dict of output columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(apply, schema)
