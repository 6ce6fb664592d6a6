"""Exact n-gram counts for a corpus: all unigrams and bigrams, or the one-word extensions of selected phrases.

Texts are lowercased (ASCII only) and split into segments at punctuation and line breaks. A phrase is
a sequence of consecutive words within one segment, joined by single spaces, and is counted separately
per language. Phrases are compared by their text; hashes are used only for bucketing and Bloom filters.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    lit,
    octet_length,
    regexp_count,
    rtrim,
    substr,
    substring_index,
)

from marginbook.llm import arrays
from marginbook.llm.words import NEWLINE, Words, chunk_slices, map_texts

SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)
# The side of a phrase on which a word is added.
AFTER, BEFORE = 0, 1
# A Bloom filter uses one 64-bit cell per phrase, capped at 16 MB. Beyond that, only its false positive rate grows.
BLOOM_FILTER_CELLS = 1 << 21
# Number of partial counts a task buffers before packing or merging them.
MAX_BUFFERED_COUNTS = 1 << 19
BUCKETS_PER_SPLIT = 16


class TextSegments:
    """The tokenized ``text`` of a batch. ``room`` counts the words from each word (inclusive) to the end of its segment."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = arrays.to_bytes_and_offsets(batch["text"])
        words = Words(
            arrays.to_binary_array(
                data.tobytes().translate(NORMALIZATION_TABLE), offsets
            )
        )
        segment_ends = np.searchsorted(
            words.starts, np.flatnonzero(words.data == NEWLINE)
        )
        self.room = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(words.starts))
        self.first_words = words.bounds[:-1]

        encoded_words = arrays.to_binary_array(*words.spaced()).dictionary_encode()
        encoded_langs = batch["lang"].dictionary_encode()
        self._spellings, self._langs = (
            encoded.dictionary.cast(pa.binary())
            for encoded in (encoded_words, encoded_langs)
        )
        self._word_of = encoded_words.indices.to_numpy()
        self._lang_of = encoded_langs.indices.to_numpy()[words.owner]
        self._word_hashes = (
            _hash_strings(self._spellings)[self._word_of]
            ^ _hash_strings(self._langs)[self._lang_of]
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a hash of each phrase's language and words."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = hashes * arrays.GOLDEN_GAMMA + self._word_hashes[starts + offset]
        return hashes

    def tally(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return the ``count`` and ``hash`` of each distinct phrase of ``length`` words beginning at ``starts``.

        The ``key`` column holds the words, each followed by a space, then a newline and the language.
        """
        phrase_ids = arrays.factorize(self._lang_of[starts])
        for offset in range(length):
            phrase_ids = arrays.factorize(
                phrase_ids * len(self._spellings) + self._word_of[starts + offset]
            )
        starts = starts[~arrays.duplicate_mask(phrase_ids)]
        words = (
            self._spellings.take(self._word_of[starts + offset])
            for offset in range(length)
        )
        keys = pc.binary_join_element_wise(
            *words, b"\n", self._langs.take(self._lang_of[starts]), b""
        )
        return pa.table(
            {
                "key": keys,
                "count": np.bincount(phrase_ids),
                "hash": self.hashes(starts, length),
            }
        )


def count_words_and_pairs(texts: DataFrame, min_count: int) -> DataFrame:
    """Return the ``count`` and ``length`` of each frequent ``phrase`` of up to two words in ``text``, per ``lang``.

    The empty phrase is counted once per word, so its count is the language's total word count.
    """

    def count_chunk(segments: TextSegments) -> Iterator[pa.Table]:
        return (
            segments.tally(np.flatnonzero(segments.room >= length), length)
            for length in range(3)
        )

    return _count(texts, count_chunk, min_count)


def count_extensions(
    texts: DataFrame,
    stems: Broadcast,
    bigrams: Broadcast,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count the frequent phrases that extend one of the ``stems`` by one word on its specified side.

    ``stems`` and ``bigrams`` are Bloom filters. A phrase cannot be more frequent than its bigrams, so
    only phrases made up of frequent ``bigrams`` are shuffled. A filter gives the same result for every
    occurrence of a phrase, so false positives are also counted exactly.
    """

    def count_chunk(segments: TextSegments) -> Iterator[pa.Table]:
        starts = np.flatnonzero(segments.room >= 2)
        starts = starts[
            _might_contain(bigrams.value, segments.hashes(starts, 2) + AFTER)
        ]
        is_frequent_bigram = np.zeros(len(segments.room), bool)
        is_frequent_bigram[starts] = True
        for stem_length in range(2, max_words):
            starts = starts[is_frequent_bigram[starts + stem_length - 1]]
            prefix_matches = _might_contain(
                stems.value, segments.hashes(starts, stem_length) + AFTER
            )
            suffix_matches = _might_contain(
                stems.value, segments.hashes(starts + 1, stem_length) + BEFORE
            )
            yield segments.tally(
                starts[prefix_matches | suffix_matches], stem_length + 1
            )

    return _count(texts, count_chunk, min_count)


@contextmanager
def screen(stems: DataFrame) -> Iterator[Broadcast]:
    """Broadcast a Bloom filter of materialized (``lang``, ``phrase``, ``side``) rows, and destroy it on exit."""
    num_cells = min(BLOOM_FILTER_CELLS, stems.count() + 1)

    def compute_bitmasks(batch: pa.RecordBatch) -> dict:
        segments = TextSegments(batch)
        hashes = batch["side"].to_numpy().astype(np.uint64)
        lengths = segments.room[segments.first_words]
        for length in np.unique(lengths):
            hashes[lengths == length] += segments.hashes(
                segments.first_words[lengths == length], length
            )
        cell_indices, bitmasks = _marks(hashes, num_cells)
        return {"cell": cell_indices, "bits": bitmasks.view(np.int64)}

    bitmasks_df = map_texts(
        stems.selectExpr("lang", "phrase AS text", "side"),
        compute_bitmasks,
        "cell long, bits long",
    )
    cell_bitmasks = (
        bitmasks_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cell_bitmasks["cell"].to_numpy()] = cell_bitmasks["bits"].to_numpy()
    broadcast_filter = stems.sparkSession.sparkContext.broadcast(
        bloom_filter.view(np.uint64)
    )
    try:
        yield broadcast_filter
    finally:
        broadcast_filter.destroy()


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_bytes_and_offsets(strings)
    return arrays.hash_spans(data.tobytes(), offsets[:-1], offsets[1:])


def _marks(hashes: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter cell index and a bitmask of its three bits in that cell."""
    mixed, one = arrays.mix64(hashes), np.uint64(1)
    bitmasks = (
        one << (mixed & 63) | one << (mixed >> 6 & 63) | one << (mixed >> 12 & 63)
    )
    return ((mixed >> 18) % num_cells).astype(np.int64), bitmasks


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_indices, bitmasks = _marks(hashes, len(bloom_filter))
    return bloom_filter[cell_indices] & bitmasks == bitmasks


def _count(
    texts: DataFrame,
    count_chunk: Callable[[TextSegments], Iterator[pa.Table]],
    min_count: int,
) -> DataFrame:
    """Sum the partial counts of all text chunks and keep phrases that occur at least ``min_count`` times.

    Nearly all phrases occur once, and the overhead of one row each would far exceed their few bytes,
    so they are shuffled in arrays, one per hash bucket. Using several buckets per input split keeps
    each bucket's distinct phrases to a fraction of one task's input.
    """
    num_buckets = BUCKETS_PER_SPLIT * max(1, texts.rdd.getNumPartitions())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        ):
            buffer += count_chunk(TextSegments(chunk))
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield _pack_counts(pa.concat_tables(buffer), num_buckets)
                buffer = []
        if buffer:
            yield _pack_counts(pa.concat_tables(buffer), num_buckets)

    def aggregate_bucket(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for packed_batch in packed_batches:
            buffer.append(
                pa.table(
                    {name: packed_batch[name].flatten() for name in ("key", "count")}
                )
            )
            if sum(map(len, buffer[1:])) >= MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
        totals = _merge_counts(buffer)
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    packed_df = texts.mapInArrow(
        count_partition, "bucket long, key array<binary>, count array<long>"
    )
    frequent_df = packed_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "key binary, count long"
    )
    untrimmed_phrase = substring_index(col("key").cast("string"), "\n", 1)
    return frequent_df.select(
        substr("key", octet_length(untrimmed_phrase) + 2).cast("string").alias("lang"),
        rtrim(untrimmed_phrase).alias("phrase"),
        regexp_count(untrimmed_phrase, lit(" ")).alias("length"),
        "count",
    )


def _pack_counts(partial_counts: pa.Table, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = (arrays.mix64(partial_counts["hash"].to_numpy()) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order, (unique_buckets, sizes) = np.argsort(bucket_ids, kind="stable"), np.unique(
        bucket_ids, return_counts=True
    )
    list_columns = {
        name: arrays.to_list_array(
            partial_counts[name].combine_chunks().take(order), sizes
        )
        for name in ("key", "count")
    }
    return pa.record_batch({"bucket": unique_buckets.astype(np.int64), **list_columns})


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns(["key", "count"])
