"""Cross-document substring deduplication using De Bruijn graph compaction.

Each window of k words (a k-mer) is an edge from the node for its first k - 1 words to the node for
its last k - 1. A passage shared by several documents is a path of repeated edges. The steps are:

1. Select candidates. Identical texts are deduplicated up front. Identical windows have the same
   minimum hash over their short n-grams (their minimizer), so a window can repeat only if its minimizer
   occurs in two texts. This filter has no false negatives and avoids shuffling most of the corpus.
2. Aggregate candidate windows into edges, each with the source coordinate of its first occurrence.
   Each text emits a window only once, and the result applies to all its occurrences in that text.
3. Join edges on their shared nodes to compact each nonbranching path into its two endpoints.
4. Join the endpoints to the windows. The points where a text enters and leaves a source's path
   delimit a long span, which is verified by comparing content digests at both coordinates. A mismatch
   means a rolling hash collision, so the graph is rebuilt with slower, collision-resistant digests.

Edges are partially aggregated within tasks and all joins can be split, so a passage may occur in
any number of documents.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    min_by,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from marginbook.llm import arrays
from marginbook.llm.rows import column, wrap_rows_in_struct
from marginbook.llm.words import Words, map_texts, make_text_udf
from marginbook.operators.joins import repartition_for_write, lookup_join
from marginbook.operators.ranking import number_rows
from marginbook.sources.scratch import (
    Store,
    interim_tables,
    materialize,
    releasing_shuffles,
)

WINDOW_WORDS = 50
DIGEST_BYTES = 16
SPANS_PER_ROW = 10_000
# K-mers are keyed by two 64-bit hashes because a single hash would collide on a large corpus.
KMER_KEYS = ["kmer_high", "kmer_low"]
SOURCE_SPAN_KEYS = ["source", "words"]
WINDOW_SCHEMA = (
    "kmer_high long, kmer_low long, coordinate long, before long, after long"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    result_column: str = "passages",
) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller integer id.

    Windows are matched against the original input, and repeats within one document are kept. Every
    row is returned with its updated text and a ``result_column`` struct: the original ``n_words``,
    ``n_removed``, and the ``removed`` spans as half-open word ranges. Each word is removed along with
    its trailing whitespace; the rest of the text is unchanged.

    Null and empty texts are preserved, and long texts are checked in full. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id are neither
    modified nor used as a source. Other columns pass through unchanged, except that an existing
    ``result_column`` is replaced. Empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    text = column(text_column)
    digest = substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, DIGEST_BYTES)
    rows = wrap_rows_in_struct(
        documents, id=column(id_column).cast("long"), digest=digest
    )
    texts = rows.filter("id IS NOT NULL").select(
        "id", "digest", col("row")[text_column].alias("text")
    )
    rows_with_spans = lookup_join(
        rows, _find_duplicate_spans(texts, window_words), ["digest"]
    )

    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window_words=window_words),
        f"text string, n_words long, n_removed long, removed {SPANS_TYPE}",
    )
    is_copy = coalesce(col("id") > col("first_id"), lit(False))
    spans = when(col("id").isNotNull(), col("spans"))
    # The generator acts as an optimizer barrier, so filtering on the result does not re-evaluate the UDF.
    result = rows_with_spans.select(
        "row",
        explode(array(remove_spans_udf(col("row")[text_column], spans, is_copy))).alias(
            "cut"
        ),
    )
    columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() != result_column.lower()
    }
    columns |= {
        text_column: col("cut.text"),
        result_column: col("cut").dropFields("text"),
    }
    return result.select(*(value.alias(name) for name, value in columns.items()))


def _find_duplicate_spans(texts: DataFrame, k: int) -> DataFrame:
    """Return each distinct text's ``digest``, ``first_id`` and the ``spans`` that also occur in earlier texts."""
    spark = texts.sparkSession
    with interim_tables(spark) as store, releasing_shuffles(spark):
        first_ids = store(
            repartition_for_write(
                texts.groupBy("digest").agg(F.min("id").alias("id")), texts.count()
            )
        )
        candidates, stride = _find_candidate_spans(texts, first_ids, k, store)
        for kmer_key_fn in (_rolling_hash_keys, _digest_keys):
            windows = map_texts(
                candidates,
                partial(
                    _extract_candidate_windows,
                    k=k,
                    stride=stride,
                    name_kmers=kmer_key_fn,
                ),
                WINDOW_SCHEMA,
            )
            edges = store(_find_repeated_edges(windows, stride))
            endpoints = store(
                repartition_for_write(_compact_paths(edges), edges.count())
            )
            shared_spans = store(_find_shared_spans(windows, endpoints, k, stride))
            span_count = shared_spans.count()
            spans = store(
                repartition_for_write(
                    _with_content_digest(shared_spans, candidates), span_count
                )
            )
            digests_match = (F.min("content") == F.max("content")).alias("agree")
            sources = store(
                repartition_for_write(
                    spans.groupBy(SOURCE_SPAN_KEYS).agg(
                        F.min("id").alias("source_id"), digests_match
                    ),
                    span_count,
                )
            )
            if sources.filter("NOT agree").isEmpty():
                break

        verified_spans = lookup_join(spans, sources, SOURCE_SPAN_KEYS).filter(
            "agree AND id > source_id"
        )
        spans_to_remove = verified_spans.groupBy("digest").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        return materialize(
            first_ids.withColumnRenamed("id", "first_id").join(
                spans_to_remove, "digest", "left"
            )
        )


def _find_candidate_spans(
    texts: DataFrame, first_ids: DataFrame, k: int, store: Store
) -> tuple[DataFrame, int]:
    """Return the distinct texts with ``spans`` of candidate window positions, and the coordinate stride.

    Texts are assigned a ``serial`` in id order. A word's source coordinate is ``serial * stride +
    position``, so a window's minimum coordinate is its first occurrence in the earliest document.
    """
    schema = "digest binary, minimizer long, start long, end long"
    with interim_tables(texts.sparkSession) as temp_store:
        runs = temp_store(
            map_texts(
                texts.select("digest", "text"), partial(_minimizer_runs, k=k), schema
            )
        )
        text_hash = xxhash64("digest")
        shared_minimizers = (
            runs.groupBy("minimizer")
            .agg((F.min(text_hash) < F.max(text_hash)).alias("shared"))
            .filter("shared")
        )
        runs_by_text = lookup_join(
            runs, shared_minimizers, ["minimizer"], "left_semi"
        ).groupBy("digest")
        candidate_spans = store(
            runs_by_text.agg(collect_set(struct("start", "end")).alias("spans")).join(
                first_ids, "digest"
            )
        )
    stride = (candidate_spans.agg(F.max(array_max("spans.end"))).first()[0] or 0) + k
    numbered = number_rows(candidate_spans, ["id", "digest"], "serial")
    return (
        store(texts.dropDuplicates(["id", "digest"]).join(numbered, ["id", "digest"])),
        stride,
    )


def _find_repeated_edges(windows: DataFrame, stride: int) -> DataFrame:
    """Return k-mers found in multiple texts, the words adjacent to their ``source``, and whether each side branches."""
    edges = windows.groupBy(KMER_KEYS).agg(
        F.min("coordinate").alias("source"),
        F.max("coordinate").alias("last"),
        *(min_by(side, "coordinate").alias(side) for side in ("before", "after")),
        *(
            (F.min(side) < F.max(side)).alias(f"branches_{side}")
            for side in ("before", "after")
        ),
    )
    return edges.filter(
        _serial_from_coordinate("source", stride)
        < _serial_from_coordinate("last", stride)
    ).drop("last")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first and last edges of each nonbranching path, the only places a text can enter or leave it.

    Nodes are keyed by source coordinate, so an edge runs from ``source`` to ``source + 1`` and a single
    join finds the interior nodes of paths of any length. ``opens`` marks the start of a path, and
    ``onward`` is the word by which the source continues into the adjacent path, or null if there is none.
    """

    def build_endpoint(side: str) -> Column:
        return struct(
            *KMER_KEYS,
            "source",
            col(side).alias("onward"),
            col(f"branches_{side}").alias("branches"),
        )

    incoming = edges.select(
        (col("source") + 1).alias("node"), build_endpoint("after").alias("arriving")
    )
    outgoing = edges.select(
        col("source").alias("node"), build_endpoint("before").alias("leaving")
    )
    has_both_edges = col("arriving").isNotNull() & col("leaving").isNotNull()
    endpoints = (
        when(
            edge["branches"] | ~has_both_edges, edge.withField("opens", lit(is_start))
        ).withField("onward", when(has_both_edges, edge["onward"]))
        for edge, is_start in [(col("arriving"), False), (col("leaving"), True)]
    )
    return (
        incoming.join(outgoing, "node", "full")
        .select(inline(array_compact(array(*endpoints))))
        .drop("branches")
    )


def _find_shared_spans(
    windows: DataFrame, endpoints: DataFrame, k: int, stride: int
) -> DataFrame:
    """Return each span matching an earlier text, plus its source span: ``serial``, ``start``, ``end``, ``source``.

    No row is emitted where a text follows its source from one path to the next. Near-duplicates
    therefore produce a few long spans each, however much their differences fragment the graph.
    """
    adjacent_word = when(col("opens"), col("before")).otherwise(col("after"))
    boundaries = lookup_join(windows, endpoints, KMER_KEYS, "inner").filter(
        ~adjacent_word.eqNullSafe(col("onward"))
    )
    window_spec = Window.partitionBy(
        _serial_from_coordinate("coordinate", stride)
    ).orderBy("coordinate", desc("opens"))
    matches = boundaries.withColumn(
        "words", lead("coordinate").over(window_spec) - col("coordinate") + k
    ).filter(
        col("opens")
        & col("words").isNotNull()
        & (
            _serial_from_coordinate("source", stride)
            < _serial_from_coordinate("coordinate", stride)
        )
    )
    occurrences = matches.withColumn("place", explode(array("coordinate", "source")))
    start = col("place") % stride
    spans = occurrences.select(
        _serial_from_coordinate("place", stride), start, start + col("words"), "source"
    )
    return spans.toDF("serial", "start", "end", "source").distinct()


def _with_content_digest(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each span with its text's ``id`` and ``digest``, its length in ``words``, and its ``content`` digest.

    A frequently copied source has many distinct spans, so they are bucketed across multiple rows.
    """
    bucket_counts = spans.groupBy("serial").agg(
        ceil(count("*") / SPANS_PER_ROW).alias("shares")
    )
    bucketed = lookup_join(spans, bucket_counts, ["serial"]).groupBy(
        "serial", pmod(xxhash64("start", "end"), "shares")
    )
    span_lists = bucketed.agg(
        collect_list(struct("start", "end", "source")).alias("spans")
    ).select("serial", "spans")
    schema = "id long, digest binary, start long, end long, source long, words long, content binary"
    return map_texts(
        lookup_join(span_lists, candidates.drop("spans"), ["serial"], "inner"),
        _digest_span_contents,
        schema,
    )


def _serial_from_coordinate(coordinate_column: str, stride: int) -> Column:
    return expr(f"{coordinate_column} div {stride}")


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into row index, start and end arrays."""
    flat = spans.flatten()
    return (
        pc.list_parent_indices(spans).to_numpy(),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def _minimizer_runs(batch: pa.RecordBatch, k: int) -> dict:
    """Return runs of consecutive window positions that share a minimizer."""
    words = Words(batch["text"])
    ngram_size = max(1, k // 4)
    windows = words.windows(k)
    minimizers = arrays.rolling_minima(
        arrays.rolling_hashes(words.hashes(), ngram_size), k - ngram_size + 1
    )[windows]
    text_idx = words.owner[windows]
    is_run_start = np.diff(text_idx, prepend=-1) > 0
    is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
    run_starts = np.flatnonzero(is_run_start)
    start = windows[run_starts] - words.bounds[text_idx[run_starts]]
    return {
        "digest": batch["digest"].take(text_idx[run_starts]),
        "minimizer": arrays.mix64(minimizers[run_starts]).view(np.int64),
        "start": start,
        "end": start + np.diff(run_starts, append=len(windows)),
    }


def _extract_candidate_windows(
    batch: pa.RecordBatch, k: int, stride: int, name_kmers: Callable
) -> dict:
    """Return each candidate window's first occurrence per text, with the hashes of the previous and next words.

    If the adjacent window is not emitted, the coordinate is used as a sentinel that matches no other text.
    """
    words = Words(batch["text"])
    hashes = words.hashes()
    row_idx, start, end = _flatten_spans(batch["spans"])
    window_starts = np.sort(
        arrays.concat_ranges(words.bounds[row_idx] + start, end - start)
    )
    window_starts = window_starts[
        ~arrays.duplicate_mask(_factorize_windows(words, hashes, window_starts, k))
    ]
    text_idx = words.owner[window_starts]
    coordinate = pc.add_checked(
        pc.multiply_checked(batch["serial"], stride).take(text_idx),
        window_starts - words.bounds[text_idx],
    )
    padded_hashes = np.append(hashes.view(np.int64), 0)
    return dict(zip(KMER_KEYS, name_kmers(words, hashes, window_starts, k))) | {
        "coordinate": coordinate,
        "before": np.where(
            np.diff(window_starts + text_idx, prepend=-2) == 1,
            padded_hashes[window_starts - 1],
            coordinate,
        ),
        "after": np.where(
            np.diff(window_starts + text_idx, append=-2) == 1,
            padded_hashes[window_starts + k],
            coordinate,
        ),
    }


def _factorize_windows(
    words: Words, hashes: np.ndarray, at: np.ndarray, k: int
) -> np.ndarray:
    """Assign the same integer code to identical windows within a text. Hash matches are verified by digest."""
    text_idx = words.owner[at]
    codes = arrays.factorize(
        arrays.rolling_hashes(hashes, k)[at] ^ arrays.mix64(text_idx)
    )
    match_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    digest_codes = arrays.factorize(
        pa.array(
            _digest_word_spans(words, at[match_idx], at[match_idx] + k), pa.binary()
        )
    )
    codes[match_idx] = len(at) + digest_codes * len(words.counts) + text_idx[match_idx]
    return arrays.factorize(codes)


def _rolling_hash_keys(
    words: Words, hashes: np.ndarray, at: np.ndarray, k: int
) -> list[np.ndarray]:
    return [
        arrays.rolling_hashes(values, k)[at].view(np.int64)
        for values in (hashes, arrays.mix64(hashes))
    ]


def _digest_keys(
    words: Words, hashes: np.ndarray, at: np.ndarray, k: int
) -> list[np.ndarray]:
    return list(
        np.frombuffer(b"".join(_digest_word_spans(words, at, at + k)), "<i8")
        .reshape(-1, len(KMER_KEYS))
        .T
    )


def _digest_word_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the truncated SHA-256 of each word span after normalizing whitespace."""
    data, offsets = words.spaced()
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return [
        hashlib.sha256(data[start:end]).digest()[:DIGEST_BYTES]
        for start, end in byte_ranges
    ]


def _digest_span_contents(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    row_idx, start, end = _flatten_spans(batch["spans"])
    content_digests = _digest_word_spans(
        words,
        words.bounds[row_idx] + start,
        np.minimum(words.bounds[row_idx] + end, words.bounds[row_idx + 1]),
    )
    return {name: batch[name].take(row_idx) for name in ("id", "digest")} | {
        "start": start,
        "end": end,
        "source": batch["spans"].flatten().field("source"),
        "words": end - start,
        "content": pa.array(content_digests, pa.binary()),
    }


def _find_windows_to_remove(
    texts: pa.Array, spans: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each window inside a span, and of its repeats in the same text."""
    rows_with_spans = np.unique(pc.list_parent_indices(spans))
    words = Words(texts.take(rows_with_spans))
    row_idx, start, end = _flatten_spans(spans.take(rows_with_spans))
    window_starts = words.windows(k)
    codes = _factorize_windows(words, words.hashes(), window_starts, k)
    in_span = arrays.span_coverage_mask(
        words.bounds[row_idx] + start,
        words.bounds[row_idx] + end - k + 1,
        len(words.starts),
    )[window_starts]
    window_starts = window_starts[np.isin(codes, codes[in_span], kind="table")]
    return (
        rows_with_spans[words.owner[window_starts]],
        window_starts - words.bounds[words.owner[window_starts]],
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, is_copy: pa.Array, window_words: int
) -> pa.Array:
    """Remove the spans and their repeats, and all words from later exact duplicates at least one window long."""
    words = Words(texts)
    row_idx, start = _find_windows_to_remove(texts, spans, window_words)
    remove_mask = arrays.span_coverage_mask(
        words.bounds[row_idx] + start,
        words.bounds[row_idx] + start + window_words,
        len(words.starts),
    )
    remove_mask |= (
        is_copy.to_numpy(zero_copy_only=False) & (words.counts >= window_words)
    )[words.owner]

    removed_idx = np.flatnonzero(remove_mask)
    # Adding the text index creates a gap between texts, so runs never cross a text boundary.
    run_offsets = np.flatnonzero(
        np.diff(removed_idx + words.owner[removed_idx], prepend=-2) > 1
    )
    run_starts = removed_idx[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(removed_idx))
    text_idx = words.owner[run_starts]
    position = run_starts - words.bounds[text_idx]
    runs = pa.StructArray.from_arrays(
        [position, position + run_lengths], ["start", "end"]
    )

    separators = words.offsets[1:] - 1
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_starts + run_lengths],
        separators[text_idx],
    )
    keep_mask = ~arrays.span_coverage_mask(byte_starts, byte_ends, len(words.data))
    keep_mask[separators] = False
    byte_lengths = (
        np.diff(words.offsets)
        - 1
        - np.bincount(text_idx, byte_ends - byte_starts, len(texts)).astype(np.int64)
    )
    cleaned_texts = arrays.to_binary_array(
        words.data[keep_mask], arrays.lengths_to_offsets(byte_lengths)
    ).cast(texts.type)
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, texts),
        "n_words": words.counts,
        "n_removed": words.totals(remove_mask),
        "removed": arrays.to_list_array(
            runs, np.bincount(text_idx, minlength=len(texts))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
