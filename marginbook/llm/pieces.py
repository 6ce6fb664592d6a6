"""Encode text by sampling distinct SentencePiece segmentations, and decode piece ids back to text.

Training on several segmentations of a text (subword regularization) makes a model robust to how its
input is tokenized. Sampling without replacement avoids duplicate segmentations, and each sample's
inclusion probability can be used to weight it for unbiased estimates over all segmentations.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from marginbook.llm import arrays
from marginbook.llm.lattice import Lattice, PerturbedSearch
from marginbook.llm.rows import column
from marginbook.llm.vocabulary import Vocabulary
from marginbook.llm.words import map_texts

DEFAULT_NUM_SAMPLES = 2
SAMPLE_SCHEMA = (
    "sample_no int, piece_ids array<int>, n_pieces long, log_prob double, perturbed_log_prob double, "
    "log_inclusion double, round_trip boolean"
)


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    samples: int = DEFAULT_NUM_SAMPLES,
    sharpness: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, or all of them if there are fewer.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised
    to the power ``sharpness``. The result has one row per sample, with the id column and:

    - ``sample_no`` (1-based, in sampling order), ``piece_ids`` and ``n_pieces``;
    - ``log_prob``, normalized over the text's segmentations, and ``perturbed_log_prob``, which adds Gumbel noise;
    - ``log_inclusion``, the log probability of outscoring the best unsampled segmentation;
    - ``round_trip``, whether decoding the ids reproduces the text exactly.

    The noise depends only on ``seed`` and the id, so retries and duplicate rows get the same samples;
    a null id is treated like any other key. An empty text yields one sample with no pieces, and a null
    text one with null ``piece_ids``. Long texts are not split and can use up to 100 times their size in
    memory; a span of continuously overlapping pieces, such as one repeated letter, takes several
    seconds per megabyte. Other columns are not read. Empty input gives an empty result.
    """
    if samples < 1 or sharpness < 0:
        raise ValueError(
            "there must be at least one sample, and the sharpness cannot be negative"
        )
    doc_id = column(id_column)
    seeded_df = documents.select(
        doc_id, xxhash64(lit(seed), doc_id), column(text_column)
    ).toDF("id", "seed", "text")
    encode = partial(
        _encode_batch, vocabulary=vocabulary, samples=samples, sharpness=sharpness
    )
    schema = f"id {dict(seeded_df.dtypes)['id']}, {SAMPLE_SCHEMA}"
    return map_texts(seeded_df, encode, schema).withColumnRenamed("id", id_column)


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode lists of piece ids, produced by this encoder or by SentencePiece itself, into text.

    Control pieces decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. The result
    is null if the list is null, or contains a null or an id outside the vocabulary.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        byte_strings = _decode_to_bytes(id_lists, vocabulary).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in byte_strings],
            pa.string(),
        )

    return arrow_udf(decode, "string")(piece_ids)


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int, sharpness: float
) -> dict:
    lattice = Lattice(batch["text"], vocabulary, sharpness)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    word_samples = [
        lattice.draw_words(arrays.mix64(seeds + np.uint64(sample_idx)))
        for sample_idx in range(samples)
    ]
    search_results = [
        PerturbedSearch(lattice, row_idx, word_samples, seed).run()
        for row_idx, seed in enumerate(seeds.tolist())
    ]

    sample_counts = np.array(
        [len(segmentations) for segmentations, _ in search_results]
    )
    paths, log_probs, perturbed_log_probs = zip(
        *(sample for segmentations, _ in search_results for sample in segmentations)
    )
    rows = batch.take(np.repeat(np.arange(len(batch)), sample_counts))
    lengths = np.array([len(path) for path in paths])
    piece_ids = arrays.to_list_array(lattice.piece[np.concatenate(paths)], lengths)
    piece_ids = (
        pc.if_else(rows["text"].is_valid(), piece_ids, None)
        if rows["text"].null_count
        else piece_ids
    )
    return {
        "id": rows["id"],
        "sample_no": arrays.concat_ranges(
            np.ones_like(sample_counts), sample_counts
        ).astype(np.int32),
        "piece_ids": piece_ids,
        "n_pieces": lengths,
        "log_prob": np.array(log_probs),
        "perturbed_log_prob": np.array(perturbed_log_probs),
        "log_inclusion": _log_inclusion_probability(
            log_probs
            - np.repeat([threshold for _, threshold in search_results], sample_counts)
        ),
        "round_trip": pc.equal(
            _decode_to_bytes(piece_ids, vocabulary), rows["text"].cast(pa.binary())
        ).fill_null(True),
    }


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return the log probability that Gumbel noise exceeds ``-margin``, which tends to ``margin`` far below 0."""
    return np.where(
        margin < -36, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -36, 36))))
    )


def _decode_to_bytes(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of piece ids to bytes, stripping the leading space added during encoding."""
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.spellings))
    )
    piece_bytes = vocabulary.spellings.take(pc.if_else(in_vocabulary, ids, None))
    joined = pc.binary_join(
        arrays.to_list_array(
            piece_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
        ),
        b"",
    )
    text = pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )
    return pc.if_else(id_lists.is_valid(), text, None)
