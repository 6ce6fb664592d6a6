"""A Bradley-Terry quality classifier trained on pairwise preferences.

Every text has a strength, linear in its features, and the probability that one text is preferred to
another is the logistic function of the difference of their strengths. Fitting is therefore logistic
regression on the feature differences of preference pairs. Strengths only rank texts; the filtering
threshold is a quantile of the strengths of the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from marginbook.llm import arrays
from marginbook.llm.rows import bounded_sample, column, wrap_rows_in_struct
from marginbook.llm.words import NEWLINE, Words, make_text_udf
from marginbook.operators.joins import lookup_join
from marginbook.operators.percentiles import exact_percentiles
from marginbook.sources.scratch import interim_tables, materialize

MAX_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 8
L2_PENALTY = 1e-3
GRADIENT_STEPS = 300
KEEP_SCORE_THRESHOLD = 0.3
PAIR_COLUMNS = ("winner", "loser")

WORD_BUCKETS = 128
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>=+^~_\\/@[]{}`",
)
SHAPE_FEATURES = len(BYTE_CLASSES) + 10
# The many per-byte and word-bucket features are noisy, so scale them down to regularise them more.
DETAIL_SCALE = 0.2
# Prevents standardisation from amplifying features with near-zero variance.
MIN_STDDEV = 0.02


@dataclass(frozen=True)
class Ranker:
    """A linear model whose strengths are log odds of a positive label, or of being preferred to an average text."""

    weights: np.ndarray
    offset: float

    def strength(self, text: Column) -> Column:
        """Compute the strength of each full text, independently of other rows. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            # Unlike a matrix product, this sum does not depend on which other texts share the batch.
            return pa.array((features(texts) * self.weights).sum(1) + self.offset)

        return make_text_udf(score_batch, "double")(text)


def fit_ranker(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Ranker:
    """Fit a ranker on pairs in which a document labelled 1 is preferred to one labelled 0.

    Training uses a seeded sample of at most ``max_examples`` labelled documents, half from each
    class; only their features are collected to the driver. Labels other than 0 and 1, and those
    without a matching document, are ignored. Duplicate labels are resolved by majority vote, and
    ties are dropped. If several texts share an id, the lexicographically smallest is used. Unless
    both classes are present, the ranker gives every text a strength of 0.
    """
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    votes = labels.select(
        column(id_column).alias("id"), column(label_column).cast("double").alias("vote")
    )
    votes = (
        votes.filter("vote IN (0, 1)")
        .groupBy("id")
        .agg(avg("vote").alias("vote"))
        .filter("vote <> 0.5")
    )
    with interim_tables(documents.sparkSession) as store:
        labelled = store(
            votes.join(texts.select("id").distinct(), "id").selectExpr(
                "id", "vote > 0.5 AS good"
            )
        )
        label_counts = dict(labelled.groupBy("good").count().collect())
        if len(label_counts) < 2 or max_examples < 2:
            return Ranker(np.zeros(1), 0.0)
        first_sample, second_sample = (
            bounded_sample(
                labelled.filter(col("good") == label),
                "id",
                count,
                max_examples // 2,
                seed,
            )
            for label, count in label_counts.items()
        )
        matrix, is_positive = _collect_examples(
            texts, first_sample.union(second_sample), "good"
        )
    return _fit_calibrated_ranker(
        matrix,
        is_positive.to_numpy(),
        label_counts[True] / sum(label_counts.values()),
        seed,
    )


def fit_ranker_to_pairs(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_EXAMPLES // 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Ranker:
    """Fit a ranker on preference pairs, given as rows of ``winner`` and ``loser`` ids.

    Training uses a seeded sample of at most ``max_pairs`` distinct pairs. Each pair is weighted by
    its frequency, so annotators may disagree. Pairs with a null or unknown id, or the same id twice,
    are ignored; if none remain, every text gets a strength of 0. Pairs do not indicate the share of
    low-quality documents: strengths are centred on the mean of the training documents, so pass a
    ``reject_share`` when filtering.
    """
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    pairs = preferences.select(
        *(
            col(side).try_cast(texts.schema["id"].dataType).alias(side)
            for side in PAIR_COLUMNS
        )
    )
    pairs = (
        pairs.filter("winner <> loser")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("votes"))
    )
    for side in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs, texts.select(col("id").alias(side)).distinct(), [side], "left_semi"
        )
    with interim_tables(documents.sparkSession) as store:
        pairs = store(pairs.withColumn("pair", struct(*PAIR_COLUMNS)))
        sampled_pairs = store(
            bounded_sample(pairs, "pair", pairs.count(), max_pairs, seed)
        )
        if not len(
            sample := sampled_pairs.toArrow().sort_by(
                [(side, "ascending") for side in PAIR_COLUMNS]
            )
        ):
            return Ranker(np.zeros(1), 0.0)
        matrix, ids = _collect_examples(
            texts,
            sampled_pairs.select(explode(array(*PAIR_COLUMNS)).alias("id")).distinct(),
            "id",
        )
    winners, losers = (
        pc.index_in(sample[side], ids).to_numpy() for side in PAIR_COLUMNS
    )
    weights = _fit_feature_weights(matrix, winners, losers, sample["votes"].to_numpy())
    return Ranker(weights, -float((matrix @ weights).mean()))


def score_documents(
    documents: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``strength``, ``score`` from 0 to 1, and ``kept`` flag.

    The threshold is the exact ``reject_share`` quantile of all strengths. By default the share is
    the mean predicted probability that a document in this corpus is low quality. A document at the
    threshold scores ``KEEP_SCORE_THRESHOLD``, and a score's odds scale with the Bradley-Terry odds
    of being preferred to such a document. Documents at or above that score are kept, so ties are
    never split, and an untrained ranker keeps everything.

    Null and empty texts get the same score, and long texts are not truncated. Duplicate rows are
    each counted and returned. Other columns are not read. Empty input gives an empty result.
    """
    strengths = _compute_strengths(documents, ranker, id_column, text_column)
    margin = col("strength") - _compute_threshold(strengths, reject_share)
    score = 1 / (1 + exp(-margin) * (1 - KEEP_SCORE_THRESHOLD) / KEEP_SCORE_THRESHOLD)
    # Clamp so that floating-point rounding cannot move a score across the threshold.
    min_kept_score = lit(KEEP_SCORE_THRESHOLD)
    max_rejected_score = lit(math.nextafter(KEEP_SCORE_THRESHOLD, 0))
    score = when(margin >= 0, greatest(score, min_kept_score)).otherwise(
        least(score, max_rejected_score)
    )
    return strengths.select(
        col("id").alias(id_column),
        "strength",
        score.alias("score"),
        (margin >= 0).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, with all their columns unchanged.

    Each text is scored once and materialized with its strength before the threshold is computed.
    Texts are never shuffled.
    """
    scored = materialize(
        wrap_rows_in_struct(documents, strength=ranker.strength(column(text_column)))
    )
    return scored.filter(
        col("strength") >= _compute_threshold(scored.select("strength"), reject_share)
    ).select("row.*")


def fit_bradley_terry(
    matrix: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    votes: np.ndarray | int = 1,
) -> np.ndarray:
    """Minimise the L2-regularised mean of ``log(1 + exp(-w . (x_winner - x_loser)))``.

    Uses Nesterov accelerated gradient descent, with each pair weighted by ``votes``. Feature
    differences are never stored: a pair's margin is the difference of its rows' strengths.
    """
    pair_weights = votes / np.mean(votes)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = matrix @ weights.astype(matrix.dtype)
        return strengths[winners] - strengths[losers]

    def mean_difference(factors: np.ndarray) -> np.ndarray:
        factors = factors * pair_weights
        row_factors = np.bincount(winners, factors, len(matrix)) - np.bincount(
            losers, factors, len(matrix)
        )
        return (row_factors.astype(matrix.dtype) @ matrix).astype(np.float64) / len(
            winners
        )

    # Power iteration estimates the maximum curvature of the loss, which gives a safe step size.
    direction = np.ones(matrix.shape[1])
    for _ in range(20):
        direction = mean_difference(
            compute_margins(direction / (np.linalg.norm(direction) or 1))
        )
    curvature = np.linalg.norm(direction) / 4 + L2_PENALTY
    momentum = 1 - 2 / (math.sqrt(curvature / L2_PENALTY) + 1)

    weights = lookahead = np.zeros(matrix.shape[1])
    for _ in range(GRADIENT_STEPS):
        updated = (
            lookahead
            - (
                L2_PENALTY * lookahead
                - mean_difference(_logistic(-compute_margins(lookahead)))
            )
            / curvature
        )
        weights, lookahead = updated, updated + momentum * (updated - weights)
    return weights


def features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: shape statistics, then ASCII byte and hashed word frequencies."""
    words, n_texts = Words(texts), len(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.offsets)
    byte_bins = np.repeat(np.arange(n_texts) * 256, n_bytes) + words.data
    byte_counts = np.bincount(byte_bins, minlength=n_texts * 256).reshape(n_texts, 256)
    byte_counts[:, NEWLINE] -= 1
    buckets = words.owner * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(np.int64)

    salt = arrays.mix64(np.arange(n_texts))[words.owner]
    word_ids = arrays.factorize(hashes ^ salt)
    windows = words.windows(4)
    ngram_ids = arrays.factorize(
        arrays.rolling_hashes(hashes, 4)[windows] ^ salt[windows]
    )
    duplicate_starts = windows[arrays.duplicate_mask(ngram_ids)]
    # Ratios are noisy in short texts, so a smoothing constant in the denominator shrinks them towards 0.
    per_word = 1 / (n_words + 8)
    per_byte = 1 / (n_bytes + 48)
    shape_features = [
        *(
            byte_counts[:, list(byte_class)].sum(1) * per_byte
            for byte_class in BYTE_CLASSES
        ),
        np.log1p(words.counts) / 10,
        8 * per_word,
        np.log1p(words.totals(lengths) / n_words) / 4,
        words.totals(lengths <= 3) * per_word,
        words.totals(lengths > 20) * per_word,
        words.totals(arrays.duplicate_mask(word_ids)) * per_word,
        np.sqrt(words.totals(np.bincount(word_ids)[word_ids] - 1)) * per_word,
        words.totals(np.diff(word_ids, prepend=-1) == 0) * per_word,
        np.bincount(words.owner[duplicate_starts], minlength=n_texts) * per_word,
        byte_counts[:, NEWLINE] / (byte_counts[:, NEWLINE] + n_words + 8),
    ]
    bucket_freqs = (
        np.bincount(buckets, minlength=n_texts * WORD_BUCKETS).reshape(n_texts, -1)
        * per_word[:, None]
    )
    byte_freqs = byte_counts[:, :128] * per_byte[:, None]
    return np.hstack(
        [np.column_stack(shape_features), np.sqrt(byte_freqs), np.sqrt(bucket_freqs)]
    )


def _collect_examples(
    texts: DataFrame, sampled_ids: DataFrame, value_column: str
) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Collect the feature matrix and ``value_column`` values for a bounded sample of ids."""
    examples = (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy(sampled_ids.columns)
        .agg(F.min("text").alias("text"))
    )
    feature_vector = make_text_udf(_extract_feature_vectors, "array<float>")("text")
    sample = examples.select(
        value_column, xxhash64("text").alias("order"), feature_vector.alias("features")
    ).toArrow()
    # Sort by text hash so that pairing does not depend on document ids or input partitioning.
    sample = sample.sort_by([("order", "ascending"), (value_column, "ascending")])
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1),
        sample[value_column],
    )


def _fit_feature_weights(
    matrix: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    votes: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit weights on standardised features, then rescale them to apply to raw features."""
    scale = np.where(np.arange(matrix.shape[1]) < SHAPE_FEATURES, 1, DETAIL_SCALE) / (
        matrix.std(0) + MIN_STDDEV
    )
    scaled = (matrix - matrix.mean(0)) * scale.astype(np.float32)
    return fit_bradley_terry(scaled, winners, losers, votes) * scale


def _fit_calibrated_ranker(
    matrix: np.ndarray, is_positive: np.ndarray, positive_rate: float, seed: int
) -> Ranker:
    rng = np.random.default_rng(seed % (1 << 64))
    n_pairs = PAIRS_PER_EXAMPLE * len(matrix)
    winners, losers = (
        rng.choice(np.flatnonzero(mask), n_pairs)
        for mask in (is_positive, ~is_positive)
    )
    weights = _fit_feature_weights(matrix, winners, losers)
    slope, offset = _fit_calibration(matrix @ weights, is_positive, positive_rate)
    return Ranker(weights * slope, offset)


def _extract_feature_vectors(texts: pa.Array) -> pa.Array:
    matrix = features(texts).astype(np.float32)
    return arrays.to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration(
    strengths: np.ndarray, is_positive: np.ndarray, positive_rate: float
) -> tuple[float, float]:
    """Fit the slope and offset that map strengths to log odds, reweighting each class to its true prior."""
    sample_weight = np.where(
        is_positive,
        positive_rate / is_positive.mean(),
        (1 - positive_rate) / (~is_positive).mean(),
    )
    design = np.column_stack([strengths - strengths.mean(), np.ones(len(strengths))])
    coefs, ridge = np.zeros(2), np.diag([0.1, 1e-6])
    for _ in range(50):
        probs = _logistic(design @ coefs)
        hessian = design.T * (sample_weight * probs * (1 - probs)) @ design + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (sample_weight * (probs - is_positive)) + ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1] - coefs[0] * strengths.mean())


def _compute_strengths(
    documents: DataFrame, ranker: Ranker, id_column: str, text_column: str
) -> DataFrame:
    strength = ranker.strength(column(text_column))
    return materialize(
        documents.select(column(id_column).alias("id"), strength.alias("strength"))
    )


def _compute_threshold(strengths: DataFrame, reject_share: float | None) -> float:
    """Return the strength quantile midway between the last rejected row and the first kept row."""
    low_quality_prob = 1 / (1 + exp("strength"))
    aggregates = (
        F.count("*"),
        avg(low_quality_prob),
        F.min("strength"),
        F.max("strength"),
    )
    n_rows, expected_share, min_strength, max_strength = strengths.agg(
        *aggregates
    ).first()
    n_rejected = round(
        n_rows * (expected_share or 0 if reject_share is None else reject_share)
    )
    # There is no midpoint when all or no rows are rejected, so preserve the calibrated odds if possible.
    default_threshold = math.log(KEEP_SCORE_THRESHOLD / (1 - KEEP_SCORE_THRESHOLD))
    if n_rejected >= n_rows > 0:
        return max(default_threshold, math.nextafter(max_strength, math.inf))
    if n_rejected <= 0 or min_strength == max_strength:
        return min(default_threshold, min_strength or 0.0)
    return exact_percentiles(
        strengths, "strength", [(n_rejected - 0.5) / (n_rows - 1)]
    )[0]
