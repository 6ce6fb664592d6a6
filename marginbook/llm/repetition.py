"""Quality rules based on repetition within a document.

Rolling hashes detect duplicate word n-grams of several lengths, and the rules limit the share of
characters in duplicate n-grams and duplicate lines. Each document is evaluated independently, so
no shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, size, when

from marginbook.llm import arrays
from marginbook.llm.rows import column
from marginbook.llm.words import NEWLINE, Words, make_text_udf

SYMBOLS = b"#*$%&|<>"
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds beyond which a document fails the repetition checks.

    The character shares come from Rae et al., "Scaling Language Models", 2021, table A1.
    They count only duplicates of earlier content, so a first occurrence is never penalised.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_word_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def evaluate_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
    result_column: str = "repetition",
) -> DataFrame:
    """Add a struct column with the repetition metrics and rule results for each row's full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_lines`` (lines with at least one word), ``n_dup_lines`` (those that duplicate an earlier
      line) and ``dup_line_chars`` (word characters in the duplicate lines).
    - ``dup_5gram_chars`` and so on: word characters covered by an n-gram that duplicates an earlier
      one. Characters in overlapping n-grams are counted once.
    - ``n_repeat_words``: words in windows of ``window_words`` that occur more than once, including
      the first occurrence.
    - ``base_failed``: too few words or too many repeated words. ``failed_rules`` lists every
      violated rule, and ``kept`` is true if there are none.

    A null or empty text has all-zero metrics and fails the minimum word count. Long texts are not
    truncated, and memory use is proportional to their length. Duplicate rows are preserved and get
    the same result. Other columns are unchanged, except that an existing ``result_column`` is
    replaced. Empty input gives an empty result.
    """
    lengths = sorted(rules.max_ngram_shares)
    names = [*COUNT_FIELDS, *(f"dup_{length}gram_chars" for length in lengths)]
    compute_metrics = partial(
        _measure, lengths=lengths, window_words=rules.window_words, names=names
    )
    metrics = make_text_udf(
        compute_metrics, ", ".join(f"{name} long" for name in names)
    )(column(text_column))

    metrics_col = column(result_column)
    base_failures = {
        "few_words": metrics_col["n_words"] < rules.min_words,
        "repeat_words": 100 * metrics_col["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics_col["n_words"],
    }
    limits = {"line": rules.max_line_share} | {
        f"{length}gram": rules.max_ngram_shares[length] for length in lengths
    }
    word_chars = metrics_col["word_chars"]
    coverage_failures = {
        f"dup_{unit}s": metrics_col[f"dup_{unit}_chars"] > share * word_chars
        for unit, share in limits.items()
    }
    failed_rules = array_compact(
        array(
            *(
                when(fails, name)
                for name, fails in (base_failures | coverage_failures).items()
            )
        )
    )
    result = (
        metrics_col.withField(
            "base_failed", reduce(Column.__or__, base_failures.values())
        )
        .withField("failed_rules", failed_rules)
        .withField("kept", size(failed_rules) == 0)
    )
    return documents.withColumn(result_column, metrics).withColumn(
        result_column, result
    )


def _measure(
    texts: pa.Array, lengths: list[int], window_words: int, names: list[str]
) -> pa.Array:
    words = Words(texts)
    hashes, n_chars = words.hashes(), words.lengths()
    symbol_offsets = np.flatnonzero(np.isin(words.data, list(SYMBOLS), kind="table"))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.totals(n_chars),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.offsets)),
        **_compute_line_metrics(words, n_chars),
    }

    # An n-gram can only repeat if its prefix does, so each length prunes the candidates for the next.
    starts = np.arange(len(hashes))
    salt = arrays.mix64(np.arange(len(texts)))
    for length in sorted({*lengths, window_words}):
        starts = starts[starts + length <= words.bounds[words.owner[starts] + 1]]
        ngram_ids = arrays.factorize(
            arrays.rolling_hashes(hashes, length)[starts] ^ salt[words.owner[starts]]
        )
        dup_starts = starts[arrays.duplicate_mask(ngram_ids)]
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        metrics[f"dup_{length}gram_chars"] = words.totals(
            n_chars
            * arrays.span_coverage_mask(dup_starts, dup_starts + length, len(n_chars))
        )
        if length == window_words:
            metrics["n_repeat_words"] = words.totals(
                arrays.span_coverage_mask(starts, starts + length, len(n_chars))
            )
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)


def _compute_line_metrics(words: Words, n_chars: np.ndarray) -> dict[str, np.ndarray]:
    offsets = np.concatenate([[0], np.flatnonzero(words.data == NEWLINE) + 1])
    line_ids = arrays.factorize(arrays.to_binary_array(words.data, offsets))
    text_indices = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    is_duplicate = arrays.duplicate_mask(
        arrays.factorize(text_indices * len(line_ids) + line_ids)
    )

    word_to_line = np.repeat(
        np.arange(len(line_ids)), np.diff(np.searchsorted(words.starts, offsets))
    )
    is_line_start = np.diff(word_to_line, prepend=-1) > 0
    return {
        "n_lines": words.totals(is_line_start),
        "n_dup_lines": words.totals(is_line_start & is_duplicate[word_to_line]),
        "dup_line_chars": words.totals(n_chars * is_duplicate[word_to_line]),
    }
