"""Tests for repetition metrics against a naive n-gram counting implementation."""

import random
from collections import Counter

import pyarrow.parquet as pq

from marginbook.llm import queries
from marginbook.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)


def reference_measures(text: str | None) -> dict[str, int]:
    words = words_of(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words_of(line))
    measures = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(words_of(line)))
            for line, count in line_counts.items()
        ),
    }
    for n in range(5, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts, first_seen = Counter(ngrams), {}
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if first_seen.setdefault(ngram, start) < start
            for offset in range(n)
        }
        measures[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in duplicate_indices)
        if n == 8:
            starts = (
                start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            )
            measures["n_repeat_words"] = len(
                {start + offset for start in starts for offset in range(8)}
            )
    return measures


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i:03d}" for i in range(start, end))


def test_measures_match_reference(spark, sample, corpus):
    rng = random.Random(4)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bé ", "a\n", "\n", " "], k=rng.randint(0, 150)))
        for _ in range(150)
    ]
    sample_texts = pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()[
        :300
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:3],
        *sample_texts,
        prose(30_000, "long") * 2,
    ]
    actual = queries.repetition_verdicts(
        spark, corpus(documents=make_document_rows(texts))
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        expected = reference_measures(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.failed_rules) and not (row.kept and row.base_failed)


def test_rules_fail_only_beyond_their_thresholds(spark):
    short_lines = "\n".join(
        f"go go\n{make_numbered_words(start, start + 6)}" for start in range(0, 60, 6)
    )
    cases = {
        make_numbered_words(0, 19): ["few_words"],
        make_numbered_words(0, 20): [],
        f"{make_numbered_words(0, 90)} {make_numbered_words(0, 10)}": [],
        f"{make_numbered_words(0, 89)} {make_numbered_words(0, 11)}": ["dup_10grams"],
        f"{make_numbered_words(0, 85)} {make_numbered_words(0, 15)}": [
            f"dup_{n}grams" for n in range(6, 11)
        ],
        f"{make_numbered_words(0, 84)} {make_numbered_words(0, 16)}": [
            "repeat_words",
            *(f"dup_{n}grams" for n in range(5, 11)),
        ],
        short_lines.replace("go go", "gone gone"): ["dup_lines"],
        short_lines: [],
    }
    result_df = evaluate_repetition(
        table(spark, "documents", make_document_rows(list(cases)))
    )
    assert dict(result_df.select("text", "repetition.failed_rules").collect()) == cases


def test_preserves_input_rows_and_columns(spark, corpus):
    input_df = with_conflicting_columns(
        table(spark, "documents", [*make_document_rows(EDGE_CASE_TEXTS) * 2, ()])
    )
    result_df = evaluate_repetition(
        input_df, RepetitionRules(min_words=0, max_ngram_shares={2: 0.5})
    )
    assert sort_rows(result_df.drop("repetition")) == sort_rows(input_df)
    assert {row.text for row in result_df.filter("NOT repetition.kept").collect()} == {
        "la " * 300
    }
    assert queries.repetition_verdicts(spark, corpus()).isEmpty()
