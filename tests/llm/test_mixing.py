"""Test mix targets against a reference budget redistribution, and samples against their inclusion probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from marginbook.llm import queries
from marginbook.llm.mixing import mix_sources, plan_mix
from marginbook.llm.rows import uniform
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    table,
    with_conflicting_columns,
    words_of,
)


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: capped.get(name, remaining_budget * weights[name] / uncapped_weight)
            for name in sizes
        }
        if not (
            newly_capped := {
                name: 3 * size
                for name, size in sizes.items()
                if targets[name] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_sampled_size_is_close_to_capped_target_for_each_source(spark, corpus):
    rng = random.Random(6)
    doc_counts = {
        "B": 2,
        "Z": 1_500,
        "a": 400,
        "b": 330,
        "é": 250,
        "￿": 200,
        "🙂": 700,
        None: 300,
    }
    texts = [
        (source, "w " * int(rng.lognormvariate(4, 1)))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [("a", text) for text in EDGE_CASE_TEXTS] + [
        ("", None),
        ("Z", "w " * 20_000),
    ]
    result_df = queries.source_mix(
        spark,
        corpus(
            documents=[
                (doc_id, text, None, source)
                for doc_id, (source, text) in enumerate(texts)
            ]
        ),
    )
    rows = result_df.collect()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, len(words_of(text))) for doc_id, (_, text) in enumerate(texts)
    ]

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(
        source_sizes, dict(zip(["", *doc_counts], [5, 2, 1] * 3))
    )
    assert (
        sum(targets[source] == 3 * source_sizes[source] > 0 for source in source_sizes)
        >= 2
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_sample_size_is_fixed_and_inclusion_probability_follows_priority(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'only' AS source"
    )
    plans = [
        plan_mix(
            docs_df, [1], 1.3, priority=col("doc_id") % 3 + 1.0, seed=seed
        ).collect()
        for seed in (1, 2)
    ]
    assert sort_rows(plans[0]) != sort_rows(plans[1])
    for plan in plans:
        assert Counter(row.copies for row in plan) == {1: 6_300, 2: 2_700}
        outcomes_by_prob = defaultdict(list)
        for row in plan:
            outcomes_by_prob[round(row.inclusion, 6)].append(row.copies - 1)
        observed_rates = {
            prob: sum(outcomes) / len(outcomes)
            for prob, outcomes in outcomes_by_prob.items()
        }
        assert observed_rates == pytest.approx(
            {0.15: 0.15, 0.3: 0.3, 0.45: 0.45}, abs=0.025
        )


def test_mix_replicates_whole_rows_regardless_of_partitioning(spark):
    rows = [(doc_id, "w " * 10, None, "large") for doc_id in range(50)]
    rows += [(None, "w " * 10, None, None), (7, "w " * 10, None, None)] * 2 + [
        (8, "w " * 60, None, "unlisted")
    ]
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    mixed_rows = sort_rows(
        mix_sources(docs_df, {"large": 1, None: 9}, budget_share=0.5)
    )
    assert mixed_rows == sort_rows(
        mix_sources(docs_df.repartition(7), {"large": 1, None: 9}, budget_share=0.5)
    )
    assert all(row in sort_rows(docs_df) for row in mixed_rows[:3])
    assert Counter(row[3] for row in mixed_rows) == {None: 12, "large": 18}
    assert len({row[0] for row in mixed_rows if row[3] == "large"}) == 18


def test_source_mix_handles_empty_corpus_and_null_text(spark, corpus):
    assert queries.source_mix(spark, corpus()).isEmpty()
    assert queries.source_mix(spark, corpus(documents=[(1,)])).first()[:5] == (
        1,
        0,
        0,
        0.0,
        0,
    )


@pytest.mark.parametrize(
    "priority", ["doc_id % 7 + 1", "int(doc_id = 1)"], ids=["unequal", "tied"]
)
def test_sampling_selects_rows_with_lowest_odds_ratios(spark, priority):
    docs_df = table(
        spark,
        "documents",
        [(doc_id, "ten words " * 5, None, "only") for doc_id in range(200)],
    )
    plan_df = plan_mix(docs_df, [1], budget_share=1.3, priority=expr(priority), seed=5)
    rows = plan_df.withColumn("lot", uniform(5, "digest")).collect()

    def sort_key(row) -> tuple:
        inclusion_odds = (
            row.inclusion / (1 - row.inclusion) if row.inclusion < 1 else float("inf")
        )
        return row.lot / (1 - row.lot) / inclusion_odds, row.digest

    assert sum(row.inclusion for row in rows) == pytest.approx(60)
    assert [row.copies for row in sorted(rows, key=sort_key)] == [2] * 60 + [1] * 140
