"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.4 times its word count contributes two guaranteed copies of every document,
plus a sample for the remainder. Each document gets an inclusion probability and a uniform random
number, and is ranked by the odds of that number divided by its inclusion odds. Taking a fixed number
of the lowest ranks gives unequal probabilities without the variable sample size of Poisson sampling.

Targets are word counts and document lengths vary widely, so each source is stratified into bands
of similar length, each with its own fixed sample size. This keeps the word count close to its
target and preserves the length distribution.
"""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
)

from marginbook.functions.arithmetic import clip
from marginbook.llm.rows import column, row_digest, uniform, wrap_rows_in_struct
from marginbook.llm.words import count_words
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import number_rows, number_rows_per_group
from marginbook.sources.scratch import interim_tables

BANDS_PER_DOUBLING = 2
STRATUM_KEYS = ["origin", "band"]
SAMPLE_DESIGN_SCHEMA = "whole_copies long, sample_size long, share double, slope double"

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as ``plan_mix`` specifies."""
    copy_counts = (
        plan_mix(documents, weights, **options)
        .where("copies > 0")
        .select("digest", "copies")
    )
    rows = lookup_join(
        wrap_rows_in_struct(documents, digest=row_digest(documents)),
        copy_counts,
        ["digest"],
        "inner",
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    priority: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute how many ``copies`` of each distinct row to include in the mix.

    The budget, ``budget_share`` of the total word count, is split across sources by weight.
    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sorted sources, nulls last. Targets are capped at ``max_epochs`` times the source's word count,
    and the excess is redistributed by weight. Within a band, the probability of an extra copy is
    proportional to ``priority`` (word count by default), as far as possible without exceeding 1.

    The output has the id column, ``digest``, ``occurrences``, ``size``, ``source``, ``source_size``,
    ``target``, ``inclusion`` and ``copies``. Exact duplicate rows form one sampling unit, and
    ``copies`` applies to each occurrence. A null source is treated as a separate source. Null and
    empty texts have size 0 and get only the guaranteed copies. Sampling is deterministic: it depends
    only on ``seed`` and the rows, with ties broken by digest. Long texts are never truncated, and
    shorter ones make up the difference from the target. Other columns affect only the digest,
    regardless of their names. An empty input returns an empty plan.
    """
    size = count_words(column(text_column))
    origin = struct(
        column(source_column).isNull().alias("unnamed"),
        column(source_column).alias("source"),
    )
    priority = (
        lit(None) if priority is None else greatest(nanvl(priority, lit(0)), lit(0))
    )
    projection = {
        "digest": row_digest(documents),
        "id": column(id_column),
        "origin": origin,
        "size": size,
    }
    rows = documents.select(
        *(value.alias(name) for name, value in projection.items()),
        priority.alias("priority"),
    )

    with interim_tables(documents.sparkSession) as store:
        units = rows.groupBy(rows.columns).agg(count("*").alias("occurrences"))
        word_count = col("size") * col("occurrences")
        band = coalesce(
            floor(log2(nullif(word_count, lit(0))) * BANDS_PER_DOUBLING), lit(-1)
        )
        priority = coalesce("priority", word_count).cast("double")
        units = store(
            units.withColumns({"words": word_count, "band": band, "priority": priority})
        )
        strata = store(_compute_stratum_stats(units))
        sources = strata.groupBy("origin").agg(F.sum("words").alias("source_size"))
        targets = with_capped_targets(
            store(_with_source_weights(sources, weights)), budget_share, max_epochs
        )
        designs = store(_design_samples(strata.join(targets, "origin"), max_epochs))

        inclusion_prob = col("share") + col("slope") * (
            col("priority") - col("mean_priority")
        )
        candidates = lookup_join(units, designs, STRATUM_KEYS).withColumn(
            "inclusion", clip(inclusion_prob, 0.0, 1.0)
        )
        ranked = candidates.withColumn(
            "pareto_rank", pareto_rank(uniform(seed, "digest"), col("inclusion"))
        )
        numbered = number_rows_per_group(
            ranked, STRATUM_KEYS, ["pareto_rank", "digest"], "place"
        )
        copies = col("whole_copies") + (col("place") <= col("sample_size")).cast("long")
        return numbered.select(
            col("id").alias(id_column),
            *(
                "digest",
                "occurrences",
                "size",
                "origin.source",
                "source_size",
                "target",
                "inclusion",
            ),
            copies.alias("copies"),
        )


def pareto_rank(random: Column, inclusion_prob: Column) -> Column:
    """Return the ratio of random odds to inclusion odds: 0 at probability 1, and infinity at probability 0."""
    return coalesce(
        try_divide(random * (1 - inclusion_prob), (1 - random) * inclusion_prob),
        lit(float("inf")),
    )


def with_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its cap.
    That level is raised until uncapped sources cover the shortfall of capped ones, or all are capped.
    """
    cap = col("source_size") * float(max_epochs)
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * level >= cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none can be negative")
    if isinstance(weights, Mapping):
        source = col("origin.source")
        weight_cases = (
            when(source.eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_index = ((col("position") - 1) % len(values)).cast("int")
    return (
        number_rows(sources, ["origin"])
        .withColumn("weight", lit(values)[weight_index])
        .drop("position")
    )


def _compute_stratum_stats(units: DataFrame) -> DataFrame:
    # Round the means to single precision so they do not depend on the summation order across tasks.
    weighted_mean = try_divide(F.sum(col("priority") * col("words")), F.sum("words"))
    return units.groupBy(STRATUM_KEYS).agg(
        count("*").alias("units"),
        F.sum("words").alias("words"),
        F.max("priority").alias("top_priority"),
        avg("priority").cast("float").cast("double").alias("mean_priority"),
        weighted_mean.cast("float").cast("double").alias("word_priority"),
    )


def _design_samples(strata: DataFrame, max_epochs: int) -> DataFrame:
    """Compute each stratum's sample design. A source has at most 127 bands, so they are allocated in one group."""
    columns = [*STRATUM_KEYS, "source_size", "target", "mean_priority"]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in strata.select(columns).dtypes
    )
    sources = strata.groupBy("origin")
    return sources.applyInPandas(
        lambda bands: _allocate_sample_sizes(bands, columns, max_epochs),
        f"{schema}, {SAMPLE_DESIGN_SCHEMA}",
    )


def _allocate_sample_sizes(
    bands: pd.DataFrame, columns: list[str], max_epochs: int
) -> pd.DataFrame:
    """Allocate one source's sample sizes, longest band first, so that shorter bands offset rounding error.

    A unit's inclusion probability is ``share + slope * (priority - mean_priority)``, which sums to
    the sample size. The slope makes it proportional to priority, and is reduced if any would exceed 1.
    """
    bands = bands.sort_values("band", ascending=False, ignore_index=True)
    available = int(bands.source_size[0])
    target = bands.target[0]
    whole_copies = min(int(target // available), max_epochs) if available else 0
    remaining_target = target - whole_copies * available
    designs = []
    for band in bands.itertuples():
        sample_size = (
            round(band.units * min(max(remaining_target / available, 0), 1))
            if available
            else 0
        )
        share, slope = sample_size / band.units, 0.0
        if band.words and band.top_priority > band.mean_priority > 0:
            slope = min(
                share / band.mean_priority,
                (1 - share) / (band.top_priority - band.mean_priority),
            )
            remaining_target -= (
                slope * (band.word_priority - band.mean_priority) * band.words
            )
        remaining_target = remaining_target - share * band.words
        available = available - band.words
        designs.append(
            {
                "whole_copies": whole_copies,
                "sample_size": sample_size,
                "share": share,
                "slope": slope,
            }
        )
    return bands[columns].join(pd.DataFrame(designs))
