"""Forecast each project code's labor cost for the next quarter from the history of similar codes.

Most projects wind down within months, while a few continue steadily, so neither zero nor last
quarter's cost predicts well. Codes are binned into phases by age, idle time and number of active
weeks. Training examples are built at historical cutoff dates, with the following quarter's cost
expressed as a multiple of the trailing four-week or trailing quarter cost. A histogram of all
examples gives the absolute error of every candidate rule, and each phase uses the rule that minimizes it.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_divide,
    when,
    zeroifnull,
)

from marginbook.functions.arithmetic import clip, round_for_comparison, total
from marginbook.functions.dates import utc_day
from marginbook.operators.costing import sum_labor_cost, with_pay_rates
from marginbook.operators.timesheet import with_pushdown_barrier

QUARTER_MONTHS, QUARTER_WEEKS = 3, 13
LATEST_WINDOW_DAYS = 28
# Training cutoffs are four weeks apart, and the latest is one quarter before the as-of date.
NUM_TRAINING_CUTOFFS = 13
# Bin edges for each feature, with the most predictive feature first.
PHASE_BIN_EDGES = {
    "idle_days": (4, 8, 14, 28),
    "active_weeks": (2, 4, 7, 10, 13),
    "age_days": (14, 28, 56, 91, 120),
}
# Pseudo-count for smoothing a phase toward its parent (the same phase without its last feature).
PRIOR_SAMPLE_SIZE = 15
BASE_COST_COLUMNS = ("latest_cost", "recent_cost")
STEPS_PER_UNIT = 20
MAX_MULTIPLIER = 10.0
# Costs above this are data entry errors, and are treated as zero in training and forecasting.
MAX_COST = 1e15

Phase = tuple[int, ...]


class ForecastRule(NamedTuple):
    """A rule that forecasts next quarter's cost as a ``multiple`` of one of the ``BASE_COST_COLUMNS``."""

    base: str = BASE_COST_COLUMNS[0]
    multiple: float = 1.0


@dataclass(frozen=True)
class CostModel:
    """Forecast rules by phase. An unseen phase backs off by dropping trailing features until a rule matches."""

    rules: Mapping[Phase, ForecastRule]

    def forecast(self) -> Column:
        """Return the forecast cost for a row of ``build_cutoff_features``. It is always finite and non-negative."""
        rules = {
            " ".join(map(str, phase)): rule
            for phase, rule in {(): ForecastRule(), **self.rules}.items()
        }
        entries = (
            f"'{phase}', ('{rule.base}' AS base, {rule.multiple}D AS multiple)"
            for phase, rule in rules.items()
        )
        rule_map = expr(f"map({', '.join(entries)})")
        bins = _phase_bins()
        rule = coalesce(
            *(
                rule_map[concat_ws(" ", *bins[:prefix_len])]
                for prefix_len in range(len(bins), -1, -1)
            )
        )
        return rule["multiple"] * coalesce(
            *(
                when(rule["base"] == base, _valid_cost_or_zero(base))
                for base in BASE_COST_COLUMNS
            )
        )


def daily_costs(entries: DataFrame, salaries: DataFrame) -> DataFrame:
    """Aggregate ``labor_cost`` by project code and the UTC ``day`` on which the entries were received."""
    grouped = with_pay_rates(entries, salaries).groupBy(
        "project_code", utc_day("received_at").alias("day")
    )
    return with_pushdown_barrier(
        grouped.agg(sum_labor_cost().alias("labor_cost")), "project_code"
    )


def build_cutoff_features(daily: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features and the next quarter's ``actual_cost`` for every code known at each ``cutoff``."""
    day, cutoff = col("day"), col("cutoff")
    days_back = when(day <= cutoff, datediff(cutoff, day))
    in_trailing_quarter = day.between(add_months(cutoff + 1, -QUARTER_MONTHS), cutoff)
    in_next_quarter = (day > cutoff) & (day < add_months(cutoff + 1, QUARTER_MONTHS))
    period_filters = {
        "cost_to_date": day <= cutoff,
        "recent_cost": in_trailing_quarter,
        "latest_cost": days_back < LATEST_WINDOW_DAYS,
        "actual_cost": in_next_quarter,
    }
    weeks_back = (days_back / 7).cast("int")
    week_bit = when(
        weeks_back < QUARTER_WEEKS, call_function("shiftleft", lit(1), weeks_back)
    )
    grouped = daily.withColumn("cutoff", explode(lit(list(cutoffs)))).groupBy(
        "project_code", "cutoff"
    )
    return grouped.agg(
        *(
            total(when(in_period, col("labor_cost"))).alias(name)
            for name, in_period in period_filters.items()
        ),
        F.min(days_back).alias("idle_days"),
        F.max(days_back).alias("age_days"),
        zeroifnull(bit_count(bit_or(week_bit))).alias("active_weeks"),
    ).filter("age_days IS NOT NULL")


def fit_cost_model(daily: DataFrame, as_of: date) -> CostModel:
    """Fit the model using only costs up to ``as_of``. The number of phases and steps bounds the rows collected."""
    cutoffs = [
        as_of - timedelta(LATEST_WINDOW_DAYS * i, weeks=QUARTER_WEEKS)
        for i in range(NUM_TRAINING_CUTOFFS)
    ]
    examples = build_cutoff_features(daily.filter(col("day") <= as_of), cutoffs).select(
        array(*_phase_bins()).alias("phase"),
        _valid_cost_or_zero("actual_cost").alias("actual"),
        explode(
            map_from_arrays(
                lit(list(BASE_COST_COLUMNS)),
                array(*map(_valid_cost_or_zero, BASE_COST_COLUMNS)),
            )
        ).alias("base", "cost"),
    )
    step = F.round(
        clip(zeroifnull(try_divide("actual", "cost")), 0.0, MAX_MULTIPLIER)
        * STEPS_PER_UNIT
    )
    residual = F.abs(col("actual") - col("cost") * step / STEPS_PER_UNIT)
    # Decimal sums are order-independent, which keeps the fitted rules deterministic.
    sums = (F.sum(amount.cast("decimal(20,2)")) for amount in (col("cost"), residual))
    histogram = examples.groupBy("phase", "base", step.cast("int")).agg(
        F.count("*"), *sums
    )
    return CostModel(_select_best_rules(sorted(histogram.collect())))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the ``mean_absolute_error`` of the forecast and of two baselines: zero and last quarter's cost."""
    predictions = {
        "forecast": col("forecast_cost"),
        "zero": lit(0.0),
        "recent_cost": col("recent_cost"),
    }
    mae_exprs = (
        avg(F.abs(col("actual_cost") - predicted)).alias(name)
        for name, predicted in predictions.items()
    )
    mean_errors = forecasts.agg(F.count("*").alias("projects"), *mae_exprs)
    return mean_errors.unpivot(
        "projects", list(predictions), "predictor", "mean_absolute_error"
    )


def _select_best_rules(histogram: Sequence[tuple]) -> dict[Phase, ForecastRule]:
    """Select the rule with the lowest smoothed mean absolute error for each phase.

    Each histogram row holds a phase, base and step, with their example count, total cost and total absolute residual.
    """
    steps = np.arange(MAX_MULTIPLIER * STEPS_PER_UNIT + 1)
    errors = defaultdict(lambda: np.zeros((len(BASE_COST_COLUMNS), len(steps))))
    example_counts = Counter()
    for phase, base, step, count, cost, residual in histogram:
        for prefix in (
            tuple(phase[:prefix_len]) for prefix_len in range(len(phase) + 1)
        ):
            errors[prefix][BASE_COST_COLUMNS.index(base)] += (
                float(residual) + float(cost) * abs(steps - step) / STEPS_PER_UNIT
            )
            example_counts[prefix] += count / len(BASE_COST_COLUMNS)
    mean_errors, rules = {}, {}
    for phase in sorted(errors, key=len):
        prior_weight = PRIOR_SAMPLE_SIZE if phase else 0
        mean_errors[phase] = (
            errors[phase] + prior_weight * mean_errors.get(phase[:-1], 0)
        ) / (example_counts[phase] + prior_weight)
        base, step = divmod(int(mean_errors[phase].argmin()), len(steps))
        rules[phase] = ForecastRule(BASE_COST_COLUMNS[base], step / STEPS_PER_UNIT)
    return rules


def _phase_bins() -> list[Column]:
    return [
        sum((col(feature) >= edge).cast("int") for edge in edges)
        for feature, edges in PHASE_BIN_EDGES.items()
    ]


def _valid_cost_or_zero(cost: str) -> Column:
    return when(col(cost).between(0, MAX_COST), round_for_comparison(cost)).otherwise(
        0.0
    )
