"""Slow, row-by-row reference implementations for validating Spark logic that cannot be expressed in SQL."""

import re
from statistics import mean, median

from marginbook.settings import REGISTER_ORDER


def position(row: dict) -> tuple:
    return tuple(row[column] for column in REGISTER_ORDER)


def number(value: str | None) -> float:
    match = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value or "", re.ASCII
    )
    return float(value) if match and abs(float(value)) < float("inf") else 0.0


def find_project_code(text: str | None) -> str | None:
    match = re.search(r"(?:GS|ISS)\d[\w-]*", text or "")
    return match and match[0]


def impute(features: list[dict], predicted_prices: dict[tuple, float]) -> list[tuple]:
    """Return each project's position, price, cost, two imputation flags and method, given the predicted prices."""
    complete = [
        row
        for row in features
        if row["contract_price"] > 0 and row["purchase_cost"] > 0
    ]
    incomplete = sorted(
        (
            row
            for row in features
            if min(row["contract_price"], row["purchase_cost"]) <= 0
        ),
        key=position,
    )
    method = "none" if not incomplete else "forest" if len(complete) > 10 else "median"
    last_incomplete_by_code = (
        {row["project_code"]: row for row in incomplete} if method == "forest" else {}
    )

    def impute_row(row: dict) -> tuple:
        price = row["contract_price"]
        cost = row["purchase_cost"]
        imputed_flags = (price <= 0, cost <= 0)
        if method == "median":
            price = (
                price
                if price > 0
                else median([other["contract_price"] for other in complete] or [1e6])
            )
            cost = (
                cost
                if cost > 0
                else median([other["purchase_cost"] for other in complete] or [8e5])
            )
        if price <= 0:
            price = predicted_prices[position(row)]
        if cost <= 0:
            peers = [
                other
                for other in complete
                if other["project_type"] == row["project_type"]
            ]
            cost_ratio = mean(
                [peer["purchase_cost"] / peer["contract_price"] for peer in peers]
                or [0.8]
            )
            department_delta = row["num_departments"] - mean(
                other["num_departments"] for other in complete
            )
            cost = (
                price
                * sorted([0.6, cost_ratio + cost_ratio * department_delta / 50, 0.95])[
                    1
                ]
            )
        return price, cost, *imputed_flags

    return [
        (
            *position(row),
            *impute_row(last_incomplete_by_code.get(row["project_code"], row)),
            method,
        )
        for row in features
    ]
