"""Reference ridge regression that solves the normal equations with exact rational arithmetic."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tests.comparing import sql_rows


class Purchase(NamedTuple):
    event_id: str
    product_id: int
    category: str | None
    revenue: Decimal
    event_timestamp: datetime | None
    traffic_source: str | None
    device: str | None


def purchases(data_dir: str, dated: bool = False) -> list[Purchase]:
    predicate = (
        "event_type = 'purchase' AND product_id IS NOT NULL AND revenue IS NOT NULL"
    )
    rows = map(
        Purchase._make,
        sql_rows(
            data_dir,
            f"SELECT {', '.join(Purchase._fields)} FROM raw_events WHERE {predicate}",
        ),
    )
    return [row for row in rows if row.event_timestamp or not dated]


class ExactRidge:
    def __init__(self, rows: list[Purchase], alpha=1):
        categories = list({row.category for row in rows})
        features = np.array(
            [
                [1, row.product_id, *(int(row.category == c) for c in categories)]
                for row in rows
            ],
            dtype=object,
        )
        penalty = np.diag([Fraction(0)] + [Fraction(alpha)] * (len(categories) + 1))
        rhs = features.T @ np.array([Fraction(row.revenue) for row in rows])
        augmented = np.column_stack([features.T @ features + penalty, rhs]) * Fraction(
            1
        )
        for pivot in range(len(augmented)):
            pivot_row = augmented[pivot] / augmented[pivot, pivot]
            augmented -= np.outer(augmented[:, pivot], pivot_row)
            augmented[pivot] = pivot_row
        self.intercept, self.slope, *weights = augmented[:, -1]
        self.weights = dict(zip(categories, weights))

    def predict(self, product_id, category) -> float:
        return float(
            self.intercept + self.slope * product_id + self.weights.get(category, 0)
        )

    def errors(self, rows) -> np.ndarray:
        return np.array(
            [
                float(row.revenue) - self.predict(row.product_id, row.category)
                for row in rows
            ]
        )

    def rmse(self, rows) -> float:
        return math.sqrt(np.mean(self.errors(rows) ** 2))

    def r2(self, rows) -> float:
        return float(
            1 - self.rmse(rows) ** 2 / np.var([float(row.revenue) for row in rows])
        )
