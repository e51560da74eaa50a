"""NumPy reference implementations of the models, computed row by row from their definitions."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np

SNAPSHOT = date(2026, 4, 11)
ID, SIGNUP, CHANNEL, SUBSCRIBED, CANCELLED = range(5)


def net_usage(usage: Sequence[tuple]) -> dict[int, dict[int, int]]:
    """Sum usage by customer ID and action."""
    totals = defaultdict(lambda: defaultdict(int))
    for customer_id, action, usage_count in usage:
        if customer_id is not None and action is not None:
            totals[customer_id][action] += usage_count or 0
    return totals


def get_channel(row: tuple) -> str:
    return "Unknown" if row[CHANNEL] is None else row[CHANNEL]


@dataclass
class NewtonModel:
    """L2-regularised, class-balanced logistic regression, fit by Newton's method on a dense matrix."""

    training: list[tuple]
    usage: dict[int, dict[int, int]]
    actions: list[int]
    outcome: int = CANCELLED
    inverse_penalty: float = 1.0
    scaled_like: list[tuple] | None = None

    def __post_init__(self) -> None:
        self.channels = sorted({get_channel(row) for row in self.training})
        numeric_features = self._numeric(self.scaled_like or self.training)
        self.mean, std = numeric_features.mean(axis=0), numeric_features.std(axis=0)
        self.deviation = np.where(std > 0, std, np.inf)

        x = self._design(self.training)
        y = self.labels(self.training)
        weights = (
            self.inverse_penalty
            * len(y)
            / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
        )
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        self.beta = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ self.beta))
            gradient = x.T @ (weights * (p - y)) + penalty @ self.beta
            self.beta -= np.linalg.solve(
                (x.T * weights * p * (1 - p)) @ x + penalty, gradient
            )

    @property
    def coefficients(self) -> dict[str, float]:
        names = [f"action_adopt_{action}" for action in self.actions]
        names += [
            "tenure_days_since_signup",
            *(f"channel_{c}" for c in self.channels),
            "intercept",
        ]
        return dict(zip(names, self.beta.tolist(), strict=True))

    @property
    def odds_ratios(self) -> dict[int, float]:
        return dict(zip(self.actions, np.exp(self.beta).tolist(), strict=False))

    def labels(self, rows: Sequence[tuple]) -> np.ndarray:
        return np.array([row[self.outcome] is not None for row in rows], dtype=float)

    def predict(self, rows: Sequence[tuple]) -> list[float]:
        return (
            1 / (1 + np.exp(-(self._design(rows) * self.beta).sum(axis=1)))
        ).tolist()

    def auc(self, rows: Sequence[tuple]) -> float:
        scores = np.array(self.predict(rows))
        labels = self.labels(rows)
        margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
        return float((np.sign(margins).mean() + 1) / 2)

    def _numeric(self, rows: Sequence[tuple]) -> np.ndarray:
        return np.array(
            [
                [
                    self.usage.get(row[ID], {}).get(action, 0) > 0
                    for action in self.actions
                ]
                + [(SNAPSHOT - row[SIGNUP]).days]
                for row in rows
            ],
            dtype=float,
        )

    def _design(self, rows: Sequence[tuple]) -> np.ndarray:
        indicators = [
            [get_channel(row) == c for c in self.channels] + [True] for row in rows
        ]
        return np.hstack(
            [(self._numeric(rows) - self.mean) / self.deviation, indicators]
        )


def fit(population: Sequence[tuple], usage: Sequence[tuple], **options) -> NewtonModel:
    """Fit on rows that have a signup date, using the action set of the entire ``population``."""
    totals = net_usage(usage)
    actions = sorted(
        {action for row in population for action in totals.get(row[ID], {})}
    )
    return NewtonModel(
        [row for row in population if row[SIGNUP]], totals, actions, **options
    )


def subscribers(customers: Sequence[tuple]) -> list[tuple]:
    return [row for row in customers if row[SUBSCRIBED]]


def is_valid(row: tuple) -> bool:
    date_pairs = ((row[SIGNUP], row[SUBSCRIBED]), (row[SUBSCRIBED], row[CANCELLED]))
    return not any(start and end and end < start for start, end in date_pairs)
