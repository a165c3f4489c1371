"""Linear support vector machines of a cross-validation, all fitted together.

The models differ in the weight of their loss, their class and the fold that
they leave out, not in their rows. So every pass over the rows takes all of them
one step further, and a search needs as many passes as its slowest model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortkit.operators.task_models import Linear

STEPS = 50
TOLERANCE = 1e-4
SIZES = np.array([2.0, 1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001])  # step sizes tried in one pass
MEMORY = 10  # earlier steps that shape the next one
BLOCK = 2000  # rows whose margins are held at a time


def fold_svms(rows: DataFrame, features: Sequence[str], place: str, classes: int, fold_rows: dict[int, int],
              weights: Sequence[float], fold: str = "fold") -> dict[tuple[float, int], Linear]:
    """{(c, fold): model} of one machine per class against the rest, fitted on all rows outside the fold.

    `place` holds a row's class as 0 to classes - 1. Each machine minimises
    |w|^2 / 2 + c * (sum of hinge losses), with a free intercept.
    """
    features = list(features)
    work = [(c, held, k) for c in weights for held in fold_rows for k in range(classes)]
    if not work:
        return {}
    c, held, of_class = (np.array(column) for column in zip(*work))
    n = np.array([max(sum(fold_rows.values()) - fold_rows[h], 1) for h in held])
    penalty = np.outer(1 / (c * n), np.r_[np.ones(len(features)), 0])

    def look(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean loss with penalty, and its slope, at some points per machine."""
        tries = points.shape[1]
        shared = rows.sparkSession.sparkContext.broadcast(points.reshape(-1, points.shape[2]).T)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(features) + 2, len(held) * tries))
            for pdf in batches:
                for start in range(0, len(pdf), BLOCK):
                    part = pdf.iloc[start:start + BLOCK]
                    x = np.column_stack([part[features].to_numpy(float), np.ones(len(part))])
                    side = np.where(part[place].to_numpy()[:, None] == of_class, 1.0, -1.0)
                    side *= part[fold].to_numpy()[:, None] != held  # rows of the fold left out count nothing
                    side = np.repeat(side, tries, axis=1)
                    gap = np.where(side == 0, 0, 1 - side * (x @ shared.value))
                    total[0] += np.maximum(gap, 0).sum(axis=0)
                    total[1:] -= x.T @ (side * (gap > 0))
            yield pd.DataFrame({"total": [total.tobytes()]})

        found = rows.select(place, fold, *features).mapInPandas(sums, "total binary").collect()  # one matrix per task
        total = sum(np.frombuffer(r.total).reshape(-1, len(held), tries) for r in found) / n[:, None]
        shared.unpersist()
        return (total[0] + (penalty[:, None] * points ** 2).sum(axis=2) / 2,
                total[1:].transpose(1, 2, 0) + penalty[:, None] * points)

    at = np.zeros((len(work), len(features) + 1))
    value, slope = (found[:, 0] for found in look(at[:, None]))
    past: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in work]
    going = np.ones(len(work), bool)
    for _ in range(STEPS):
        way = np.array([_direction(*machine) for machine in zip(slope, past)])
        points = at[:, None] + SIZES[:, None] * way[:, None]
        values, slopes = look(points)
        best = values.argmin(axis=1)
        for i in np.flatnonzero(going):
            gain = value[i] - values[i, best[i]]
            if gain > 0:
                step, bend = points[i, best[i]] - at[i], slopes[i, best[i]] - slope[i]
                at[i], value[i], slope[i] = points[i, best[i]], values[i, best[i]], slopes[i, best[i]]
            if gain <= TOLERANCE * value[i]:
                going[i] = bool(past[i])  # once more straight downhill, then it ends
                past[i] = []
            elif step @ bend > 1e-12:
                past[i] = [*past[i][1 - MEMORY:], (step, bend)]
        if not going.any():
            break
    return {(c, h): Linear(at[i:i + classes, :-1].T, at[i:i + classes, -1])
            for i, (c, h, k) in enumerate(work) if k == 0}


def _direction(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Limited-memory quasi-Newton direction; without earlier steps straight downhill, of length 1."""
    if not past:
        return -slope / max(np.linalg.norm(slope), 1e-12)
    way, shares = -slope, []
    for step, bend in reversed(past):
        shares.append(step @ way / (step @ bend))
        way = way - shares[-1] * bend
    step, bend = past[-1]
    way = way * (step @ bend) / (bend @ bend)
    for (step, bend), share in zip(past, reversed(shares)):
        way = way + step * (share - bend @ way / (step @ bend))
    return way
