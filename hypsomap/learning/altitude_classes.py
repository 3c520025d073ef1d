"""Jenks natural breaks: contiguous altitude classes that minimise the within-class squared error."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import MAX_ALTITUDE
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import to_numpy_columns


def fit_altitude_classes(histogram_df: DataFrame, n_classes: int = 8) -> DataFrame:
    """Fit classes to a histogram of ``altitude`` and ``n_land``, returning one row per class.

    The breaks are globally optimal. They are fitted to per-metre counts, so at most 8000 rows reach the driver.
    """
    counts_df = checkpoint(
        histogram_df.filter(f"altitude BETWEEN 1 AND {MAX_ALTITUDE}")
        .groupBy("altitude")
        .agg(F.expr("sum(n_land) AS n"))
    )
    bins = to_numpy_columns(counts_df.toArrow().sort_by("altitude"))
    lower_bounds = bins["altitude"][
        find_optimal_breaks(bins["altitude"], bins["n"], n_classes)
    ]
    class_no_sql = " + ".join(
        ["0", *(f"int(altitude >= {altitude})" for altitude in lower_bounds)]
    )
    return counts_df.groupBy(F.expr(f"{class_no_sql} AS class_no")).agg(
        F.expr("min(altitude) AS min_altitude"),
        F.expr("max(altitude) AS max_altitude"),
        F.expr("sum(n) AS n_land"),
        F.expr("sum(altitude * n) / sum(n) AS mean_altitude"),
    )


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, n_classes: int
) -> list[int]:
    """Return the start index of each class in the sorted distinct ``values``, using dynamic programming."""
    if len(values) <= n_classes:
        return list(range(len(values)))
    centred = values - np.average(values, weights=weights)
    cum_weight, cum_sum = (
        np.append(0, terms.cumsum()) for terms in (weights, weights * centred)
    )
    explained_variance = cum_sum**2 / np.maximum(cum_weight, 1)
    backpointers = []
    for n_previous_classes in range(1, n_classes):
        explained_variance, best_starts = _add_class(
            explained_variance, cum_weight, cum_sum, n_previous_classes
        )
        backpointers.append(best_starts)
    starts = [len(values)]
    for best_starts in reversed(backpointers):
        starts.insert(0, int(best_starts[starts[0]]))
    return [0, *starts[:-1]]


def _add_class(
    explained_variance: np.ndarray,
    cum_weight: np.ndarray,
    cum_sum: np.ndarray,
    first_start: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each prefix, the maximum explained variance with one more class and that class's start index.

    The optimal start is non-decreasing in the prefix length, so each batch of prefixes is only searched between
    the optimal starts at its two boundaries.
    """
    best_variance = np.zeros_like(explained_variance)
    best_starts = np.full(len(explained_variance), first_start)

    def update_best_starts(ends: np.ndarray, min_start: int, max_start: int) -> None:
        starts = np.arange(min_start, max_start + 1)[:, None]
        gain = explained_variance[starts] + (
            cum_sum[ends] - cum_sum[starts]
        ) ** 2 / np.maximum(cum_weight[ends] - cum_weight[starts], 1)
        gain[starts >= ends] = -np.inf
        best_variance[ends], best_starts[ends] = gain.max(
            axis=0
        ), min_start + gain.argmax(axis=0)

    for previous_end in range(first_start, len(explained_variance) - 1, 64):
        ends = np.arange(
            previous_end + 1, min(previous_end + 65, len(explained_variance))
        )
        update_best_starts(ends[-1:], best_starts[previous_end], ends[-1] - 1)
        update_best_starts(ends, best_starts[previous_end], best_starts[ends[-1]])
    return best_variance, best_starts
