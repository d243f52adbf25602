"""Column statistics that Spark has no aggregate for, as small NumPy results per task that add up.

Each function reads only the columns it needs, in Arrow batches, and what a task
hands on has a size that doesn't grow with its rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions run in Python workers on executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits of a number that one counting pass settles.
DIGIT = 16
# Once so few values are left, they are all looked at.
FEW = 1 << DIGIT

SIGN = np.uint64(1 << 63)


def sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers of the same order; both zeros are equal and NaN comes last."""
    values = np.where(np.isnan(values), np.nan, values + 0.0)
    bits = values.view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def unsortable(keys: np.ndarray) -> np.ndarray:
    """The doubles of ``sortable`` integers."""
    return np.where(keys & SIGN, keys ^ SIGN, ~keys).view(np.float64)


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).drop_null().to_numpy(zero_copy_only=False)


def _counted(values: DataFrame, shift: int, settled: int, prefixes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How many values have each beginning (all bits above ``shift``), among those that begin like a prefix of ``settled`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in _numbers(batches):
            keys = sortable(numbers)
            if prefixes is not None:
                keys = keys[np.isin(keys >> np.uint64(64 - settled), prefixes)]
            found, n = np.unique(keys >> np.uint64(shift), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    rows = values.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    keys, n = (np.array([row[i] for row in rows], dtype=np.int64) for i in (0, 1))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], n[order]


def order_statistics(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Exact values at 0-based ranks of the sorted non-null values of ``col``; ranks outside are left out.

    Selection by digits: a pass counts the values by their first bits, which
    tells with which bits the wanted ones begin; the next pass counts only values
    that begin so, by further bits. No pass holds more than 2^16 counts per rank,
    however many rows there are, and at most four are needed.
    """
    values = df.select(F.col(col).cast("double"))
    wanted = {rank: (np.uint64(0), rank) for rank in ranks if rank >= 0}
    settled, prefixes, left = 0, None, math.inf
    while wanted and settled < 64:
        step = 64 - settled if left <= FEW else DIGIT
        keys, n = _counted(values, 64 - settled - step, settled, prefixes)
        before = np.concatenate([[0], np.cumsum(n)])
        found = {}
        for rank, (prefix, place) in wanted.items():
            place += before[np.searchsorted(keys, prefix << np.uint64(step))]
            at = np.searchsorted(before, place, side="right") - 1
            if at < len(keys):
                found[rank] = keys[at], place - before[at]
        wanted, settled = found, settled + step
        prefixes = np.unique(np.array([prefix for prefix, _ in wanted.values()], dtype=np.uint64))
        left = int(n[np.isin(keys, prefixes)].sum())
    return {rank: float(unsortable(np.array([key]))[0]) for rank, (key, _) in wanted.items()}


# Terms of the series, and the distance (in kernel widths) beyond which a kernel is below 1e-21 of its height.
TERMS, REACH = 24, 7.0


def kernel_sums(df: DataFrame, col: str, grid: list[float], h: float) -> DataFrame:
    """Sums of exp(-((x - v) / h)^2 / 2) over the values v of ``col`` at each x of ``grid``: columns ``i``, ``s``.

    A fast Gauss transform. The values are sorted into cells as wide as the
    kernel. Around a cell's centre the kernel is a Hermite series in which the
    values occur only as sums of powers, so a task hands on ``TERMS`` sums per
    cell, and a value costs the same however fine the grid. With 24 terms the
    error is below 1e-14 of the kernel's height for each value.
    """
    width, origin = math.sqrt(2) * h, grid[0]
    powers = [f"m{k}" for k in range(TERMS)]

    def cell_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for numbers in _numbers(batches):
            held.append(numbers)
            if sum(map(len, held)) >= 1 << 20:
                yield sums_of(np.concatenate(held))
                held = []
        if held:
            yield sums_of(np.concatenate(held))

    def sums_of(numbers: np.ndarray) -> pa.RecordBatch:
        place = (numbers[~np.isnan(numbers)] - origin) / width
        cells, of = np.unique(np.rint(place).astype(np.int64), return_inverse=True)
        offset, power, sums = place - cells[of], np.ones(len(place)), []
        for _ in powers:
            sums.append(np.bincount(of, weights=power, minlength=len(cells)))
            power = power * offset
        return pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, sums)], names=["cell", *powers])

    def at_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, total = (np.array(grid) - origin) / width, np.zeros(len(grid))
        for batch in batches:
            cells, *sums = (column.to_numpy() for column in batch.columns)
            for start in range(0, len(cells), 1024):
                t = points[None, :] - cells[start : start + 1024, None]
                cell, point = np.nonzero(np.abs(t) < REACH)
                t = t[cell, point]
                # Hermite functions by their recurrence, each with its cell's sum of powers over k!.
                before, now, found = np.zeros(len(t)), np.exp(-t * t), np.zeros(len(t))
                for k in range(TERMS):
                    found += sums[k][start + cell] / math.factorial(k) * now
                    before, now = now, 2 * t * now - 2 * k * before
                total += np.bincount(point, weights=found, minlength=len(grid))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(grid), dtype=np.int32)), pa.array(total)], names=["i", "s"])

    cells = df.select(F.col(col).cast("double")).mapInArrow(cell_sums, "cell long, " + ", ".join(f"{name} double" for name in powers))
    added = cells.groupBy("cell").agg(*(F.sum(name).alias(name) for name in powers))
    return added.mapInArrow(at_grid, "i int, s double").groupBy("i").agg(F.sum("s").alias("s"))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together: count, both means, both square sums and the product sum around them, per pair."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dx, dy = (np.where(a[0] * b[0] > 0, b[i] - a[i], 0) for i in (1, 2))
    weight = a[0] * share
    means = [np.where(a[0] > 0, a[i] + d * share, b[i]) for i, d in ((1, dx), (2, dy))]
    return np.stack([n, *means, a[3] + b[3] + dx * dx * weight, a[4] + b[4] + dy * dy * weight, a[5] + b[5] + dx * dy * weight])


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation ``r`` of every ordered pair of columns (``col_a``, ``col_b``), each on its complete rows.

    A task merges the moments of its batches into one row, and these rows are
    merged in turn. ``r`` is null with fewer than two complete rows or a constant
    column, and exactly 1 for a column with itself otherwise.
    """
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    empty = np.zeros((6, len(pairs)))

    def moments(x: np.ndarray, y: np.ndarray) -> tuple:
        both = ~(np.isnan(x) | np.isnan(y))
        x, y = x[both], y[both]
        if not len(x):
            return (0,) * 6
        # Taken from the first value on, a constant column has no deviation at all.
        dx, dy = x - x[0], y - y[0]
        mx, my = dx.mean(), dy.mean()
        dx, dy = dx - mx, dy - my
        return len(x), x[0] + mx, y[0] + my, dx @ dx, dy @ dy, dx @ dy

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = empty
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns]
            total = merged(total, np.array([moments(columns[i], columns[j]) for i, j in pairs], dtype=float).T)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["moments"])

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = empty
        for batch in batches:
            for row in batch.column(0):
                total = merged(total, np.array(row.as_py()).reshape(6, -1))
        found = []
        for (i, j), (n, _, _, xx, yy, xy) in zip(pairs, total.T.tolist(), strict=True):
            r = None if n < 2 or not (xx > 0 and yy > 0) else 1.0 if i == j else max(-1.0, min(1.0, xy / math.sqrt(xx) / math.sqrt(yy)))
            found += [(cols[a], cols[b], r) for a, b in {(i, j), (j, i)}]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.float64()))], names=["col_a", "col_b", "r"])

    per_task = df.select(*(F.col(name).cast("double").alias(name) for name in cols)).mapInArrow(of_task, "moments array<double>")
    return per_task.repartition(1).mapInArrow(of_all, "col_a string, col_b string, r double")
