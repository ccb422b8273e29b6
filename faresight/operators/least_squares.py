"""Elastic-net least squares over numbers and categories with many values.

Everything that the fit needs to know of the rows is how features occur together:
the sum of the products of each pair of features, and of each with the label.  One
group-by adds these up; rows have few features that are not zero, so there are about
as many sums as category values times the values of the small columns.  Any number
of settings is then solved from the same sums without reading the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.columns import ColumnModel, Layout, matrix

SWEEPS = 5000  # at most; a fit usually settles within some dozens
LARGEST = 50_000_000  # sums between the widest column and the rest that may be held as a full table
STEPS = 100  # at most, towards the optimum of a fit whose sums are held as a full table
GAP = 1e-10  # of the label's variance: how far from the optimum such a fit may end
NOTHING = 1e-8  # of the label's deviation: an effect that counts as zero
LEVEL = 1e-7  # slope, in the same measure, that counts as none
SETTLED = 1e-7  # of the label's deviation: how little the predictions may still move in one sweep


class LinearModel(ColumnModel):
    """Intercept in cell 0, then one coefficient per number and per category value."""

    def predictor(self):
        layout, weight = self.layout, self.table["coefficient"].to_numpy()
        numbers = len(layout.cuts)

        def predict(x: np.ndarray) -> np.ndarray:
            # Column by column: a matrix product may round a row otherwise in another batch.
            out = np.full(len(x), weight[0])
            for i in range(numbers):
                out = out + x[:, i] * weight[i + 1]
            for column in layout.cells(x)[:, numbers:].T:
                out = out + weight[column]
            return out

        return predict


def products(rows: DataFrame, layout: Layout) -> DataFrame:
    """(a, b, total) over rows (x, label): summed products of each two features; the label's cell is the width."""
    numbers = len(layout.cuts)

    def add_up(batches):
        for b in batches:
            if not b.num_rows:
                continue
            x, ones = matrix(b["x"]), np.ones((b.num_rows, 1))
            value = np.hstack([ones, x[:, :numbers], np.ones((len(x), len(layout.sizes))), b["label"].to_numpy()[:, None]])
            cell = np.hstack([np.zeros_like(ones, np.int64), layout.cells(x), np.full_like(ones, layout.width, np.int64)])
            for i in range(cell.shape[1]):
                for j in range(i, cell.shape[1]):
                    keys, at = np.unique(cell[:, i] * (layout.width + 1) + cell[:, j], return_inverse=True)
                    total = np.bincount(at, value[:, i] * value[:, j])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys // (layout.width + 1)), pa.array(keys % (layout.width + 1)), pa.array(total)], names=["a", "b", "total"])

    return rows.mapInArrow(add_up, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))


def closest(table: np.ndarray, alone: np.ndarray, target: np.ndarray, flat: np.ndarray, rest: np.ndarray, wide: np.ndarray,
            scale: float) -> np.ndarray:
    """The w that minimises w'Qw / 2 - target'w + flat'|w|, by an interior-point method.

    ``table`` has the columns ``rest`` of Q.  Between the entries ``wide`` Q has the
    diagonal ``alone`` only.  ``scale`` is the size of the sums; entries of w that are
    free to move should be of the order of 1.
    """
    table, alone, target, flat = table / scale, alone / scale, target / scale, flat / scale
    own, cross = table[rest], table[wide]
    used = np.r_[alone > 0, np.diag(own) > 0]
    order = np.r_[wide, rest]
    k, t, f = len(wide), np.where(used, target[order], 0.0), flat[order]
    held = used & (f > 0)

    def times(w: np.ndarray) -> np.ndarray:
        return np.r_[alone * w[:k] + cross @ w[k:], cross.T @ w[:k] + own @ w[k:]]

    def solve(added: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The solution of (Q + diag(added)) w = right."""
        first = np.where(used[:k], alone + added[:k], 1.0)
        scaled = cross / first[:, None]
        small = own + np.diag(added[k:] + np.where(used[k:], 1e-13 * np.diag(own), 1.0)) - cross.T @ scaled
        found = np.zeros(len(right))
        for _ in range(3):  # columns say the same things in part, so the first answer is a rough one
            left = np.where(used, right - times(found) - added * found, 0.0)
            last = np.linalg.solve(small, left[k:] - scaled.T @ left[:k])
            found = found + np.r_[left[:k] / first - scaled @ last, last]
        return found

    # w is up - down, both positive; each has a slope that is zero where it is not.  The optimum
    # of a light ridge penalty has slopes within their bounds, so the steps start there.
    w = solve(0.1 * f, t)
    up, down = np.maximum(w[held], 0) + 1, np.maximum(-w[held], 0) + 1
    slope = (times(w) - t)[held]
    rise, fall = np.maximum(f[held] + slope, 0.1 * f[held]), np.maximum(f[held] - slope, 0.1 * f[held])
    settled = None
    for _ in range(STEPS):
        slope = times(w) - t
        off_rise, off_fall = slope[held] + f[held] - rise, f[held] - slope[held] - fall
        gap = up @ rise + down @ fall
        level = max(np.abs(v).max(initial=0) for v in (slope[~held], off_rise, off_fall)) <= LEVEL
        if settled is not None and not level:
            break  # rounding has taken over
        if level:
            settled = w, up, down, rise, fall
            if gap <= GAP:
                break
        aim = 0.1 * gap / max(2 * len(up), 1)
        added, right = np.zeros(len(t)), -slope
        added[held] = 1 / (up / rise + down / fall)
        right[held] = added[held] * ((aim - up * off_rise) / rise - up - (aim - down * off_fall) / fall + down)
        step = solve(added, right)
        turn = times(step)[held]
        d_rise, d_fall = turn + off_rise, off_fall - turn
        d_up, d_down = (aim - up * d_rise) / rise - up, (aim - down * d_fall) / fall - down
        now, change = np.r_[up, down, rise, fall], np.r_[d_up, d_down, d_rise, d_fall]
        part = min(1.0, 0.99 / max((-change / now).max(initial=0), 1e-9))
        up, down, rise, fall = np.split(now + part * change, 4)
        w = w + part * step
    w, up, down, rise, fall = settled or (w, up, down, rise, fall)
    w[held] = np.where(np.abs(up - down) < NOTHING, 0.0, up - down)
    out = np.zeros(len(t))
    out[order] = np.where(used, w, 0.0)
    return out


@dataclass
class Moments:
    """The sums of products of all features, in both orders and sorted by the first."""

    layout: Layout
    a: np.ndarray
    b: np.ndarray
    total: np.ndarray
    label: np.ndarray  # products with the label; the last is its square

    @classmethod
    def of(cls, rows: DataFrame, sizes: list[int]) -> Moments:
        """The moments of rows (features, label)."""
        rows = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"))
        size = rows.agg(F.count(F.lit(1)).alias("n"), F.count("label").alias("known"), F.max(F.size("x")).alias("width")).first()
        if not size["n"] or size["known"] < size["n"]:
            raise ValueError("training rows without a label" if size["n"] else "no training rows")
        layout = Layout([[] for _ in range(size["width"] - len(sizes))], list(sizes))
        found = products(rows, layout).toArrow()
        a, b, total = (found[c].to_numpy() for c in ("a", "b", "total"))
        label = np.zeros(layout.width + 1)
        with_label = b == layout.width
        label[a[with_label]] = total[with_label]
        a, b, total = a[~with_label], b[~with_label], total[~with_label]
        mirrored = a != b
        a, b, total = np.r_[a, b[mirrored]], np.r_[b, a[mirrored]], np.r_[total, total[mirrored]]
        order = np.lexsort((b, a))
        return cls(layout, a[order], b[order], total[order], label)

    def solve(self, reg_param: float, elastic_net_param: float, fit_intercept: bool) -> LinearModel:
        """Minimise mean squared error / 2 plus the penalty of the standardised coefficients.

        A column's values exclude each other, so the widest column drops out of every
        system of equations, and some dozens of small ones lead to the optimum.  Where
        even the sums between that column and the rest are too many for a full table,
        sweeps set the coefficients of one column after the other to their best values
        given the rest, until the predictions stand still.
        """
        width, (a, b, total) = self.layout.width, (self.a, self.b, self.total)
        square, mean = np.zeros(width), np.zeros(width)
        square[a[a == b]], mean[b[a == 0]] = total[a == b], total[a == 0]
        n = square[0]
        mean, target = mean / n, self.label[:-1].copy()
        bessel = n / max(n - 1, 1)
        spread = np.sqrt(np.maximum(square / n - mean * mean, 0) * bessel)
        spread[spread <= 1e-9 * np.sqrt(square / n)] = 0
        label_spread = np.sqrt(max(self.label[-1] / n - (target[0] / n) ** 2, 0) * bessel)
        # With an intercept, numbers are taken as differences from their mean.
        shift = np.where((np.arange(width) > 0) & (np.arange(width) <= len(self.layout.cuts)) & fit_intercept, mean, 0)
        total = total - n * (shift[a] * mean[b] + mean[a] * shift[b] - shift[a] * shift[b])
        target, square = target - shift * target[0], square - n * (2 * shift * mean - shift * shift)
        flat = reg_param * elastic_net_param * spread * n
        round_ = reg_param * (1 - elastic_net_param) * spread ** 2 * n / (label_spread or 1.0)
        free = spread > 0
        free[0] = fit_intercept
        edges = np.r_[0, self.layout.starts]
        blocks = [(lo, hi, slice(*np.searchsorted(a, [lo, hi]))) for lo, hi in zip(edges[:-1], edges[1:]) if hi > lo]
        weight = np.zeros(width)
        # The widest column against the rest: given the rest, its values do not depend on each other.
        lo, hi = max(((lo, hi) for lo, hi, _ in blocks), key=lambda e: e[1] - e[0])
        wide, rest = np.arange(lo, hi), np.r_[0:lo, hi:width]
        place = np.full(width, -1)
        place[rest] = np.arange(len(rest))
        table = np.zeros((width, len(rest))) if width * len(rest) <= LARGEST else None
        if table is not None:
            table[a[place[b] >= 0], place[b[place[b] >= 0]]] = total[place[b] >= 0]

        if table is not None:
            table[rest, place[rest]] += round_[rest]
            unit = np.where(free, (label_spread or 1.0) / np.where(spread > 0, spread, 1.0), 0.0)
            weight = unit * closest(table[:, place[rest]] * unit[:, None] * unit[rest], (square + round_)[wide] * unit[wide] ** 2,
                                    target * unit, flat * unit, rest, wide, n * (label_spread ** 2 or 1.0))
            weight[0] -= shift @ weight
            return LinearModel(self.layout, pd.DataFrame({"coefficient": weight}))

        for _ in range(SWEEPS):
            before = weight.copy()
            for lo, hi, part in blocks:
                old = weight[lo:hi]
                pull = target[lo:hi] - np.bincount(a[part] - lo, total[part] * weight[b[part]], hi - lo) + square[lo:hi] * old
                new = np.sign(pull) * np.maximum(np.abs(pull) - flat[lo:hi], 0)
                weight[lo:hi] = np.where(free[lo:hi], new / np.where(free[lo:hi], square[lo:hi] + round_[lo:hi], 1), 0)
            moved = weight - before
            if moved @ np.bincount(a, total * moved[b], width) <= n * (SETTLED * label_spread) ** 2:
                break
        weight[0] -= shift @ weight
        return LinearModel(self.layout, pd.DataFrame({"coefficient": weight}))


@dataclass
class LinearRegressor:
    """One setting of the elastic net; ``sizes`` are the values of the categories, which stand behind the numbers."""

    sizes: list[int]
    reg_param: float = 0.1
    elastic_net_param: float = 0.0
    fit_intercept: bool = True

    def fit(self, rows: DataFrame) -> LinearModel:
        return self.solve(Moments.of(rows, self.sizes))

    def solve(self, moments: Moments) -> LinearModel:
        return moments.solve(self.reg_param, self.elastic_net_param, self.fit_intercept)
