"""Regression forests and boosted trees over numbers and categories with many values.

A split asks whether a number is at most some bound, or whether a category has one
certain value.  The best split of a node follows from the number of rows and the sum
of labels in each of its cells (see ``columns``).  Tasks add these up over their rows,
a group-by adds up the tasks, and one best split per node goes to the driver.  Nodes
of few rows are handed out whole and grown to the end in one task each.

The rows travel as a few long byte strings, so that reading them costs next to nothing.

Labels are summed as whole multiples of a tiny unit, so sums and trees do not depend
on the order in which rows arrive.  What a node draws follows from its tree and its
place in it: a forest of fewer or shallower trees is a part of a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.columns import ColumnModel, Layout, matrix
from faresight.session import materialize

ROOM = 500_000  # rows of a node that one task grows on its own
TASK_ROWS = 1_000_000  # rows that a task reads at most, unless one partition has more
LEAST_GAIN = 1e-12  # of a node's squared sum; less is rounding
SPLITS = pa.schema([(name, pa.int64()) for name in ("node", "cell", "n", "s", "rows", "total")])
# Columns that are kept as bytes: of all rows of a partition, of a node's rows, and of a node's cells.
ROWS = {"cells": np.int32, "y": np.int64}
PARTS = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("total", pa.int64()), *[(c, pa.binary()) for c in ROWS]])
MEMBERS = {"cells": np.int32, "weight": np.int32, "y": np.int64}
SUMS = {"cell": np.int32, "n": np.int64, "s": np.int64}
NODES = {"cell": np.int64, "left": np.int64, "rows": np.int64, "total": np.int64, "level": np.int64, "draw": np.uint64,
         "tree": np.int64}


def mixed(x: np.ndarray) -> np.ndarray:
    """Well scattered 64-bit numbers, one for each input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Choice:
    """Which features a node may split on: ``share`` of them, rounded up, drawn anew for every node."""

    layout: Layout
    share: float

    def __post_init__(self):
        numbers, cells = len(self.layout.cuts), np.arange(self.layout.width)
        column = self.layout.column
        first = self.layout.starts[numbers]
        self.feature = np.where(column < numbers, np.maximum(column, 0), cells - first + numbers)
        self.features = n = numbers + sum(self.layout.sizes)
        self.orders = np.random.default_rng(0).permuted(np.tile(np.arange(n), (16, 1)), axis=1)
        self.steps = np.flatnonzero(np.gcd(np.arange(n + 1), n) == 1)

    def allows(self, draw: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return self.among(self.drawn(draw)[:, :, None], cells)

    def drawn(self, draw: np.ndarray) -> np.ndarray:
        """What ``among`` needs to know of nodes."""
        order = (draw & np.uint64(15)).astype(np.int64)
        step = self.steps[((draw >> np.uint64(4)) % np.uint64(len(self.steps))).astype(np.int64)]
        shift = ((draw >> np.uint64(34)) % np.uint64(self.features)).astype(np.int64)
        return np.stack([order, step, shift])

    def among(self, drawn: np.ndarray, cells: np.ndarray) -> np.ndarray:
        order, step, shift = drawn
        return (self.orders[order, self.feature[cells]] * step + shift) % self.features < math.ceil(self.features * self.share)


def cell_sums(node: np.ndarray, cells: np.ndarray, weight: np.ndarray, y: np.ndarray, draw: np.ndarray,
              choice: Choice) -> list[np.ndarray]:
    """(node, cell, n, s): rows and summed labels of each node in every cell it may split on, and in cell 0."""
    width, row = choice.layout.width, np.arange(len(node))
    if len(node) and (node.max() - node.min() + 1) * width <= cells.size:
        return counted_sums(node, cells, weight, y, draw, choice)
    keys = node[:, None] * width + cells
    if choice.share < 1:
        taken = choice.allows(draw, cells)
        keys, rows = keys[taken], np.nonzero(taken)[0]
    else:
        keys, rows = keys.ravel(), np.repeat(row, cells.shape[1])
    keys, rows = np.concatenate([node * width, keys]), np.concatenate([row, rows])
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sums = [np.add.reduceat(v[rows], starts) if len(rows) else v[:0] for v in (weight, weight * y)]
    return [keys[starts] // width, keys[starts] % width, *sums]


def counted_sums(node: np.ndarray, cells: np.ndarray, weight: np.ndarray, y: np.ndarray, draw: np.ndarray,
                 choice: Choice) -> list[np.ndarray]:
    """``cell_sums`` by a counter for every node and cell, which is faster where rows are many and nodes few."""
    starts, first = choice.layout.starts, node.min()
    at = node - first
    nodes = int(at.max()) + 1
    n, s = np.zeros((2, nodes, choice.layout.width))
    values = ((n, weight.astype(float)), (s, (weight * y).astype(float)))
    for lo, hi, column in zip([0, *starts[:-1]], starts, [0, *cells.T]):
        keys = at * (hi - lo) + (column - lo)
        for sums, value in values:
            sums[:, lo:hi] = np.bincount(keys, value, nodes * (hi - lo)).reshape(nodes, -1)
    found, cell = np.nonzero(n)
    if choice.share < 1:
        draws = np.zeros(nodes, np.uint64)
        draws[at] = draw
        taken = (cell == 0) | choice.allows(draws[found], cell[:, None])[:, 0]
        found, cell = found[taken], cell[taken]
    return [found + first, cell, n[found, cell].astype(np.int64), s[found, cell].astype(np.int64)]


def gains(n: np.ndarray, s: np.ndarray, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How much the squared error falls if n of a node's rows, with labels of sum s, are parted from the rest."""
    usable = n < rows
    rows, total, s = rows.astype(float), total.astype(float), s.astype(float)
    whole = total * total / rows
    gain = np.where(usable, s ** 2 / n + (total - s) ** 2 / np.where(usable, rows - n, 1.0) - whole, 0.0)
    gain[gain <= LEAST_GAIN * whole] = 0.0
    return gain


def best_splits(node: np.ndarray, cell: np.ndarray, n: np.ndarray, s: np.ndarray, layout: Layout) -> list[np.ndarray]:
    """One entry per node, as ``SPLITS``: the split that lowers the squared error most; cell 0 if none does.

    Expects all cells of a node, sorted by node and cell.  ``n`` and ``s`` become the
    sums of the rows that the split answers with yes.
    """
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(node)))
    rows, total = n[starts], s[starts]
    column = layout.column[cell]
    block = np.flatnonzero(np.diff(node * (len(layout.starts) + 1) + column + 1, prepend=-1))
    is_number, before = column < len(layout.cuts), np.repeat(block, np.diff(block, append=len(node)))
    for_numbers = [np.cumsum(v) - (np.cumsum(v) - v)[before] for v in (n, s)]
    n, s = (np.where(is_number & (cell > 0), c, v) for c, v in zip(for_numbers, (n, s)))
    gain = gains(n, s, rows[of], total[of])
    gain[starts] = 0.0
    best = np.flatnonzero(gain == np.maximum.reduceat(gain, starts)[of])
    best = best[np.unique(of[best], return_index=True)[1]]
    split = gain[best] > 0
    return [node[starts], np.where(split, cell[best], 0), n[best], s[best], rows, total]


def ordered_splits(node: np.ndarray, cells: np.ndarray, values: np.ndarray, draw: np.ndarray, choice: Choice) -> list[np.ndarray]:
    """``best_splits`` of nodes given all their rows, sorted by node and, in a node, by the widest column.

    ``values`` has the weight and the weighted label of every row, as doubles.  Goes column
    by column and keeps the best split so far, so hardly anything is sorted.
    """
    starts, numbers = choice.layout.starts, len(choice.layout.cuts)
    first = np.flatnonzero(np.diff(node, prepend=-1))
    at = np.repeat(np.arange(len(first)), np.diff(first, append=len(node)))
    rows, total = np.add.reduceat(values, first, axis=1)
    drawn, widest = choice.drawn(draw[node[first]]), np.argmax(np.diff(starts))
    most, best = np.zeros(len(first)), np.zeros((3, len(first)))
    for i, (lo, hi) in enumerate(pairwise(starts)):
        size = hi - lo
        keys = at * size + (cells[:, i] - lo)
        if i != widest and size * len(first) <= 8 * len(node):
            n, s = (np.bincount(keys, v, size * len(first)) for v in values)
            keys = np.flatnonzero(n)
            n, s = n[keys], s[keys]
        else:
            order = slice(None) if i == widest else np.argsort(keys)
            keys = keys[order]
            edges = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, (n, s) = keys[edges], np.add.reduceat(values[:, order], edges, axis=1)
        of = keys // size
        cell = keys - of * size + lo
        if i < numbers:
            block = np.flatnonzero(np.diff(of, prepend=-1))
            before = np.repeat(block, np.diff(block, append=len(of)))
            n, s = (np.cumsum(v) - (np.cumsum(v) - v)[before] for v in (n, s))
        if choice.share < 1:
            taken = choice.among(drawn[:, of], cell)
            of, cell, n, s = of[taken], cell[taken], n[taken], s[taken]
        if not len(of):
            continue
        gain = gains(n, s, rows[of], total[of])
        block = np.flatnonzero(np.diff(of, prepend=-1))
        top = np.maximum.reduceat(gain, block)
        found = np.flatnonzero(gain == np.repeat(top, np.diff(block, append=len(of))))
        found = found[np.flatnonzero(np.diff(of[found], prepend=-1))]
        found = found[gain[found] > most[of[found]]]
        most[of[found]], best[:, of[found]] = gain[found], (cell[found], n[found], s[found])
    return [node[first], *(v.astype(np.int64) for v in (*best, rows, total))]


def packed(node: np.ndarray, columns: list[np.ndarray], kinds: dict[str, type]) -> pa.RecordBatch:
    """One row per node, with all its values of each column as bytes; expects them sorted by node."""
    edges = np.flatnonzero(np.diff(node, prepend=-1, append=-1)) if len(node) else np.zeros(1, np.int64)
    columns = [c.astype(kind, copy=False) for c, kind in zip(columns, kinds.values())]
    values = [pa.array([c[lo:hi].tobytes() for lo, hi in pairwise(edges)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(node[edges[:-1]], pa.int64()), *values], names=["node", *kinds])


def unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in kinds.items()]


@dataclass
class Trees:
    """Nodes of several trees, roots first.  A split node has its yes-child at ``left`` and the other one after it."""

    layout: Layout
    cell: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    total: np.ndarray
    level: np.ndarray
    draw: np.ndarray
    tree: np.ndarray

    @classmethod
    def roots(cls, layout: Layout, rows: int, total: int, draw: np.ndarray, level: int = 0) -> Trees:
        k = len(draw)
        return cls(layout, np.zeros(k, np.int64), np.zeros(k, np.int64), np.full(k, rows, np.int64),
                   np.full(k, total, np.int64), np.full(k, level, np.int64), draw, np.arange(k))

    def append(self, **values: np.ndarray) -> None:
        for name, kind in NODES.items():
            setattr(self, name, np.concatenate([getattr(self, name), values[name].astype(kind)]))

    def split(self, node, cell, n, s, rows, total) -> np.ndarray:
        """Give the nodes their sums and, where they have a split, two children; returns the children."""
        self.rows[node], self.total[node] = rows, total
        node, cell, n, s, rows, total = (v[cell > 0] for v in (node, cell, n, s, rows, total))
        first = len(self.cell)
        self.cell[node], self.left[node] = cell, first + 2 * np.arange(len(node))
        sides = np.stack([self.draw[node] * np.uint64(2) + np.uint64(k) for k in (1, 2)], axis=1).ravel()
        blank = np.zeros(2 * len(node), np.int64)
        self.append(cell=blank, left=blank, rows=np.stack([n, rows - n], axis=1).ravel(),
                    total=np.stack([s, total - s], axis=1).ravel(), level=np.repeat(self.level[node] + 1, 2), draw=mixed(sides),
                    tree=np.repeat(self.tree[node], 2))
        return np.arange(first, len(self.cell))

    def graft(self, root: np.ndarray, part: dict[str, np.ndarray], own: np.ndarray) -> None:
        """Put subtrees in the place of their roots; ``own`` numbers the nodes of each from 0."""
        new = own > 0
        # The nodes of a subtree stand together, its root first.
        first = len(self.cell) + np.cumsum(new) - new - np.maximum(own - 1, 0)
        left = np.where(part["left"] > 0, first + part["left"] - 1, 0)
        at = root[~new]
        self.cell[at], self.left[at] = part["cell"][~new], left[~new]
        self.rows[at], self.total[at] = part["rows"][~new], part["total"][~new]
        self.append(**{**{k: part[k][new] for k in NODES if k in part}, "left": left[new], "draw": np.zeros(new.sum()), "tree": self.tree[root[new]]})


def descend(cells: np.ndarray, node: np.ndarray, cell: np.ndarray, left: np.ndarray, layout: Layout, levels: int) -> np.ndarray:
    """The nodes that rows reach from ``node`` within so many levels."""
    node, moving = node.copy(), np.arange(len(node))
    numbers = len(layout.cuts)
    for _ in range(levels):
        moving = moving[left[node[moving]] > 0]
        if not len(moving):
            break
        at = node[moving]
        bound = cell[at]
        column = layout.column[bound]
        own = cells[moving, column]
        node[moving] = left[at] + ~((own == bound) | ((own < bound) & (column < numbers)))
    return node


def grow_whole(member: pa.Table, trees: Trees, depth: int, choice: Choice) -> pa.Table:
    """The subtree of one node, given all its rows."""
    root = member["node"][0].as_py()
    cells, weight, y = unpacked(member, MEMBERS)
    cells = cells.reshape(len(y), -1)
    order = np.argsort(cells[:, np.argmax(np.diff(trees.layout.starts))])
    columns, values = np.ascontiguousarray(cells[order].T), np.stack([weight, weight * y]).astype(float)[:, order]
    own = Trees.roots(trees.layout, 0, 0, trees.draw[root:root + 1], trees.level[root])
    node = np.zeros(len(y), np.int64)
    for _ in range(int(trees.level[root]), depth):
        children = own.split(*ordered_splits(node, columns.T, values, own.draw, choice))
        if not len(children):
            break
        moved = descend(columns.T, node, own.cell, own.left, trees.layout, 1)
        going = np.flatnonzero((moved != node) & (own.rows[moved] > 1))
        if not len(going):
            break
        # Sorting small numbers is fast, and keeps the order of a node's rows.
        place = moved[going] - children[0]
        going = going[np.argsort(place.astype(np.uint16) if len(children) < 1 << 16 else place, kind="stable")]
        node, columns, values = moved[going], columns.take(going, axis=1), values.take(going, axis=1)
    names = ("cell", "left", "rows", "total", "level")
    return pa.table({"root": np.full(len(own.cell), root), "own": np.arange(len(own.cell)), **{c: getattr(own, c) for c in names}})


def whole_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def grow(rows: DataFrame, size: tuple[int, int], layout: Layout, draw: np.ndarray, depth: int, share: float,
         seed: int | None) -> Trees:
    """Grow trees over ``rows`` (part, n, cells, y), of which ``size`` has the number and the sum of y.

    With a seed, each tree learns from its own random sample with repeats.
    """
    trees, choice = Trees.roots(layout, *size, draw), Choice(layout, share)
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def members(batches: Iterator[pa.RecordBatch], open_nodes: np.ndarray):
        """(tree's open nodes, cells, weight, y) of a task's rows, tree by tree."""
        part = whole_partition(batches)
        if part is None:
            return
        cells, y = unpacked(part, ROWS)
        cells, parts = cells.reshape(len(y), -1), list(zip(part["part"].to_pylist(), part["n"].to_pylist()))
        wanted = np.zeros(len(trees.cell), bool)
        wanted[open_nodes] = True
        for tree in np.unique(trees.tree[open_nodes]).tolist():
            weight = np.ones(len(y), np.int64)
            if seed is not None:
                weight = np.concatenate([np.random.default_rng([seed, tree, p]).poisson(1.0, n) for p, n in parts])
            node = descend(cells, np.full(len(y), tree), trees.cell, trees.left, layout, depth)
            kept = wanted[node] & (weight > 0)
            yield node[kept], cells[kept], weight[kept], y[kept]

    def splits_of(open_nodes: np.ndarray) -> list[np.ndarray]:
        def add_up(batches):
            for node, cells, weight, y in members(batches, open_nodes):
                node, *sums = cell_sums(node, cells, weight, y, trees.draw[node], choice)
                yield packed(node, sums, SUMS)

        def choose(batches):
            sums = whole_partition(batches)
            if sums is None:
                return
            cell, n, s = unpacked(sums, SUMS)
            lengths = [len(c) // np.dtype(SUMS["cell"]).itemsize for c in sums["cell"].to_pylist()]
            keys = np.repeat(sums["node"].to_numpy(), lengths) * layout.width + cell
            order = np.argsort(keys)
            keys = keys[order]
            edges = np.flatnonzero(np.diff(keys, prepend=-1))
            n, s = (np.add.reduceat(v[order], edges) for v in (n, s))
            found = best_splits(keys[edges] // layout.width, keys[edges] % layout.width, n, s, layout)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], schema=SPLITS)

        # Each task sends a node's sums as one row, so they can all go to one place at once.
        sums = rows.mapInArrow(add_up, "node long, cell binary, n binary, s binary").repartition(min(len(open_nodes), 4 * cores), "node")
        found = sums.mapInArrow(choose, "node long, cell long, n long, s long, rows long, total long").toArrow().sort_by("node")
        return [found[c].to_numpy() for c in SPLITS.names]

    def finish(open_nodes: np.ndarray) -> None:
        def hand_out(batches):
            for node, *columns in members(batches, open_nodes):
                order = np.argsort(node, kind="stable")
                yield packed(node[order], [c[order] for c in columns], MEMBERS)

        def one(member: pa.Table) -> pa.Table:
            return grow_whole(member, trees, depth, choice)

        # More partitions than nodes, so that few tasks grow two of them.
        parted = rows.mapInArrow(hand_out, "node long, cells binary, weight binary, y binary").repartition(min(4 * len(open_nodes), 400), "node")
        found = parted.groupBy("node").applyInArrow(
            one, "root long, own long, cell long, left long, rows long, total long, level long").toArrow()
        found = found.sort_by([("root", "ascending"), ("own", "ascending")])
        part = {c: found[c].to_numpy() for c in found.column_names}
        trees.graft(part.pop("root"), part, part.pop("own"))

    ends, small = np.arange(len(draw)), []
    while len(ends):
        ends = ends[(trees.level[ends] < depth) & (trees.rows[ends] > 1)]
        small.append(ends[trees.rows[ends] <= ROOM])
        ends = ends[trees.rows[ends] > ROOM]
        if len(ends):
            ends = trees.split(*splits_of(ends))
    small = np.concatenate(small)
    if len(small):
        finish(small)
    return trees


class TreesModel(ColumnModel):
    """Fitted trees; the prediction is the mean (``average``) or sum of what the first ``trees`` of them say."""

    def first(self, trees: int, depth: int | None = None) -> TreesModel:
        """The model of fewer and shallower trees that the same fit would have given."""
        return TreesModel(self.layout, self.table, **{**self.settings, "trees": trees, "depth": depth or self.settings["depth"]})

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        layout, settings = self.layout, self.settings
        cell, left, value = (self.table[c].to_numpy() for c in ("cell", "left", "value"))
        roots = np.flatnonzero(self.table["root"].to_numpy())[:settings["trees"]]

        def predict(x: np.ndarray) -> np.ndarray:
            cells, total = layout.cells(x), np.zeros(len(x))
            for root in roots:
                total += value[descend(cells, np.full(len(x), root), cell, left, layout, settings["depth"])]
            return total / len(roots) if settings["average"] else total

        return predict


@dataclass
class TreesRegressor:
    """Fits a forest of ``trees`` trees, or as many boosting rounds with squared loss.

    Forests sample the rows with repeats and let a node split on a third of the
    features.  Each boosting round fits what the earlier ones left over and counts
    for a tenth of twice that, the slope of the squared error; the first counts whole.
    """

    sizes: list[int]  # values of the categories, which stand behind the numbers
    trees: int = 20
    depth: int = 5
    boosted: bool = False
    seed: int = 42
    bins: int = 32
    step: float = 0.1

    def fit(self, rows: DataFrame) -> TreesModel:
        """Fit on persisted rows (features, label)."""
        rows = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"))
        bad = F.col("label").isNull() | F.isnan("label") | (F.abs("label") == float("inf"))
        size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"), F.max(F.abs("label")).alias("most"),
                        F.max(F.size("x")).alias("width")).first()
        if not size["n"] or size["bad"]:
            raise ValueError(f"{size['bad']} of {size['n']} training rows have no usable label" if size["n"] else "no training rows")
        numbers = size["width"] - len(self.sizes)
        # A power of two, so that whole-numbered labels stay exact, as do all sums, held as doubles or not.
        unit = 2.0 ** math.ceil(math.log2(max(size["most"], 1e-300) * size["n"]) - 51)
        columns = rows.select(*[F.get("x", F.lit(i)).alias(f"x{i}") for i in range(numbers)])
        shares = [k / self.bins for k in range(1, self.bins)]
        found = columns.approxQuantile(columns.columns, shares, 0.001) if numbers else []
        layout = Layout([sorted({c for c in cuts if math.isfinite(c)}) for cuts in found], list(self.sizes))

        def to_cells(batches):
            found = [(layout.cells(matrix(b["x"])).astype(np.int32), np.rint(b["label"].to_numpy() / unit).astype(np.int64))
                     for b in batches if b.num_rows]
            if found:
                cells, y = (np.concatenate(v) for v in zip(*found))
                yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "n": len(y), "total": int(y.sum()),
                                                   "cells": cells.tobytes(), "y": y.tobytes()}], schema=PARTS)

        # Written once, so that the many jobs of a fit do not each plan all that led to the rows.
        binned = materialize(rows.mapInArrow(to_cells, "part long, n long, total long, cells binary, y binary"))
        tasks = max(binned.sparkSession.sparkContext.defaultParallelism, -(-size["n"] // TASK_ROWS))
        binned = binned.coalesce(tasks).persist()
        try:
            table = (self._boost if self.boosted else self._forest)(binned, layout, unit)
        finally:
            binned.unpersist()
        return TreesModel(layout, table, trees=self.trees, depth=self.depth, average=not self.boosted)

    def _draws(self, trees: int) -> np.ndarray:
        return mixed(np.arange(trees, dtype=np.uint64) + mixed(np.array([self.seed], np.uint64)))

    def _forest(self, rows: DataFrame, layout: Layout, unit: float) -> pd.DataFrame:
        size = tuple(rows.agg(F.sum("n"), F.sum("total")).first())
        return as_table(grow(rows, size, layout, self._draws(self.trees), self.depth, 1 / 3, self.seed), unit, self.trees)

    def _boost(self, rows: DataFrame, layout: Layout, unit: float) -> pd.DataFrame:
        size = tuple(rows.agg(F.sum("n"), F.sum("total")).first())
        rounds, first, left = [], 0, rows
        try:
            for k, draw in enumerate(self._draws(self.trees)):
                tree = as_table(grow(left, size, layout, np.array([draw]), self.depth, 1.0, None), unit, 1)
                tree["value"] *= 2 * self.step if k else 1.0
                rounds.append(tree)
                if k + 1 < self.trees:
                    # Kept in memory, so that no later job asks the earlier trees again.
                    before, left = left, left_over(left, tree, layout, self.depth, unit).persist()
                    size = tuple(left.agg(F.sum("n"), F.sum("total")).first())
                    if before is not rows:
                        before.unpersist()
        finally:
            if left is not rows:
                left.unpersist()
        for tree in rounds:
            tree["left"] = np.where(tree["left"] > 0, tree["left"] + first, 0)
            first += len(tree)
        return pd.concat(rounds, ignore_index=True)


def as_table(grown: Trees, unit: float, trees: int) -> pd.DataFrame:
    return pd.DataFrame({"cell": grown.cell, "left": grown.left, "value": grown.total / grown.rows * unit,
                         "root": np.arange(len(grown.cell)) < trees})


def left_over(rows: DataFrame, tree: pd.DataFrame, layout: Layout, depth: int, unit: float) -> DataFrame:
    """The rows with what a finished tree says of them taken off their labels, in whole units."""
    cell, left, value = tree["cell"].to_numpy(), tree["left"].to_numpy(), np.rint(tree["value"].to_numpy() / unit).astype(np.int64)

    def take_off(batches):
        for b in batches:
            for row in b.to_pylist():
                cells, y = (np.frombuffer(row[c], kind) for c, kind in ROWS.items())
                y = y - value[descend(cells.reshape(len(y), -1), np.zeros(len(y), np.int64), cell, left, layout, depth)]
                yield pa.RecordBatch.from_pylist([{**row, "total": int(y.sum()), "y": y.tobytes()}], schema=PARTS)

    return rows.mapInArrow(take_off, "part long, n long, total long, cells binary, y binary")
