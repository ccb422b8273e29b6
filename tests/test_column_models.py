"""Fits that treat every category value as a feature, against plain computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from faresight.operators import trees as T
from faresight.operators.least_squares import LinearRegressor, Moments
from faresight.operators.trees import TreesRegressor


@pytest.fixture(scope="module")
def rows(spark):
    """A number of few values, two categories of 5 and 40 values, and a label that depends on all."""
    r = np.random.default_rng(1)
    x, a, b = r.integers(0, 9, 3000), r.integers(0, 5, 3000), r.integers(0, 40, 3000)
    y = 40 * x + 300 * (a == 2) + 11 * b + r.integers(0, 50, 3000)
    table = spark.createDataFrame([tuple(map(float, v)) for v in zip(x, a, b, y)], "x double, a double, b double, label double")
    return VectorAssembler(inputCols=["x", "a", "b"], outputCol="features").transform(table.repartition(4, "b")).persist()


def predictions(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("x", "a", "b", "label").select("prediction").collect()])


def one_slot_per_value(rows):
    hot = OneHotEncoder(inputCols=["a", "b"], outputCols=["av", "bv"], dropLast=False).fit(rows).transform(rows.drop("features"))
    return VectorAssembler(inputCols=["x", "av", "bv"], outputCol="features").transform(hot)


@pytest.mark.parametrize("room", [100_000, 200])
def test_boosting_equals_trees_on_one_slot_per_value(rows, room, monkeypatch):
    monkeypatch.setattr(T, "ROOM", room)
    own = TreesRegressor([5, 40], trees=4, depth=3, boosted=True).fit(rows)
    wide = one_slot_per_value(rows)
    plain = GBTRegressor(maxIter=4, maxDepth=3, stepSize=0.1, seed=1).fit(wide)
    assert np.allclose(predictions(own, rows), predictions(plain, wide), rtol=1e-9)


def test_forest_is_the_same_however_its_nodes_are_shared_out(rows, monkeypatch):
    whole = predictions(TreesRegressor([5, 40], trees=5, depth=6).fit(rows), rows)
    monkeypatch.setattr(T, "ROOM", 100)
    larger = TreesRegressor([5, 40], trees=7, depth=9).fit(rows)
    assert (predictions(larger.first(5, 6), rows) == whole).all()
    assert len(set(whole)) > 50


def test_a_node_may_split_on_a_third_of_the_features():
    choice = T.Choice(T.Layout([[1.0, 2.0], []], [7, 1]), 1 / 3)
    draws = T.mixed(np.arange(500, dtype=np.uint64))
    first_cells = np.array([[1, 4, *range(5, 13)]])
    taken = choice.allows(draws, np.repeat(first_cells, 500, axis=0))
    assert (taken.sum(axis=1) == 4).all() and taken.sum(axis=0).min() > 120


@pytest.mark.parametrize("intercept", [True, False])
def test_ridge_reaches_the_exact_optimum(rows, intercept):
    found = rows.orderBy("x", "a", "b", "label").select("x", "a", "b", "label").toPandas().to_numpy()
    x = np.hstack([found[:, :1], found[:, 1:2] == np.arange(5), found[:, 2:3] == np.arange(40)]).astype(float)
    y, n = found[:, 3], len(found)
    penalty = 50.0 * x.var(axis=0, ddof=1) / y.std(ddof=1)
    cx, cy = (x - x.mean(axis=0), y - y.mean()) if intercept else (x, y)
    weight = np.linalg.solve(cx.T @ cx / n + np.diag(penalty), cx.T @ cy / n)
    expected = cx @ weight + (y.mean() if intercept else 0)
    got = predictions(LinearRegressor([5, 40], 50.0, 0.0, intercept).fit(rows), rows)
    assert np.abs(got - expected).max() < 1e-4 * y.std()


def test_lasso_meets_its_optimality_conditions(rows):
    model = LinearRegressor([5, 40], 20.0, 1.0).solve(Moments.of(rows, [5, 40]))
    found = rows.orderBy("x", "a", "b", "label").select("x", "a", "b", "label").toPandas().to_numpy()
    x = np.hstack([found[:, :1], found[:, 1:2] == np.arange(5), found[:, 2:3] == np.arange(40)]).astype(float)
    slope = (x - x.mean(axis=0)).T @ (found[:, 3] - predictions(model, rows)) / len(x) / x.std(axis=0, ddof=1)
    weight = model.table["coefficient"].to_numpy()[1:]
    assert np.abs(slope).max() < 20.01 and np.allclose(slope[weight != 0], 20 * np.sign(weight[weight != 0]), atol=0.01)
    assert 0 < (weight == 0).sum() < len(weight)


def test_counted_and_sorted_sums_agree():
    r = np.random.default_rng(5)
    layout = T.Layout([[1.0, 2.0], []], [7, 30])
    node, y, weight = r.integers(0, 4, 5000), r.integers(-999, 999, 5000), r.integers(1, 4, 5000)
    cells = np.column_stack([r.integers(lo, hi, 5000) for lo, hi in zip(layout.starts[:-1], layout.starts[1:])])
    for share in (1.0, 1 / 3):
        draw, choice = T.mixed(np.arange(4, dtype=np.uint64))[node], T.Choice(layout, share)
        counted = T.counted_sums(node, cells, weight, y, draw, choice)
        far_apart = T.cell_sums(node * 1_000_000, cells, weight, y, draw, choice)
        assert (counted[0] * 1_000_000 == far_apart[0]).all()
        assert all((a == b).all() for a, b in zip(counted[1:], far_apart[1:]))


def test_splits_column_by_column_equal_those_from_all_cells():
    r = np.random.default_rng(6)
    layout = T.Layout([[1.0, 2.0], []], [7, 900])
    node, y, weight = np.sort(r.integers(3, 60, 4000)), r.integers(-999, 999, 4000), r.integers(1, 4, 4000)
    cells = np.column_stack([r.integers(lo, hi, 4000) for lo, hi in zip(layout.starts[:-1], layout.starts[1:])])
    cells = cells[np.lexsort((cells[:, 3], node))]
    draw = T.mixed(np.arange(60, dtype=np.uint64))
    for share in (1.0, 1 / 3):
        choice = T.Choice(layout, share)
        expected = T.best_splits(*T.cell_sums(node, cells, weight, y, draw[node], choice), layout)
        found = T.ordered_splits(node, cells, np.stack([weight, weight * y]).astype(float), draw, choice)
        split = expected[1] > 0
        assert split.any() and (found[1] == expected[1]).all()
        assert all((a[split] == b[split]).all() for a, b in zip(found, expected))
        assert all((a == b).all() for a, b in zip(found[4:], expected[4:]))


def test_a_boosting_round_reads_labels_without_the_earlier_trees(rows):
    """The rows of a round carry what the trees before it left over."""
    layout = T.Layout([[4.0]], [5])
    cells, y = layout.cells(np.array([[1.0, 3], [9, 0]])).astype(np.int32), np.array([700, 900])
    part = rows.sparkSession.createDataFrame([(0, 2, 1600, bytearray(cells.tobytes()), bytearray(y.tobytes()))], T.PARTS.names)
    tree = pd.DataFrame({"cell": [1, 0, 0], "left": [1, 0, 0], "value": [0.0, 50.0, 75.0]})
    left = T.left_over(part, tree, layout, 1, 0.5).first()
    assert left["total"] == 1350 and np.frombuffer(left["y"], np.int64).tolist() == [600, 750]


def test_missing_labels_fail(rows):
    blank = rows.withColumn("label", F.when(F.col("x") > 0, F.col("label")))
    for estimator in (TreesRegressor([5, 40], trees=2), LinearRegressor([5, 40])):
        with pytest.raises(ValueError, match="label"):
            estimator.fit(blank)
