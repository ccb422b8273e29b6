"""Model searches: k-fold cross-validation and hold-out validation.

Candidates come from a tuning-grid table (one row per candidate).  The encoder
is learned once per fold or hold-out part, never per candidate, since no
candidate changes it; the indexed rows are persisted and shared by every
candidate fit.  Candidate fits are independent Spark jobs and can be submitted
concurrently from a small thread pool (``parallelism``), as Spark's own
validators do.  The winner (lowest validation RMSE, ties by smaller grid_id)
is refitted on all training rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators import encoding as E
from faresight.operators import metrics as M
from faresight.operators.models import (
    BOOSTED, LINEAR, FareEncoder, FareModel, PreparedRows, fit_fare_model,
)
from faresight.operators.least_squares import LinearRegressor, Moments
from faresight.operators.trees import TreesRegressor

GRID_PARAMS = ("elastic_net_param", "reg_param", "fit_intercept", "max_depth", "num_trees",
               "max_iter")


@dataclass
class Candidate:
    grid_id: int
    family: str
    params: dict


@dataclass
class SearchResult:
    family: str
    scores: list[tuple[int, float | None, int]]  # (grid_id, validation rmse, validation rows)
    winner: Candidate
    model: FareModel | None

    @property
    def validation_rmse(self) -> float | None:
        return next(rmse for grid_id, rmse, _ in self.scores if grid_id == self.winner.grid_id)

    def save(self, path: str) -> None:
        """Save the refitted winner, with its encoder and validation error, under ``path``."""
        self.model.save(path, self.validation_rmse)


def grid_candidates(grid: DataFrame, family: str) -> list[Candidate]:
    """The candidates of one family; the grid is a small configuration table."""
    rows = grid.filter(F.col("model") == family).orderBy("grid_id").collect()
    return [
        Candidate(int(r["grid_id"]), family,
                  {k: r[k] for k in GRID_PARAMS if k in r.asDict() and r[k] is not None})
        for r in rows
    ]


def _rmse_and_count(scored: DataFrame) -> tuple[float | None, int]:
    row = M.regression_metrics(scored, by=()).select("rmse", "n").first()
    return row["rmse"], int(row["n"])


def _pick(scores: dict[int, float | None]) -> int:
    usable = [(s, g) for g, s in scores.items() if s is not None]
    if not usable:
        return min(scores)
    return min(usable)[1]


def default_parallelism(candidates: Sequence[Candidate]) -> int:
    """Concurrent candidate fits: 8 for linear searches, whose passes are short, 1 for tree searches."""
    return 8 if candidates and candidates[0].family == LINEAR else 1


def _run(tasks, parallelism: int):
    if parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _boosted_scores(prepared: PreparedRows, val: DataFrame, candidates: Sequence[Candidate],
                    seed: int) -> list[float | None]:
    """Validation RMSE of boosted candidates, which differ in their rounds only.

    A model of few rounds is the start of one of more, so the longest is fitted
    and the error after each candidate's rounds read from it.
    """
    estimators = [prepared.encoder.estimator(c.family, c.params, seed) for c in candidates]
    longest = max(estimators, key=lambda e: e.getMaxIter())
    errors = longest.fit(prepared.rows).evaluateEachIteration(val, "squared")
    return [math.sqrt(errors[e.getMaxIter() - 1]) for e in estimators]


def _fit_together(estimators: Sequence, rows: DataFrame) -> list | None:
    """The models of all estimators from one fit, where one fit holds them all.

    Linear settings share the sums over the rows.  Fewer or shallower trees are a part
    of the largest forest or of the longest boosting.
    """
    if all(isinstance(e, LinearRegressor) for e in estimators):
        moments = Moments.of(rows, estimators[0].sizes)
        return [e.solve(moments) for e in estimators]
    if all(isinstance(e, TreesRegressor) for e in estimators):
        largest = replace(estimators[0], trees=max(e.trees for e in estimators), depth=max(e.depth for e in estimators))
        model = largest.fit(rows)
        return [model.first(e.trees, e.depth) for e in estimators]
    return None


def _evaluate(encoder: FareEncoder, fit_rows: DataFrame, val_rows: DataFrame,
              candidates: Sequence[Candidate], seed: int, parallelism: int | None):
    """(validation RMSE, rows) of each candidate; rows are encoded and assembled once for all."""
    if parallelism is None:
        parallelism = default_parallelism(candidates)
    prepared = PreparedRows.of(fit_rows, encoder)
    val = prepared.assembly.transform(encoder.index(val_rows)).select("features", "label").persist()
    try:
        n = val.count()
        estimators = [encoder.estimator(c.family, c.params, seed) for c in candidates]
        models = _fit_together(estimators, prepared.rows) if candidates else []
        if models is None and n and candidates[0].family == BOOSTED:
            return [(rmse, n) for rmse in _boosted_scores(prepared, val, candidates, seed)]

        def task(i: int):
            def run():
                model = models[i] if models else estimators[i].fit(prepared.rows)
                return _rmse_and_count(model.transform(val).select("prediction", "label"))
            return run
        return _run([task(i) for i in range(len(candidates))], parallelism)
    finally:
        prepared.release()
        val.unpersist()
        # Only the refitted winner's encoder outlives the search.
        encoder.vocabulary.unpersist()


def _result(train: DataFrame, winner: Candidate, scores: list, refit: bool,
            categorical: Sequence[str], numeric: Sequence[str], seed: int,
            encode: type[FareEncoder] = FareEncoder) -> SearchResult:
    model = None
    if refit:
        model = fit_fare_model(train, winner.family, winner.params, categorical, numeric, seed, encode)
    return SearchResult(winner.family, scores, winner, model)


def cross_validate(train: DataFrame, candidates: Sequence[Candidate], fold_col: str = "fold",
                   categorical: Sequence[str] = E.CLEAN_CATEGORICAL,
                   numeric: Sequence[str] = E.CLEAN_NUMERIC, seed: int = 42,
                   parallelism: int | None = None, refit: bool = True) -> SearchResult:
    """k-fold search: mean validation RMSE over folds per candidate, then refit.

    Without ``refit`` the result has the scores and the winner, but no model.

    ``train`` carries an integer ``fold_col``.  Each fold's encoder is learned
    from the other folds only.
    """
    folds = sorted(r[0] for r in train.select(fold_col).distinct().collect())
    per_fold: dict[int, list[tuple[float | None, int]]] = {c.grid_id: [] for c in candidates}
    for f in folds:
        fit_rows = train.filter(F.col(fold_col) != f)
        val_rows = train.filter(F.col(fold_col) == f)
        encoder = FareEncoder.fit(fit_rows, categorical, numeric)
        results = _evaluate(encoder, fit_rows, val_rows, candidates, seed, parallelism)
        for c, r in zip(candidates, results):
            per_fold[c.grid_id].append(r)
    scores = []
    means: dict[int, float | None] = {}
    for c in candidates:
        vals = per_fold[c.grid_id]
        rmses = [v[0] for v in vals]
        mean = None if any(r is None for r in rmses) else sum(rmses) / len(rmses)
        means[c.grid_id] = mean
        scores.append((c.grid_id, mean, sum(v[1] for v in vals)))
    winner = next(c for c in candidates if c.grid_id == _pick(means))
    return _result(train, winner, scores, refit, categorical, numeric, seed)


def holdout_validate(train: DataFrame, candidates: Sequence[Candidate], role_col: str = "role",
                     categorical: Sequence[str] = E.CLEAN_CATEGORICAL,
                     numeric: Sequence[str] = E.CLEAN_NUMERIC, seed: int = 42,
                     parallelism: int | None = None, refit: bool = True,
                     encode: type[FareEncoder] = FareEncoder) -> SearchResult:
    """Hold-out search: fit on role 'fit', score on role 'validation', then refit.

    ``encode`` is the kind of encoder, learned anew for the search and for the refit.
    """
    fit_rows = train.filter(F.col(role_col) == "fit")
    val_rows = train.filter(F.col(role_col) == "validation")
    encoder = encode.fit(fit_rows, categorical, numeric)
    results = _evaluate(encoder, fit_rows, val_rows, candidates, seed, parallelism)
    scores = [(c.grid_id, r[0], r[1]) for c, r in zip(candidates, results)]
    winner = next(c for c in candidates if c.grid_id == _pick({g: s for g, s, _ in scores}))
    return _result(train, winner, scores, refit, categorical, numeric, seed, encode)
