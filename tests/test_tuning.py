from pyspark.sql import functions as F

from faresight.operators import splitting as S
from faresight.operators import tuning as T
from faresight.operators.models import BOOSTED, LINEAR, FareEncoder
from faresight.plans import clean_fares


def _train(spark, base):
    train, _ = clean_fares._keyed_parts(spark, base)
    b = S.keyed_bucket("row_id")
    return train.withColumn("fold", S.fold_of(b, 3)).withColumn("role", S.holdout_role(b, 80, 0.7))


def test_cross_validation_winner_and_fold_rows(spark, sf001):
    train = _train(spark, sf001)
    cands = [T.Candidate(1, LINEAR, {"reg_param": 0.1, "elastic_net_param": 0.0, "fit_intercept": True}),
             T.Candidate(2, LINEAR, {"reg_param": 0.1, "elastic_net_param": 0.0, "fit_intercept": True}),
             T.Candidate(3, LINEAR, {"reg_param": 0.01, "elastic_net_param": 1.0, "fit_intercept": False})]
    result = T.cross_validate(train, cands, "fold")
    scores = {g: s for g, s, _ in result.scores}
    best = min(s for s in scores.values())
    # Equal candidates tie; the smaller grid_id wins.
    assert result.winner.grid_id == min(g for g, s in scores.items() if s == best)
    assert scores[1] == scores[2]
    # Validation rows of a candidate: each fold's rows its fold encoder can encode.
    expected = 0
    for f in range(3):
        enc = FareEncoder.fit(train.filter(F.col("fold") != f))
        expected += enc.encode(train.filter(F.col("fold") == f)).count()
    assert all(n == expected for _, _, n in result.scores)


def test_holdout_winner(spark, sf001):
    train = _train(spark, sf001)
    cands = [T.Candidate(23, BOOSTED, {"max_iter": 2}), T.Candidate(24, BOOSTED, {"max_iter": 6})]
    result = T.holdout_validate(train, cands, "role")
    scores = {g: s for g, s, _ in result.scores}
    assert result.winner.grid_id == min(scores, key=lambda g: (scores[g], g))


def test_equal_rows_give_equal_forests(spark, sf001):
    from faresight.operators.models import FOREST, fit_fare_model

    train = _train(spark, sf001).drop("fold", "role")
    scored = []
    for parts in (4, 8):
        model = fit_fare_model(train.repartition(parts), FOREST, {"num_trees": 3, "max_depth": 4})
        scored.append(sorted(tuple(r) for r in model.score(train, keep=("row_id",)).collect()))
    assert scored[0] == scored[1]
