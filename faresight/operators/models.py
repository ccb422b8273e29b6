"""Fare models: a distributed category encoder in front of Spark ML regressors.

An encoder learns chained vocabularies as a DataFrame job and looks rows up with
joins (see ``encoding``).  ``FareEncoder`` makes every category value a feature of its own,
``IndexEncoder`` keeps a column as one nominal feature, and ``MeanFareEncoder``
replaces a category by its mean fare.  The rest of the model is a Spark ML
``PipelineModel``: a vector assembler that skips rows with a null or NaN numeric,
and the regressor.  Saved together they form one loadable "encoder plus model"
folder.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoderModel, QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import encoding as E
from faresight.operators.least_squares import LinearRegressor
from faresight.operators.trees import TreesRegressor
from faresight.session import hadoop_path, place_by_value

LINEAR = "linear-regression"
FOREST = "random-forest-trees"
BOOSTED = "gradient-boosted-trees"
FAMILIES = (LINEAR, FOREST, BOOSTED)

VERSION = "version-"  # folders of saved models; the greatest name is the current one
TRAINING_SCHEMA = "validation_rmse double"

@dataclass
class FareEncoder:
    """Learned category vocabularies plus the feature column lists."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    vocabulary: DataFrame
    sizes: dict[str, int]

    looked_up = E.INDEX_SUFFIX  # of the columns that ``index`` adds

    @classmethod
    def fit(cls, train: DataFrame, categorical: Sequence[str] = E.CLEAN_CATEGORICAL,
            numeric: Sequence[str] = E.CLEAN_NUMERIC) -> "FareEncoder":
        # The numbering inside is already read from a checkpoint, so a lost
        # cached block is recomputed to the same values.
        vocab = E.learn_vocabulary(train, categorical).persist()
        return cls.from_vocabulary(vocab, categorical, numeric)

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame, categorical: Sequence[str],
                        numeric: Sequence[str]) -> "FareEncoder":
        # One small row per categorical column.
        found = {r["column_name"]: int(r["width"]) for r in E.vocabulary_sizes(vocab).collect()}
        sizes = {c: found.get(c, 0) for c in categorical}
        return cls(tuple(categorical), tuple(numeric), vocab, sizes)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.sizes.values())

    def index(self, df: DataFrame) -> DataFrame:
        """Rows whose categories are all known, with ``<col>Ind`` columns."""
        return E.apply_vocabulary(df, self.vocabulary, self.categorical, self.sizes)

    def index_training(self, df: DataFrame) -> DataFrame:
        """``index`` for the rows that the encoder was learned from."""
        return self.index(df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Rows the encoder keeps: categories known, numerics non-null and not NaN."""
        return self.index(df).filter(E.numerics_usable(self.numeric))

    def stages(self) -> list:
        return [VectorAssembler(inputCols=[*self.numeric, *[c + self.looked_up for c in self.categorical]],
                                outputCol="features", handleInvalid="skip")]

    def estimator(self, family: str, params: dict, seed: int = 42):
        """The estimator of a model family for one tuning-grid candidate."""
        return column_estimator(family, params, [self.sizes[c] for c in self.categorical], seed)


@dataclass
class IndexEncoder(FareEncoder):
    """Each category column as one nominal feature, whose values a tree may part in any way.

    Trees get as many bins as the largest vocabulary has values, so none is merged.
    Numbers are cut at 32 quantiles first, as trees do by default; otherwise they
    would take as many bins as the categories.
    """

    @property
    def max_bins(self) -> int:
        """Values a tree can tell apart in one feature."""
        return max(32, *self.sizes.values())

    def stages(self) -> list:
        cut = [c + "Bin" for c in self.numeric]
        return [QuantileDiscretizer(inputCols=list(self.numeric), outputCols=cut, numBuckets=32, handleInvalid="skip"),
                VectorAssembler(inputCols=[*cut, *[E.index_col(c) for c in self.categorical]],
                                outputCol="features", handleInvalid="skip")]

    def estimator(self, family: str, params: dict, seed: int = 42):
        return nominal_estimator(family, params, self.max_bins, seed)


@dataclass
class MeanFareEncoder(FareEncoder):
    """Each category as the mean fare of the training rows that share it, in ``<col>_fare``.

    The vector has one number per column, however many values a column has.  A row
    that the encoder was learned from gets the mean of the other folds (column
    ``fold``, from 0), so its own fare never is among its features; where no other
    fold has the value, it gets the mean of all their fares.
    """

    looked_up = E.FARE_SUFFIX

    @classmethod
    def fit(cls, train: DataFrame, categorical: Sequence[str] = E.CLEAN_CATEGORICAL,
            numeric: Sequence[str] = E.CLEAN_NUMERIC) -> "MeanFareEncoder":
        fares = E.learn_mean_fares(train, categorical)
        vocabulary = E.learn_vocabulary(train, categorical).join(fares, ["column_name", "value"]).persist()
        return cls.from_vocabulary(vocabulary, categorical, numeric)

    def index(self, df: DataFrame) -> DataFrame:
        return E.apply_mean_fares(df, self.vocabulary, self.categorical, F.col("fare"))

    def index_training(self, df: DataFrame) -> DataFrame:
        return E.apply_mean_fares(df, self.vocabulary, self.categorical, F.get("other_fares", F.col("fold")))

    def estimator(self, family: str, params: dict, seed: int = 42):
        return column_estimator(family, params, [], seed)


def column_estimator(family: str, params: dict, sizes: list[int], seed: int = 42):
    """An estimator for which every value of the categories, of the given sizes, is a feature."""
    if family == LINEAR:
        return LinearRegressor(sizes, params.get("reg_param", 0.1), params.get("elastic_net_param", 0.0),
                               params.get("fit_intercept", True))
    if family == FOREST:
        return TreesRegressor(sizes, int(params.get("num_trees") or 20), int(params.get("max_depth") or 5), seed=seed)
    if family == BOOSTED:
        return TreesRegressor(sizes, int(params.get("max_iter") or 20), boosted=True, seed=seed)
    raise ValueError(f"unknown model family {family!r}")


def forest_estimator(num_trees: int = 20, max_depth: int = 5, seed: int = 42,
                     bootstrap: bool = True, subset: str = "auto",
                     node_memory_mb: int = 512, max_bins: int = 32) -> RandomForestRegressor:
    # A larger node-statistics budget lets each pass over the data grow more
    # nodes of deep trees at once; it changes the number of passes, not the trees.
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=int(num_trees),
        maxDepth=int(max_depth), maxBins=int(max_bins), impurity="variance", bootstrap=bootstrap,
        featureSubsetStrategy=subset, seed=int(seed), maxMemoryInMB=int(node_memory_mb),
    )


def boosted_estimator(max_iter: int = 20, max_depth: int = 5, seed: int = 42,
                      max_bins: int = 32) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=int(max_iter), maxDepth=int(max_depth),
        maxBins=int(max_bins), stepSize=0.1, lossType="squared", featureSubsetStrategy="all", seed=int(seed),
    )


def nominal_estimator(family: str, params: dict, max_bins: int = 32, seed: int = 42):
    """The tree estimator for nominal features, whose values a split may part in any way."""
    if family == FOREST:
        return forest_estimator(params.get("num_trees") or 20, params.get("max_depth") or 5, seed,
                                max_bins=max_bins)
    if family == BOOSTED:
        return boosted_estimator(params.get("max_iter") or 20, 5, seed, max_bins)
    raise ValueError(f"no {family!r} over nominal features")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version of the model saved under ``path``."""
    root, fs = hadoop_path(spark, path)
    versions = [n for n in (s.getPath().getName() for s in fs.listStatus(root)) if n.startswith(VERSION)]
    if not versions:
        raise FileNotFoundError(f"no saved model under {path}")
    return os.path.join(path, max(versions))


def saved_validation_rmse(spark: SparkSession, path: str) -> float | None:
    """The validation error that the current model under ``path`` was saved with."""
    return spark.read.schema(TRAINING_SCHEMA).json(os.path.join(current_version(spark, path), "training")).first()[0]


@dataclass
class FareModel:
    """A fitted encoder plus a fitted Spark ML pipeline."""

    encoder: FareEncoder
    fitted: PipelineModel

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """(*keep, prediction, label) for every row the encoder can encode.

        Row-wise: a row's prediction does not depend on the other rows.
        """
        out = self.fitted.transform(self.encoder.index(df))
        return out.select(*[F.col(k) for k in keep], "prediction",
                          F.col("label").cast("double").alias("label"))

    def save(self, path: str, validation_rmse: float | None = None) -> None:
        """Write vocabulary and pipeline together as the new current version under ``path``.

        ``validation_rmse`` is kept with them, to compare later errors with.  The version appears by one rename once it is whole.  Earlier versions stay,
        so jobs that loaded one of them go on unharmed.
        """
        spark = self.encoder.vocabulary.sparkSession
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        draft = os.path.join(path, f"_draft-{name}")
        self.encoder.vocabulary.write.parquet(os.path.join(draft, "vocabulary"))
        self.fitted.write().save(os.path.join(draft, "model"))
        spark.createDataFrame([(validation_rmse,)], TRAINING_SCHEMA).write.json(os.path.join(draft, "training"))
        source, fs = hadoop_path(spark, draft)
        target, _ = hadoop_path(spark, os.path.join(path, VERSION + name))
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        """The current version of the model saved under ``path``."""
        path = current_version(spark, path)
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        fitted = PipelineModel.load(os.path.join(path, "model"))
        nominal = any(isinstance(s, Bucketizer) for s in fitted.stages)
        kind = IndexEncoder if nominal else MeanFareEncoder if "fare" in vocab.columns else FareEncoder
        inputs = next(s for s in fitted.stages if isinstance(s, VectorAssembler)).getInputCols()
        # Models saved by earlier versions have a vector per category.
        vectors = any(isinstance(s, OneHotEncoderModel) for s in fitted.stages)
        suffix = E.VECTOR_SUFFIX if vectors else kind.looked_up
        categorical = [c.removesuffix(suffix) for c in inputs if c.endswith(suffix)]
        numeric = [c.removesuffix("Bin") if nominal else c for c in inputs if not c.endswith(suffix)]
        return cls(kind.from_vocabulary(vocab, categorical, numeric), fitted)


@dataclass
class PreparedRows:
    """Assembled training rows (features, label) in memory, shared by several fits."""

    encoder: FareEncoder
    assembly: PipelineModel
    rows: DataFrame

    @classmethod
    def of(cls, train: DataFrame, encoder: FareEncoder) -> "PreparedRows":
        """Encode ``train`` once; the placement of its rows depends on their values alone."""
        found = [c + encoder.looked_up for c in encoder.categorical]
        indexed = encoder.index_training(train).select(*encoder.numeric, *found, "label").persist()
        placed = place_by_value(indexed)
        assembly = Pipeline(stages=encoder.stages()).fit(indexed)
        rows = assembly.transform(placed).select("features", "label").persist()
        rows.count()
        indexed.unpersist()
        return cls(encoder, assembly, rows)

    def fit(self, estimator) -> FareModel:
        return FareModel(self.encoder, PipelineModel([*self.assembly.stages, estimator.fit(self.rows)]))

    def release(self) -> None:
        self.rows.unpersist()


def fit_fare_model(train: DataFrame, family: str, params: dict | None = None,
                   categorical: Sequence[str] = E.CLEAN_CATEGORICAL,
                   numeric: Sequence[str] = E.CLEAN_NUMERIC, seed: int = 42,
                   encoder: type[FareEncoder] = FareEncoder) -> FareModel:
    """Learn the encoder on ``train`` and fit one model of a family on it."""
    prepared = PreparedRows.of(train, encoder.fit(train, categorical, numeric))
    try:
        return prepared.fit(prepared.encoder.estimator(family, params or {}, seed))
    finally:
        prepared.release()
