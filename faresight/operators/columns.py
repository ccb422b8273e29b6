"""Rows as a few numbers and category indices, and models that read them.

A category column with many values stays one number per row.  Wherever a model
treats each value as a yes-or-no feature of its own, that feature is a *cell* here:
a row has one cell per column, so work grows with the columns, not with the values.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Layout:
    """Cells of every column: numbers come first and are cut into bins, categories have one cell per value.

    Cell 0 is shared by all rows.
    """

    cuts: list[list[float]]  # rising upper bounds of all bins but the last, per number
    sizes: list[int]  # values per category

    @cached_property
    def starts(self) -> np.ndarray:
        widths = [len(c) + 1 for c in self.cuts] + self.sizes
        return np.cumsum([1, *widths])

    @property
    def width(self) -> int:
        return int(self.starts[-1])

    @cached_property
    def column(self) -> np.ndarray:
        """The column of each cell; -1 for cell 0."""
        return np.searchsorted(self.starts, np.arange(self.width), side="right") - 1

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of every row and column."""
        numbers = len(self.cuts)
        binned = [np.searchsorted(c, x[:, i], side="left") for i, c in enumerate(self.cuts)]
        return np.column_stack([*binned, x[:, numbers:].astype(np.int64)]).astype(np.int64) + self.starts[:-1]


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


class ColumnModel(Model, MLWritable, MLReadable):
    """A fitted model over the vector ``features`` of numbers and category indices.

    It consists of a layout, a few settings and one table of numbers.
    """

    def __init__(self, layout: Layout | None = None, table: pd.DataFrame | None = None, **settings):
        super().__init__()
        self.layout, self.table, self.settings = layout, table, settings

    @property
    def numFeatures(self) -> int:
        return len(self.layout.cuts) + len(self.layout.sizes)

    def predictor(self):
        """A function from the matrix of features to the predictions."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()

        @F.arrow_udf("double")
        def prediction(features: pa.Array) -> pa.Array:
            return pa.array(predict(matrix(features)) if len(features) else [], pa.float64())

        return dataset.withColumn("prediction", prediction(vector_to_array("features")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: ColumnModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        settings = json.dumps({"layout": asdict(m.layout), "settings": m.settings})
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={"model": settings})
        self.sparkSession.createDataFrame(m.table.reset_index(names="id")).write.parquet(os.path.join(path, "table"))


class _Reader(MLReader):
    def __init__(self, kind: type[ColumnModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ColumnModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        saved = json.loads(metadata["model"])
        table = self.sparkSession.read.parquet(os.path.join(path, "table")).toPandas()
        model = self.kind(Layout(**saved["layout"]), table.sort_values("id", ignore_index=True).drop(columns="id"), **saved["settings"])
        return model._resetUid(metadata["uid"])
