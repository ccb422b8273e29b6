"""Category vocabularies and the features they produce, as DataFrame jobs.

A vocabulary maps each non-null value of a categorical column to an index:
0 for the most frequent value, then by falling count, ties by the value in
ascending code-point order.  Columns are chained: the vocabulary of the i-th
column is learned only from rows whose earlier columns are all non-null, and a
row is encoded only when every category is non-null and known.

Vocabularies stay distributed.  Counting is a partially aggregated group-by,
numbering is the distributed numbering of ``ranking``, and applying a
vocabulary is an equi-join on the value, which Spark turns into a broadcast
join only when the measured vocabulary is small and otherwise into a
sort-merge join (with skew splitting for hot values under AQE).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.operators.ranking import number_within

# Categorical features of the clean fares, in encoder order.
CLEAN_CATEGORICAL = (
    "airline", "flight", "source_city", "departure_time", "stops", "arrival_time",
    "destination_city", "class",
)
# Numeric features of the clean fares, in feature-vector order.
CLEAN_NUMERIC = ("duration", "days_left")

INDEX_SUFFIX = "Ind"
VECTOR_SUFFIX = "Vec"
FARE_SUFFIX = "_fare"


def index_col(c: str) -> str:
    return c + INDEX_SUFFIX


def unpivot_values(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: (``*extra``, column_name, value)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return df.selectExpr(*[f"`{e}`" for e in extra],
                         f"stack({len(cols)}, {pairs}) AS (column_name, value)")


def chained_values(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Non-null category values, each kept only if all earlier columns are non-null."""
    guarded = []
    present: Column | None = None
    for c in cols:
        cur = F.col(c) if present is None else F.when(present, F.col(c))
        guarded.append(cur.alias(c))
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    chained = df.select(*[F.col(e) for e in extra], *guarded)
    return unpivot_values(chained, cols, extra).filter(F.col("value").isNotNull())


def frequency_order() -> list[Column]:
    """Falling count, then value in ascending code-point (UTF-8 byte) order."""
    return [F.col("rows").desc(), F.col("value").asc()]


def learn_vocabulary(df: DataFrame, cols: Sequence[str] = CLEAN_CATEGORICAL,
                     group: Sequence[str] = ()) -> DataFrame:
    """Vocabulary rows (``*group``, column_name, value, rows, idx) of chained columns.

    ``group`` learns one vocabulary per group value (for example per fold) in
    the same job.
    """
    counts = chained_values(df, cols, group).groupBy(*group, "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    if group:
        key = F.concat_ws("\u0000", *[F.col(g).cast("string") for g in group], F.col("column_name"))
        counts = counts.withColumn("_grp", key)
        ranked = number_within(counts, "_grp", frequency_order()).drop("_grp")
    else:
        ranked = number_within(counts, "column_name", frequency_order())
    return ranked.select(*group, "column_name", "value", "rows", "idx")


def vocabulary_sizes(vocab: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per (``*group``, column_name) with the vocabulary size."""
    return vocab.groupBy(*group, "column_name").agg(F.count(F.lit(1)).alias("width"))


def nominal_metadata(name: str, size: int) -> dict:
    """Spark ML attribute metadata of an index column with ``size`` categories."""
    return {"ml_attr": {"name": name, "type": "nominal", "num_vals": int(size)}}


def apply_vocabulary(df: DataFrame, vocab: DataFrame, cols: Sequence[str] = CLEAN_CATEGORICAL,
                     sizes: dict[str, int] | None = None, keep_values: bool = False) -> DataFrame:
    """Add ``<col>Ind`` (double) for every column by joining its vocabulary.

    Inner joins: rows with a null or unknown value in any column are dropped,
    as the encoder skips them.  With ``sizes`` the index columns carry nominal
    attribute metadata, so one-hot encoding needs no extra pass over the data.
    """
    out = df
    for c in cols:
        v = vocab.filter(F.col("column_name") == c).select(
            F.col("value").alias("_v"), F.col("idx").cast("double").alias(index_col(c))
        )
        out = out.join(v, out[c] == v["_v"], "inner").drop("_v")
        if not keep_values:
            out = out.drop(c)
    if sizes:
        out = out.select(
            *[
                F.col(x).alias(x, metadata=nominal_metadata(x, sizes[x[: -len(INDEX_SUFFIX)]]))
                if x.endswith(INDEX_SUFFIX) and x[: -len(INDEX_SUFFIX)] in sizes
                else F.col(x)
                for x in out.columns
            ]
        )
    return out


def learn_mean_fares(train: DataFrame, cols: Sequence[str] = CLEAN_CATEGORICAL) -> DataFrame:
    """Mean label of every category value: (column_name, value, fare, other_fares).

    ``other_fares[k]`` is the mean over all folds but k (column ``fold``, numbered
    from 0); if none of them has the value, the mean of all their labels.
    """
    # One row of a few numbers.
    folds = (train.agg(F.max("fold")).first()[0] or 0) + 1
    sums = [F.sum("label"), F.count("label")]
    for k in range(folds):
        here = F.when(F.col("fold") == k, F.col("label"))
        sums += [F.coalesce(F.sum(here), F.lit(0.0)), F.count(here)]
    names = [f"{what}{k}" for k in ("", *range(folds)) for what in ("_sum", "_n")]
    totals = [c.alias(n) for c, n in zip(sums, names)]
    overall = train.agg(*totals).first()

    def without(k: int) -> Column:
        rest = overall["_n"] - overall[f"_n{k}"]
        others = (overall["_sum"] - overall[f"_sum{k}"]) / rest if rest else 0.0
        n = F.col("_n") - F.col(f"_n{k}")
        return F.when(n > 0, (F.col("_sum") - F.col(f"_sum{k}")) / n).otherwise(F.lit(others))

    values = unpivot_values(train, cols, ("fold", "label")).filter(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(*totals).select(
        "column_name", "value", (F.col("_sum") / F.col("_n")).alias("fare"),
        F.array(*[without(k) for k in range(folds)]).alias("other_fares"))


def apply_mean_fares(df: DataFrame, fares: DataFrame, cols: Sequence[str], fare: Column) -> DataFrame:
    """Replace every column by ``<col>_fare``, taken from its value's row of ``fares``.

    Inner joins: rows with a null or unknown value in any column are dropped.
    """
    out = df
    for c in cols:
        v = fares.filter(F.col("column_name") == c).select(F.col("value").alias("_v"), "fare", "other_fares")
        out = out.join(v, out[c] == v["_v"]).withColumn(c + FARE_SUFFIX, fare).drop("_v", "fare", "other_fares", c)
    return out


def first_failing_column(df: DataFrame, vocab: DataFrame,
                         cols: Sequence[str] = CLEAN_CATEGORICAL) -> DataFrame:
    """Per row, the first column (in encoder order) whose value is null or unseen.

    Adds ``fail_column`` and ``fail_reason`` ('null' or 'unseen'); both null
    when every category is known.  Uses left joins, one per column.
    """
    out = df
    for i, c in enumerate(cols):
        v = vocab.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v{i}"), F.lit(True).alias(f"_k{i}")
        )
        out = out.join(v, out[c] == v[f"_v{i}"], "left").drop(f"_v{i}")
    col_expr = None
    reason_expr = None
    for i, c in enumerate(cols):
        is_null = F.col(c).isNull()
        unseen = F.col(f"_k{i}").isNull()
        col_expr = (F.when if col_expr is None else col_expr.when)(is_null | unseen, F.lit(c))
        reason_expr = (F.when if reason_expr is None else reason_expr.when)(
            is_null, F.lit("null")
        ).when(unseen, F.lit("unseen"))
    return out.withColumn("fail_column", col_expr).withColumn("fail_reason", reason_expr).drop(
        *[f"_k{i}" for i in range(len(cols))]
    )


def numerics_usable(cols: Sequence[str] = CLEAN_NUMERIC) -> Column:
    """True where every numeric is non-null and not NaN (infinity is kept)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return cond


def feature_layout(sizes: DataFrame, numeric: Sequence[str] = CLEAN_NUMERIC,
                   categorical: Sequence[str] = CLEAN_CATEGORICAL) -> DataFrame:
    """Position, start offset and width of every feature in the assembled vector.

    ``sizes`` has one row per categorical column; the result has one row per
    feature, so it is ordered with a window over a table of a few rows.
    """
    spark = sizes.sparkSession
    order = spark.createDataFrame(
        [(name, i, "numeric") for i, name in enumerate(numeric)]
        + [(name, len(numeric) + i, "categorical") for i, name in enumerate(categorical)],
        "feature string, position int, kind string",
    )
    joined = order.join(sizes.withColumnRenamed("column_name", "feature"), "feature", "left")
    width = F.when(F.col("kind") == "numeric", F.lit(1)).otherwise(F.coalesce("width", F.lit(0)))
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        joined.withColumn("width", width.cast("int"))
        .withColumn("start", F.coalesce(F.sum("width").over(w), F.lit(0)).cast("int"))
        .select("feature", "position", "start", "width")
    )
