"""Queries over the clean fares: splits, folds, category profiles and encoding.

The training part is the keyed split (bucket < 80) unless a query says
otherwise, so every result here is independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import encoding as E
from faresight.operators import splitting as S
from faresight.operators.models import FareEncoder
from faresight.operators.ranking import number_within
from faresight.sources import tables
from faresight.sources.clean_fares import clean_training_table

KEY = "row_id"


def clean_fare_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Every clean fare with ``label`` (price as double) in place of the price."""
    return clean_training_table(tables.clean_fares(spark, base))


def keyed_train_test_split(spark: SparkSession, base: str, train_percent: int = 80) -> DataFrame:
    """row_id, its key bucket and its part ('train' when bucket < train_percent)."""
    df = tables.clean_fares(spark, base)
    b = S.keyed_bucket(KEY)
    return df.select(KEY, b.alias("bucket"), S.keyed_part(b, train_percent).alias("part"))


def random_train_test_split(spark: SparkSession, base: str, weights=(0.8, 0.2),
                            seed: int = 42) -> DataFrame:
    """row_id and part from a seeded random split (depends on partitioning)."""
    df = tables.clean_fares(spark, base).select(KEY)
    train, test = S.random_split(df, weights, seed)
    return train.withColumn("part", F.lit(S.TRAIN)).unionByName(
        test.withColumn("part", F.lit(S.TEST))
    )


def _keyed_parts(spark: SparkSession, base: str, train_percent: int = 80):
    df = clean_fare_training_table(spark, base)
    return S.keyed_split(df, KEY, train_percent)


def keyed_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training rows (bucket < 80) of the clean fares, with label."""
    return _keyed_parts(spark, base)[0]


def sample_preview(spark: SparkSession, base: str, train_fraction: float = 0.01,
                   test_fraction: float = 0.1, n: int = 2, seed: int | None = None) -> DataFrame:
    """Up to n sampled rows of each keyed part, tagged with the part."""
    train, test = _keyed_parts(spark, base)
    a = S.sample_preview(train, train_fraction, n, seed).withColumn("part", F.lit(S.TRAIN))
    b = S.sample_preview(test, test_fraction, n, seed).withColumn("part", F.lit(S.TEST))
    both = a.unionByName(b)
    return both.select("part", *[c for c in both.columns if c != "part"])


def keyed_fold_assignment(spark: SparkSession, base: str, num_folds: int = 3) -> DataFrame:
    """row_id and fold (bucket mod num_folds) of every training row."""
    b = S.keyed_bucket(KEY)
    return (
        tables.clean_fares(spark, base)
        .filter(b < 80)
        .select(KEY, S.fold_of(b, num_folds).alias("fold"))
    )


def keyed_holdout_split(spark: SparkSession, base: str, train_ratio: float = 0.8) -> DataFrame:
    """row_id and role ('fit' or 'validation') of every training row."""
    b = S.keyed_bucket(KEY)
    return (
        tables.clean_fares(spark, base)
        .filter(b < 80)
        .select(KEY, S.holdout_role(b, 80, train_ratio).alias("role"))
    )


def category_domain(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values per categorical column, null included as a value."""
    df = tables.clean_fares(spark, base)
    return E.unpivot_values(df, E.CLEAN_CATEGORICAL).distinct()


def category_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Count per categorical value, ranked as the encoder orders; nulls counted apart."""
    df = tables.clean_fares(spark, base)
    counts = E.unpivot_values(df, E.CLEAN_CATEGORICAL).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    values = number_within(counts.filter(F.col("value").isNotNull()), "column_name",
                           E.frequency_order(), name="rank")
    nulls = counts.filter(F.col("value").isNull()).withColumn("rank", F.lit(None).cast("int"))
    return values.unionByName(nulls).select("column_name", "value", "rows", "rank")


def approx_distinct_categories(spark: SparkSession, base: str, log_size: int = 12) -> DataFrame:
    """Estimated distinct non-null values per categorical column, in one pass.

    A theta sketch keeps the 2**log_size smallest hashes of each column: it is
    exact up to that many values and has a standard error of about 1.6% beyond.
    It skips empty text, so every value gets a character in front.
    """
    df = tables.clean_fares(spark, base)
    counts = [F.struct(F.lit(c).alias("column_name"),
                       F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), c), log_size)), F.lit(0)).cast(
                           "bigint").alias("distinct_estimate")) for c in E.CLEAN_CATEGORICAL]
    return df.agg(F.array(*counts).alias("counts")).selectExpr("inline(counts)")


def category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Chained vocabularies learned from the training rows."""
    return E.learn_vocabulary(keyed_training_rows(spark, base), E.CLEAN_CATEGORICAL)


def _training_encoder(spark: SparkSession, base: str) -> tuple[FareEncoder, DataFrame]:
    train = keyed_training_rows(spark, base)
    return FareEncoder.fit(train), train


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """row_id and the eight vocabulary indices of every fully known training row."""
    enc, train = _training_encoder(spark, base)
    return enc.index(train).select(KEY, *[E.index_col(c) for c in E.CLEAN_CATEGORICAL])


def one_hot_slots(spark: SparkSession, base: str) -> DataFrame:
    """Sparse one-hot entries (row_id, column, slot, block width, 1.0) of training rows."""
    enc, train = _training_encoder(spark, base)
    indexed = enc.index(train)
    pairs = ", ".join(
        f"'{c}', CAST(`{E.index_col(c)}` AS INT), {int(enc.sizes[c])}" for c in E.CLEAN_CATEGORICAL
    )
    return indexed.selectExpr(
        KEY, f"stack({len(E.CLEAN_CATEGORICAL)}, {pairs}) AS (column_name, slot, width)"
    ).select(KEY, "column_name", "slot", F.col("width").cast("int").alias("width"),
             F.lit(1.0).alias("value"))


def feature_vector_layout(spark: SparkSession, base: str) -> DataFrame:
    """Position, start and width of each feature of the assembled vector."""
    vocab = category_vocabulary(spark, base)
    return E.feature_layout(E.vocabulary_sizes(vocab))


def assembled_feature_triples(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero (row_id, slot, value) entries of each usable training row's vector."""
    enc, train = _training_encoder(spark, base)
    rows = enc.encode(train)
    starts = {}
    offset = len(E.CLEAN_NUMERIC)
    for c in E.CLEAN_CATEGORICAL:
        starts[c] = offset
        offset += enc.sizes[c]
    entries = [
        f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(E.CLEAN_NUMERIC)
    ] + [
        f"CAST(`{E.index_col(c)}` AS INT) + {starts[c]}, 1.0D" for c in E.CLEAN_CATEGORICAL
    ]
    n = len(entries)
    return (
        rows.selectExpr(KEY, f"stack({n}, {', '.join(entries)}) AS (slot, value)")
        .filter(F.col("value") != 0)
        .select(KEY, F.col("slot").cast("int"), F.col("value").cast("double"))
    )


def fit_fare_encoder(spark: SparkSession, base: str) -> DataFrame:
    """Test rows the training-only encoder keeps, with label and indices."""
    train, test = _keyed_parts(spark, base)
    enc = FareEncoder.fit(train)
    return enc.encode(test).select(KEY, "label", *[E.index_col(c) for c in E.CLEAN_CATEGORICAL])


def per_fold_vocabularies(spark: SparkSession, base: str, num_folds: int = 3) -> DataFrame:
    """One chained vocabulary per fold, learned from the other folds, in one job."""
    train = keyed_training_rows(spark, base)
    fold = S.fold_of(S.keyed_bucket(KEY), num_folds)
    # Each training row belongs to the fit part of every fold but its own.
    fit_of = F.filter(F.sequence(F.lit(0), F.lit(num_folds - 1)), lambda f: f != fold)
    exploded = train.withColumn("fold", F.explode(fit_of)).withColumn("fold", F.col("fold").cast("int"))
    vocab = E.learn_vocabulary(exploded, E.CLEAN_CATEGORICAL, group=("fold",))
    return vocab.select("fold", "column_name", "value", "rows", "idx")


def unseen_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Test rows dropped by the encoder, charged to their first null or unseen column."""
    train, test = _keyed_parts(spark, base)
    enc = FareEncoder.fit(train)
    tagged = E.first_failing_column(test, enc.vocabulary)
    return (
        tagged.filter(F.col("fail_column").isNotNull())
        .groupBy(F.col("fail_column").alias("column_name"), F.col("fail_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def scored_row_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Every test row as scored, dropped for a category, or dropped for a numeric."""
    train, test = _keyed_parts(spark, base)
    enc = FareEncoder.fit(train)
    tagged = E.first_failing_column(test, enc.vocabulary)
    outcome = (
        F.when(F.col("fail_column").isNotNull(), F.lit("category"))
        .when(~E.numerics_usable(E.CLEAN_NUMERIC), F.lit("numeric"))
        .otherwise(F.lit("scored"))
    )
    counts = tagged.agg(
        *[F.count_if(outcome == o).alias(o) for o in ("scored", "category", "numeric")]
    )
    return counts.selectExpr(
        "stack(3, 'scored', scored, 'category', category, 'numeric', numeric) AS (outcome, rows)"
    )


# DuckDB SQL stating the results of the queries above, over views named after the
# tables; the tests compare each query with it.
_CATS = E.CLEAN_CATEGORICAL
_BUCKET_SQL = ("CAST(((row_id % 1000003) * (row_id % 1000003) * 43 + (row_id % 1000003) * 611953 + 42)"
               " % 1000033 % 100 AS INTEGER)")
_TRAIN_CTE = f"tr AS (SELECT *, CAST(price AS DOUBLE) AS label FROM fare_quotes_clean WHERE {_BUCKET_SQL} < 80)"
_TEST_CTE = f"te AS (SELECT *, CAST(price AS DOUBLE) AS label FROM fare_quotes_clean WHERE {_BUCKET_SQL} >= 80)"


def _chained_union_sql(src: str, extra: str = "") -> str:
    parts = []
    for i, c in enumerate(_CATS):
        cond = " AND ".join([f"{p} IS NOT NULL" for p in _CATS[: i + 1]])
        parts.append(f"SELECT {extra}'{c}' AS column_name, {c} AS value FROM {src} WHERE {cond}")
    return " UNION ALL ".join(parts)


def _vocab_sql(src: str, group: str = "") -> str:
    extra = f"{group}, " if group else ""
    part = f"{group}, column_name" if group else "column_name"
    return f"""
SELECT {extra}column_name, value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY {part} ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
FROM ({_chained_union_sql(src, extra)}) GROUP BY {extra}column_name, value"""


_VOCAB_CTE = f"v AS ({_vocab_sql('tr')})"
_ALL_KNOWN = " AND ".join(f"{c} IS NOT NULL" for c in _CATS)


def _indexed_sql(src: str) -> str:
    joins = " ".join(
        f"JOIN (SELECT value AS v_{c}, CAST(idx AS DOUBLE) AS {c}Ind FROM v WHERE column_name = '{c}') "
        f"j_{c} ON {src}.{c} = j_{c}.v_{c}" for c in _CATS
    )
    return f"SELECT {src}.*, {', '.join(c + 'Ind' for c in _CATS)} FROM {src} {joins}"


_WIDTH_CTE = "w AS (SELECT column_name, count(*) AS width FROM v GROUP BY column_name)"
_IND_COLS = ", ".join(c + "Ind" for c in _CATS)

CLEAN_FARE_TRAINING_TABLE_SQL = """
SELECT row_id, airline, flight, source_city, departure_time, stops, arrival_time, destination_city,
       class, duration, days_left, CAST(price AS DOUBLE) AS label FROM fare_quotes_clean"""
KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, {_BUCKET_SQL} AS bucket, CASE WHEN {_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS part
FROM fare_quotes_clean"""
KEYED_FOLD_ASSIGNMENT_SQL = f"""
SELECT row_id, CAST({_BUCKET_SQL} % 3 AS INTEGER) AS fold FROM fare_quotes_clean WHERE {_BUCKET_SQL} < 80"""
KEYED_HOLDOUT_SPLIT_SQL = f"""
SELECT row_id, CASE WHEN {_BUCKET_SQL} < 64 THEN 'fit' ELSE 'validation' END AS role
FROM fare_quotes_clean WHERE {_BUCKET_SQL} < 80"""
CATEGORY_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM fare_quotes_clean" for c in _CATS
)
CATEGORY_FREQUENCIES_SQL = f"""
WITH u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM fare_quotes_clean" for c in _CATS)}),
c AS (SELECT column_name, value, count(*) AS rows FROM u GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(CASE WHEN value IS NOT NULL THEN row_number() OVER (
         PARTITION BY column_name, value IS NULL ORDER BY rows DESC, value) - 1 END AS INTEGER) AS rank
FROM c"""
CATEGORY_VOCABULARY_SQL = f"WITH {_TRAIN_CTE} {_vocab_sql('tr')}"
INDEX_CATEGORIES_SQL = f"""
WITH {_TRAIN_CTE}, {_VOCAB_CTE}
SELECT row_id, {_IND_COLS} FROM ({_indexed_sql('tr')})"""
ONE_HOT_SLOTS_SQL = f"""
WITH {_TRAIN_CTE}, {_VOCAB_CTE}, {_WIDTH_CTE}, i AS ({_indexed_sql('tr')}),
s AS ({" UNION ALL ".join(f"SELECT row_id, '{c}' AS column_name, CAST({c}Ind AS INTEGER) AS slot FROM i" for c in _CATS)})
SELECT row_id, s.column_name, slot, CAST(width AS INTEGER) AS width, 1.0 AS value
FROM s JOIN w ON s.column_name = w.column_name"""
_LAYOUT_CTE = f"""
o AS ({" UNION ALL ".join(
    [f"SELECT '{c}' AS feature, {i} AS position" for i, c in enumerate(E.CLEAN_NUMERIC)]
    + [f"SELECT '{c}', {len(E.CLEAN_NUMERIC) + i}" for i, c in enumerate(_CATS)])}),
l AS (SELECT feature, CAST(position AS INTEGER) AS position,
             CAST(CASE WHEN position < {len(E.CLEAN_NUMERIC)} THEN 1 ELSE COALESCE(width, 0) END AS INTEGER) AS width
      FROM o LEFT JOIN w ON o.feature = w.column_name),
lay AS (SELECT feature, position,
               CAST(COALESCE(sum(width) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start,
               width FROM l)"""
FEATURE_VECTOR_LAYOUT_SQL = f"WITH {_TRAIN_CTE}, {_VOCAB_CTE}, {_WIDTH_CTE}, {_LAYOUT_CTE.strip()} SELECT * FROM lay"
ASSEMBLED_FEATURE_TRIPLES_SQL = f"""
WITH {_TRAIN_CTE}, {_VOCAB_CTE}, {_WIDTH_CTE}, {_LAYOUT_CTE.strip()},
i AS (SELECT * FROM ({_indexed_sql('tr')})
      WHERE duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL),
e AS ({" UNION ALL ".join(
    [f"SELECT row_id, {j} AS slot, CAST({c} AS DOUBLE) AS value FROM i" for j, c in enumerate(E.CLEAN_NUMERIC)]
    + [f"SELECT row_id, CAST({c}Ind AS INTEGER) + (SELECT start FROM lay WHERE feature = '{c}'), 1.0 FROM i" for c in _CATS])})
SELECT row_id, CAST(slot AS INTEGER) AS slot, value FROM e WHERE value <> 0"""
FIT_FARE_ENCODER_SQL = f"""
WITH {_TRAIN_CTE}, {_TEST_CTE}, {_VOCAB_CTE}
SELECT row_id, label, {_IND_COLS} FROM ({_indexed_sql('te')})
WHERE duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL"""
PER_FOLD_VOCABULARIES_SQL = f"""
WITH {_TRAIN_CTE},
fx AS (SELECT f.fold, tr.* FROM tr JOIN (SELECT 0 AS fold UNION ALL SELECT 1 UNION ALL SELECT 2) f
       ON f.fold <> {_BUCKET_SQL} % 3)
SELECT CAST(fold AS INTEGER) AS fold, column_name, value, rows, idx FROM ({_vocab_sql('fx', 'fold')})"""


def _first_fail_sql() -> str:
    joins = " ".join(
        f"LEFT JOIN (SELECT value AS k_{c} FROM v WHERE column_name = '{c}') j_{c} ON te.{c} = j_{c}.k_{c}"
        for c in _CATS
    )
    col = " ".join(f"WHEN te.{c} IS NULL OR k_{c} IS NULL THEN '{c}'" for c in _CATS)
    reason = " ".join(f"WHEN te.{c} IS NULL THEN 'null' WHEN k_{c} IS NULL THEN 'unseen'" for c in _CATS)
    return (f"SELECT te.*, CASE {col} END AS fail_column, CASE {reason} END AS fail_reason "
            f"FROM te {joins}")


UNSEEN_CATEGORY_REPORT_SQL = f"""
WITH {_TRAIN_CTE}, {_TEST_CTE}, {_VOCAB_CTE}, t AS ({_first_fail_sql()})
SELECT fail_column AS column_name, fail_reason AS reason, count(*) AS rows
FROM t WHERE fail_column IS NOT NULL GROUP BY 1, 2"""
SCORED_ROW_ACCOUNTING_SQL = f"""
WITH {_TRAIN_CTE}, {_TEST_CTE}, {_VOCAB_CTE}, t AS ({_first_fail_sql()}),
o AS (SELECT CASE WHEN fail_column IS NOT NULL THEN 'category'
                  WHEN duration IS NULL OR isnan(duration) OR days_left IS NULL THEN 'numeric'
                  ELSE 'scored' END AS outcome FROM t)
SELECT k.outcome, count(o.outcome) AS rows
FROM (SELECT 'scored' AS outcome UNION ALL SELECT 'category' UNION ALL SELECT 'numeric') k
LEFT JOIN o ON k.outcome = o.outcome GROUP BY k.outcome"""

ORACLE_SQL = {
    "clean_fare_training_table": CLEAN_FARE_TRAINING_TABLE_SQL,
    "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT_SQL,
    "keyed_fold_assignment": KEYED_FOLD_ASSIGNMENT_SQL,
    "keyed_holdout_split": KEYED_HOLDOUT_SPLIT_SQL,
    "category_domain": CATEGORY_DOMAIN_SQL,
    "category_frequencies": CATEGORY_FREQUENCIES_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "index_categories": INDEX_CATEGORIES_SQL,
    "one_hot_slots": ONE_HOT_SLOTS_SQL,
    "feature_vector_layout": FEATURE_VECTOR_LAYOUT_SQL,
    "assembled_feature_triples": ASSEMBLED_FEATURE_TRIPLES_SQL,
    "fit_fare_encoder": FIT_FARE_ENCODER_SQL,
    "per_fold_vocabularies": PER_FOLD_VOCABULARIES_SQL,
    "unseen_category_report": UNSEEN_CATEGORY_REPORT_SQL,
    "scored_row_accounting": SCORED_ROW_ACCOUNTING_SQL,
}
