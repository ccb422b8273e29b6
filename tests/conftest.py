import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="faresight-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("faresight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def fares(spark, sf001, tmp_path_factory):
    """The smallest fare tables with two shallow candidates for each tree search."""
    base = tmp_path_factory.mktemp("fares")
    for table in ("fare_quotes_clean", "fare_quotes_raw", "fare_predictions"):
        os.symlink(os.path.join(sf001, f"{table}.parquet"), base / f"{table}.parquet")
    grid = spark.read.parquet(os.path.join(sf001, "tuning_grid.parquet")).where("model <> 'linear-regression'")
    grid = grid.withColumn("max_depth", F.col("max_depth") - 8).withColumn("max_iter", F.col("max_iter") / 5)
    grid.withColumn("max_iter", F.col("max_iter").cast("int")).toPandas().to_parquet(base / "tuning_grid.parquet")
    return str(base)
