"""Jobs from CSV files, studies over time and data size, and streams that watch a model; small searches."""

import math
import os

import pytest
from pyspark.sql import functions as F
from faresight.plans import clean_fares
from faresight.streaming import queries as streams

FAMILIES = ("random-forest-trees", "gradient-boosted-trees")
HEADER = ("Airline,Date_of_Journey,Source,Destination,Route,Dep_Time,Arrival_Time,Duration,"
          "Total_Stops,Additional_Info,Price\n")


@pytest.fixture(scope="module")
def quotes_csv(tmp_path_factory):
    """200 readable quotes and 4 that are not, made up for the test; one note has quotes and a line break."""
    path = tmp_path_factory.mktemp("csv") / "quotes.csv"
    with open(path, "w") as f:
        f.write(HEADER)
        for i in range(200):
            note = '"Say ""no""\nmeal, please "' if i % 2 else "No info"
            f.write(f"Fenair,{1 + i % 28}/06/2019,Quillport,Tarnholm,QLP → TRN,1{i % 10}:10,15:00,{1 + i % 9}h 50m,1 stop,{note},{3000 + 10 * i}\n")
        for route, duration, stops, price in (("", "2h", "1 stop", 5), ("A → B", "2h50m", "1 stop", 5), ("A → B", "2h", "5 stops", 5), ("A → B", "2h", "1 stop", "N/A")):
            f.write(f"Fenair,1/06/2019,Quillport,Tarnholm,{route},11:10,15:00,{duration},{stops},No info,{price}\n")
    return str(path)


def test_distinct_counts_include_empty_text(spark, tmp_path):
    values = {"flight": ["", "x", "y", None], "class": ["", "", None, None]}
    rows = [{"row_id": i, **{c: v[i] for c, v in values.items()}} for i in range(4)]
    fares = spark.createDataFrame(rows, "row_id long, flight string, class string")
    for c in ("airline", "source_city", "departure_time", "stops", "arrival_time", "destination_city"):
        fares = fares.withColumn(c, F.lit("one"))
    fares.write.parquet(str(tmp_path / "fare_quotes_clean.parquet"))
    got = {r["column_name"]: r["distinct_estimate"] for r in clean_fares.approx_distinct_categories(spark, str(tmp_path)).collect()}
    assert (got["flight"], got["class"], got["stops"]) == (3, 1, 1)
