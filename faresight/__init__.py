"""faresight: fare regression on Spark.

Parse raw or clean fare tables into features with native column expressions,
split them reproducibly, encode categories with distributed vocabularies, tune
Spark ML regressors, and report predictions and error metrics as DataFrames,
in batch or as Structured Streaming jobs.
"""

__version__ = "0.1.0"
