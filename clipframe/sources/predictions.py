"""Prediction files: headed CSV, one output per run, with the columns in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clipframe.session import attempt_id

# List of complete outputs; file readers skip names that begin with an underscore.
WRITTEN = "_written"
PREDICTION_COLUMNS = ("audio_path", "language", "true_label", "predicted_label", "confidence_score")
PREDICTION_SCHEMA = StructType([
    StructField("audio_path", StringType()),
    StructField("language", StringType()),
    StructField("true_label", StringType()),
    StructField("predicted_label", StringType()),
    StructField("confidence_score", DoubleType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def write_predictions_csv(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    """Write the columns in file order with a header and no index and return the file read
    back (an empty language reads back as null).

    Every write gets a folder of its own under ``path``, and a list beside them says which ones are
    complete. Readers take the latest, so any process can replace an earlier output, nothing is deleted,
    and a write that fails leaves the output before it in force. A folder without such a list is not
    ours: writing there is an error."""
    written = f"{path}/{WRITTEN}"
    note = lambda attempt: spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(written)
    if not _exists(spark, written):
        if _exists(spark, path):
            raise FileExistsError(f"{path} already exists and is no output of predictions")
        note(None)
    attempt = attempt_id()
    csv_writer(predictions.select(*PREDICTION_COLUMNS).write).csv(f"{path}/attempt={attempt}")
    note(attempt)
    return read_predictions_csv(spark, path)


def csv_writer(writer):
    """Headed CSV that keeps values exactly (no trimming of surrounding spaces) and writes an
    empty string like a missing value."""
    return (writer.option("header", True).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete output under ``path`` by its header, with the declared column types."""
    latest = spark.read.parquet(f"{path}/{WRITTEN}").agg({"attempt": "max"}).first()[0]
    raw = spark.read.option("header", True).option("enforceSchema", False).schema(
        PREDICTION_SCHEMA).csv(f"{path}/attempt={latest}")
    return raw.select(*PREDICTION_COLUMNS)
