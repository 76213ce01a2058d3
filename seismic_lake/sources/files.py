"""Writers and readers for JSON lines and Parquet folders under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps keep microseconds and their offset in JSON text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as one JSON object per line."""
    (df.write.mode("overwrite")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "true")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines under ``path`` with an explicit schema; malformed lines raise."""
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("allowNonNumericNumbers", "true")
            .json(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` to a Parquet folder."""
    df.write.mode(mode).parquet(path)
