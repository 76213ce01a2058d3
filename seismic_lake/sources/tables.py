"""Read the project's tables and find the shared folder for job output.

Tables are Parquet datasets named ``<root>/<name>.parquet``; any filesystem
Spark can read works as the root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seismic_lake.schemas import FEATURE_MESSAGE_SCHEMA, FEED_DOCUMENT_SCHEMA, FEED_SOURCE_SCHEMA

# Declared schemas for the input tables whose layout the jobs depend on.
_DECLARED = {
    "feed_documents": FEED_DOCUMENT_SCHEMA,
    "feed_sources": FEED_SOURCE_SCHEMA,
    "quake_features": FEATURE_MESSAGE_SCHEMA,
}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` over all cores when it arrives in fewer partitions.

    A reply body is parsed whole in one task, so a few large files would
    leave most cores idle; inputs already split wider are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; raises if it cannot be read."""
    path = table_path(root, name)
    schema = _DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan(spark: SparkSession, source: str, fmt: str | None = None, **options: str) -> DataFrame:
    """Read a whole table: a catalog name, or a path in ``fmt`` (Parquet by default).

    A name without a slash is looked up in the session catalog unless ``fmt``
    is given; the read fails loudly when the table cannot be read.
    """
    if fmt is None and "/" not in source:
        return spark.table(source)
    return spark.read.format(fmt or "parquet").options(**options).load(source)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``, else from the SparkContext's
    checkpoint folder.  There is no fallback to a machine-local folder: a
    session without either setting raises.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/seismic_lake/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan once (an
    unpersisted reliable checkpoint computes it twice) and leaves file
    statistics the optimizer can size joins by.
    """
    path = f"{run_dir(df.sparkSession, 'stages')}/{label}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
