"""From a table of documents to packed training tokens, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of all tables.  Between stages the documents are written as Parquet, so a stage
can be repeated by itself.  Run it with ``corpus_pipeline.run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_lake.llm import jobs
from seismic_lake.sources.tables import materialize, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject."""
    return jobs.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jobs.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return jobs.uncontaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that bring forms, languages and sources to their target weights."""
    return jobs.mixed_documents(docs).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of the documents, as each document's place in them."""
    return jobs.packed_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
