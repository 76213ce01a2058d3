"""Jobs over the networks' own reports of shared events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_lake.operators import networks as N
from seismic_lake.sources.tables import read_table


def merge_network_reports(spark: SparkSession, root: str) -> DataFrame:
    """One catalog entry per event from the networks' separate reports of it."""
    return N.merge_network_reports(read_table(spark, root, "network_reports"))


def network_magnitude_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each network's magnitudes lie from the reference network's for the same events."""
    return N.network_magnitude_bias(read_table(spark, root, "network_reports"))


# Reference SQL (DuckDB dialect).

NETWORK_MAGNITUDE_BIAS_SQL = """
WITH latest AS (
  SELECT * FROM network_reports
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, report_id DESC) = 1),
pairs AS (
  SELECT a.net, a.magType, a.mag::DOUBLE - b.mag::DOUBLE AS difference
  FROM latest a JOIN latest b ON b.net = 'gs' AND a.net <> 'gs'
   AND (list_contains(string_split(a.ids, ','), b.id) OR list_contains(string_split(b.ids, ','), a.id))
  WHERE a.mag IS NOT NULL AND b.mag IS NOT NULL)
SELECT net, magType, count(*)::BIGINT AS pairs, avg(difference) AS mean_difference FROM pairs GROUP BY ALL
"""
