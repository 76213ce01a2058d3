"""Every report over the event table against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from seismic_lake.plans import analytics, gold
from tests.compare import assert_same, duck

CASES = {
    "count_by_area": (gold.count_by_area, gold.COUNT_BY_AREA_SQL),
    "avg_magnitude_by_area": (gold.avg_magnitude_by_area, gold.AVG_MAGNITUDE_BY_AREA_SQL),
    "count_by_day": (gold.count_by_day, gold.COUNT_BY_DAY_SQL),
    "count_by_day_area": (gold.count_by_day_area, gold.COUNT_BY_DAY_AREA_SQL),
    "avg_daily_count": (gold.avg_daily_count, gold.AVG_DAILY_COUNT_SQL),
    "avg_count_by_day": (gold.avg_count_by_day, gold.AVG_COUNT_BY_DAY_SQL),
    "avg_count_by_day_area": (gold.avg_count_by_day_area, gold.AVG_COUNT_BY_DAY_AREA_SQL),
    "strongest_area_last_week": (gold.strongest_area_last_week, gold.STRONGEST_AREA_LAST_WEEK_SQL),
    "events_above_magnitude": (gold.events_above_magnitude, gold.EVENTS_ABOVE_MAGNITUDE_SQL),
    "most_active_area": (gold.most_active_area, gold.MOST_ACTIVE_AREA_SQL),
    "gold_reports": (gold.gold_reports, gold.GOLD_REPORT_ROW_COUNTS_SQL),
    "latest_event_revisions": (analytics.latest_event_revisions, analytics.LATEST_EVENT_REVISIONS_SQL),
    "count_by_area_latest": (analytics.count_by_area_latest, analytics.COUNT_BY_AREA_LATEST_SQL),
    "duplicate_load_audit": (analytics.duplicate_load_audit, analytics.DUPLICATE_LOAD_AUDIT_SQL),
    "mean_daily_count_by_area": (analytics.mean_daily_count_by_area, analytics.MEAN_DAILY_COUNT_BY_AREA_SQL),
    "events_last_week": (analytics.events_last_week, analytics.EVENTS_LAST_WEEK_SQL),
    "daily_area_summary": (analytics.daily_area_summary, analytics.DAILY_AREA_SUMMARY_SQL),
    "strongest_event_per_day": (analytics.strongest_event_per_day, analytics.STRONGEST_EVENT_PER_DAY_SQL),
    "top_areas_by_count": (analytics.top_areas_by_count, analytics.TOP_AREAS_BY_COUNT_SQL),
    "strongest_area_by_week": (analytics.strongest_area_by_week, analytics.STRONGEST_AREA_BY_WEEK_SQL),
    "rolling_week_counts_by_area": (analytics.rolling_week_counts_by_area,
                                    analytics.ROLLING_WEEK_COUNTS_BY_AREA_SQL),
    "magnitude_histogram": (analytics.magnitude_histogram, analytics.MAGNITUDE_HISTOGRAM_SQL),
    "network_daily_counts": (analytics.network_daily_counts, analytics.NETWORK_DAILY_COUNTS_SQL),
    "tsunami_flagged_events": (analytics.tsunami_flagged_events, analytics.TSUNAMI_FLAGGED_EVENTS_SQL),
    "alert_level_counts": (analytics.alert_level_counts, analytics.ALERT_LEVEL_COUNTS_SQL),
    "depth_class_counts": (analytics.depth_class_counts, analytics.DEPTH_CLASS_COUNTS_SQL),
    "spatial_grid_counts": (analytics.spatial_grid_counts, analytics.SPATIAL_GRID_COUNTS_SQL),
    "felt_report_summary": (analytics.felt_report_summary, analytics.FELT_REPORT_SUMMARY_SQL),
    "top_significance_events": (analytics.top_significance_events, analytics.TOP_SIGNIFICANCE_EVENTS_SQL),
    "event_type_counts": (analytics.event_type_counts, analytics.EVENT_TYPE_COUNTS_SQL),
    "gutenberg_richter_b_value": (analytics.gutenberg_richter_b_value, analytics.GUTENBERG_RICHTER_B_VALUE_SQL),
    "magnitude_of_completeness": (analytics.magnitude_of_completeness, analytics.MAGNITUDE_OF_COMPLETENESS_SQL),
    "approx_top_areas": (analytics.approx_top_areas, analytics.APPROX_TOP_AREAS_SQL),
    "null_audit": (analytics.null_audit, analytics.NULL_AUDIT_SQL),
    "export_events_json": (analytics.export_events_json, analytics.EXPORT_EVENTS_JSON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    root = data_dir(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


def test_reports_share_one_read(spark):
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    got = gold.reports(spark, root)
    assert list(got) == list(gold.R.GOLD_REPORTS)
    for name, df in got.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "quake_events" not in plan, name
    assert_same(got["count_by_area"], duck(root), gold.COUNT_BY_AREA_SQL)
