"""Message-stream batch jobs and area rules against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from seismic_lake.plans import stream_batch as S
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "flatten_features": (S.flatten_features, S.FLATTEN_FEATURES_SQL),
    "malformed_feature_quarantine": (S.malformed_feature_quarantine, S.MALFORMED_FEATURE_QUARANTINE_SQL),
    "loose_number_cast": (S.loose_number_cast, S.LOOSE_NUMBER_CAST_SQL),
    "event_time_utc": (S.event_time_utc, S.EVENT_TIME_UTC_SQL),
    "revision_history": (S.revision_history, S.REVISION_HISTORY_SQL),
    "review_latency": (S.review_latency, S.REVIEW_LATENCY_SQL),
    "magnitude_revision_model": (S.magnitude_revision_model, S.MAGNITUDE_REVISION_MODEL_SQL),
    "repeat_safe_load": (S.repeat_safe_load, S.REPEAT_SAFE_LOAD_SQL),
    "area_after_of": (S.area_after_of, S.AREA_AFTER_OF_SQL),
    "area_last_comma": (S.area_last_comma, S.AREA_LAST_COMMA_SQL),
    "area_last_comma_or_unknown": (S.area_last_comma_or_unknown, S.AREA_LAST_COMMA_OR_UNKNOWN_SQL),
    "clean_area": (S.clean_area, S.CLEAN_AREA_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
