"""Physical plans: one shuffle for the latest-row rule, pruned scans, no Python evaluation in
the core jobs, and no nested-loop or cartesian joins anywhere."""

import os
import re

import pytest

from compare import explain_text
from dimflow.operators.dedup import latest_per_key
from dimflow.plans import dimension, station, vehicle

PURE_REPORTS = [
    (station, n) for n in (
        "station_csv_rows", "station_ingest_date_parts", "station_file_layouts", "station_mapping_conflicts",
        "station_sap_shared", "station_mapping_history", "station_mapping_changes", "station_file_arrival_lag",
        "station_duplicate_records", "station_key_whitespace_variants", "station_distinct_pairs_approx",
    )
] + [
    (vehicle, n) for n in (
        "vehicle_conformed_rows", "vehicle_landing_history", "vehicle_registration_conflicts", "vehicle_chassis_conflicts",
        "vehicle_key_collisions", "vehicle_key_whitespace_variants", "vehicle_hot_keys", "vehicle_hot_keys_approx",
        "vehicle_distinct_keys_monthly_approx", "vehicle_odometer_quantiles_approx", "vehicle_drop_daily_profile",
        "vehicle_column_profile", "vehicle_same_day_ties", "vehicle_stale_resends",
    )
] + [
    (dimension, n) for n in (
        "vehicle_scd_close_changed", "vehicle_scd_type1_overwrite", "vehicle_scd_unseen_versions",
        "vehicle_dimension_snapshot_diff", "vehicle_overwrite_audit", "vehicle_merge_classification",
        "vehicle_stage_load_profile", "vehicle_staging_duplicate_keys", "vehicle_orphan_keys", "vehicle_current_view",
        "vehicle_dimension_as_of", "vehicle_version_counts", "vehicle_version_changes", "vehicle_fleet_by_company",
        "vehicle_lease_contract_shared", "vehicle_odometer_anomalies", "vehicle_floored_versions",
        "vehicle_dimension_integrity", "vehicle_validity_gaps", "vehicle_history_backfill",
    )
]


@pytest.mark.parametrize("module,name", PURE_REPORTS, ids=[n for _, n in PURE_REPORTS])
def test_no_nested_loop_or_cartesian_join(spark, data_root, module, name):
    plan = explain_text(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("module,name", [p for p in PURE_REPORTS if p[1] != "vehicle_hot_keys_approx"],
                         ids=[n for _, n in PURE_REPORTS if n != "vehicle_hot_keys_approx"])
def test_no_python_evaluation(spark, data_root, module, name):
    plan = explain_text(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_latest_row_rule_shuffles_once_with_partial_limit(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = explain_text(vehicle.latest_vehicle_rows(vehicle.conform_vehicles(vehicle.vehicle_landing(spark, d))), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_scans_read_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = explain_text(vehicle.vehicle_registration_conflicts(spark, d))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"companyId", "code", "registrationNumber"}


def test_load_filter_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = explain_text(dimension.vehicle_scd_unseen_versions(spark, d))
    assert "PushedFilters: [IsNotNull(load_seq), EqualTo(load_seq,1)]" in plan
