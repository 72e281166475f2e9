"""Every job other than model training runs on tables with no rows."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lakemill.plans import passengers, sales, sensors, streams, uploads

JOBS = [
    sales.sales_load, sales.sales_rejected_lines, sales.sales_incremental_load, sales.monthly_trend,
    sales.top_products_per_category, sales.reconcile_targets, sales.reconcile_gaps,
    sales.region_category_monthly_revenue, sales.derive_monthly_targets, sales.sales_constraint_check,
    sales.sales_precision_check,
    sales.seed_order_lines, sales.seed_shoppers,
    sensors.reading_scores, sensors.late_readings, sensors.anomaly_summary, sensors.device_report,
    sensors.late_delay_histogram, sensors.worst_outliers, sensors.arrival_preview, sensors.device_series,
    sensors.fault_detection_check, sensors.sensor_anomaly_report, sensors.device_hourly_series, sensors.device_silences,
    passengers.passenger_missing_profile, passengers.age_median_pivot, passengers.embarked_mode,
    passengers.passenger_features, passengers.age_imputation_histogram, passengers.feature_correlation_matrix,
    passengers.passenger_split, passengers.passenger_folds, passengers.survival_baseline_accuracy,
    passengers.scoring_request_validation, passengers.scoring_drift,
    uploads.csv_to_jsonl, uploads.object_event_records, uploads.header_normalisation, uploads.csv_typed_scan,
    uploads.ingest_manifest, uploads.object_inventory, uploads.event_replay_versions,
    streams.csv_ingest_stream, streams.late_readings_stream, streams.device_baselines_stream,
]


@pytest.fixture(scope="module")
def empty_dir(sf0001):
    folder = tempfile.mkdtemp(prefix="lakemill-empty-")
    for path in glob.glob(os.path.join(sf0001, "*.parquet")):
        pq.write_table(pq.read_table(path).slice(0, 0), os.path.join(folder, os.path.basename(path)))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is passengers.feature_correlation_matrix:
        assert len(rows) == 100 and all(r.corr is None for r in rows)
    elif job is sales.derive_monthly_targets:
        assert len(rows) == 2
    elif job in (sales.reconcile_gaps, sensors.anomaly_summary, passengers.survival_baseline_accuracy):
        assert len(rows) == 1
    elif job is passengers.scoring_drift:
        assert len(rows) == 6 and all(r.distance is None and r.passengers == 0 for r in rows)
