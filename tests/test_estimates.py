"""Tests that sketches stay within their error bounds and models beat their baselines on held-out records."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, desc, when

from lastknown.models.alarm_risk import predict_alarms
from lastknown.models.nowcast import nowcast_temperatures
from lastknown.models.regions import fit_regions
from lastknown.plans import load_sql_definitions
from lastknown.session import create_small_dataframe
from lastknown.sources.dataset import CARGO, WEATHER, Dataset

ALL_LOGS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS type, appended_at::DATE AS day, sensorid, log_offset, log_partition, appended_at, sent_at"
    f" FROM {name}"
    for name in ("drone_locations", "weather_readings", "cargo_telemetry")
)


def assert_clusters_converged(result_df, positions, num_clusters):
    rows = result_df.collect()
    lat, lon = np.radians([positions[row.sensorID] for row in rows]).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    cluster_ids = np.array([row.cluster_no for row in rows])
    assigned_centroids = np.array([row[2:] for row in rows])
    assert len(rows) == len(positions)
    assert set(cluster_ids) == set(range(num_clusters))
    for cluster_id in range(num_clusters):
        (centroid,) = np.unique(assigned_centroids[cluster_ids == cluster_id], axis=0)
        assert (
            np.linalg.norm(points[cluster_ids == cluster_id].mean(axis=0) - centroid)
            <= 1e-3
        )
        assert (
            np.linalg.norm(points - assigned_centroids, axis=1)
            <= np.linalg.norm(points - centroid, axis=1) + 1e-6
        ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


@pytest.mark.parametrize(("places", "regions"), [(3, 3), (13, 12)])
def test_no_region_is_empty_when_most_drones_share_a_position(
    spark, folder, places, regions
):
    positions = {
        f"d{index}": (float(min(index, places - 1)) ** 1.5, 0.0) for index in range(300)
    }
    rows = [(sensor_id, *position) for sensor_id, position in positions.items()]
    df = create_small_dataframe(
        spark, rows, "sensorID string, latitude double, longitude double"
    )
    assert_clusters_converged(fit_regions(df, 12, folder), positions, regions)
    assert spark.read.parquet((folder / "centres").path).count() == regions


def test_nowcast_beats_forward_fill_without_target_leakage(spark, folder, sample_data):
    log_df = Dataset(spark, sample_data).read(WEATHER)
    result_df = nowcast_temperatures(log_df, date(2025, 3, 22), folder)
    predictions = result_df.toPandas()
    metrics = {
        f"{name}_mae": (predictions[name] - predictions.temperature).abs().mean()
        for name in ("estimate", "carried")
    }
    assert metrics["estimate_mae"] < 0.4 * metrics["carried_mae"]
    assert folder.read_json("metrics.json") == pytest.approx(metrics)
    assert LinearRegressionModel.load((folder / "model").path).numFeatures == 3

    last_row = (
        log_df.join(result_df, ["log_partition", "log_offset"], "left_semi")
        .orderBy(desc("appended_at"))
        .first()
    )
    is_last = (col("log_partition") == last_row.log_partition) & (
        col("log_offset") == last_row.log_offset
    )
    perturbed_df = log_df.withColumn(
        "temperature", when(is_last, -59.0).otherwise(col("temperature"))
    )
    rerun_df = nowcast_temperatures(perturbed_df, date(2025, 3, 22), folder / "again")
    assert rerun_df.where(is_last).first().estimate == pytest.approx(
        result_df.where(is_last).first().estimate
    )


def test_alarm_risk_ranks_alarms_above_non_alarms(spark, folder, sample_data):
    predictions = predict_alarms(
        Dataset(spark, sample_data).read(CARGO), date(2025, 3, 22), folder
    ).toPandas()
    margins = (
        predictions.risk[predictions.alarm].to_numpy()[:, None]
        - predictions.risk[~predictions.alarm].to_numpy()
    )
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc > 0.75
    assert folder.read_json("metrics.json") == {"roc_area": pytest.approx(roc_auc)}
    assert LogisticRegressionModel.load((folder / "model").path).numFeatures == 4


def test_models_fall_back_to_priors_without_training_data(spark, folder, awkward_data):
    dataset = Dataset(spark, awkward_data)
    risks_df = predict_alarms(dataset.read(CARGO), date(2000, 1, 1), folder / "risk")
    assert all(row.risk == pytest.approx(0.5) for row in risks_df.collect())
    estimates_df = nowcast_temperatures(
        dataset.read(WEATHER), date(2000, 1, 1), folder / "nowcast"
    )
    assert all(math.isfinite(row.estimate) for row in estimates_df.collect())
