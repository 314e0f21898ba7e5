"""Tests for nearest-station search and drone proximity groups against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, rand

from lastknown.operators.groups import proximity_groups
from lastknown.operators.nearest import (
    NODE,
    candidates,
    with_cartesian_coordinates,
    nearest_within,
)
from lastknown.session import create_small_dataframe
from tests.compare import collect_sorted_rows

COLUMNS = "sensorID string, latitude double, longitude double"
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def generate_sensor_positions(prefix, seed, count, spreads_m):
    """Generate sensors clustered on the antimeridian, near the North Pole and where the largest tiles meet."""
    rng, sensors = random.Random(seed), []
    for index in range(count):
        latitude, longitude = rng.choice([(21.5, 180.0), (89.99, 10.0), (0.0, 0.0)])
        spread_deg = rng.choice(spreads_m) / METRES_PER_DEGREE
        longitude += rng.gauss(0, spread_deg) / math.cos(math.radians(latitude))
        sensors.append(
            (
                f"{prefix}{index}",
                latitude - abs(rng.gauss(0, spread_deg)),
                (longitude + 180) % 360 - 180,
            )
        )
    return sensors


def haversine_distances(origins, destinations):
    lat1, lon1 = np.radians([row[1:] for row in origins]).T[:, :, None]
    lat2, lon2 = np.radians([row[1:] for row in destinations]).T
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.minimum(1, np.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def test_finds_nearest_station_in_dense_and_sparse_regions(spark, everything_is_hot):
    drones = generate_sensor_positions("d", 1, 600, [0, 50, 3000, 12000])
    stations = generate_sensor_positions("s", 2, 500, [0, 5, 300, 2000])
    matches = nearest_within(
        create_small_dataframe(spark, drones, COLUMNS),
        create_small_dataframe(spark, stations, COLUMNS),
        5000,
    )
    matches = {row.sensorID: row for row in matches.collect()}
    assert len(matches) == len(drones)
    for (drone_id, *_), distances_m in zip(
        drones, haversine_distances(drones, stations)
    ):
        distance, station_id = min(
            zip(distances_m, (sensor_id for sensor_id, *_ in stations))
        )
        if distance <= 5000:
            assert (matches[drone_id].site.sensorID, matches[drone_id].distance_m) == (
                station_id,
                pytest.approx(distance, abs=1e-6),
            )
        else:
            assert (matches[drone_id].site, matches[drone_id].distance_m) == (
                None,
                None,
            )


def test_candidate_pairs_are_pruned_in_dense_clusters(spark):
    def generate_cluster(seed):
        coordinates = [
            (rand(seed + n) / 100).alias(name)
            for n, name in enumerate(["latitude", "longitude"])
        ]
        return with_cartesian_coordinates(
            spark.range(5000).select("id", *coordinates)
        ).withColumn(NODE, lit(0))

    candidates_df = candidates(
        generate_cluster(1),
        ["id"],
        generate_cluster(11).withColumnRenamed("id", "site"),
        5000,
    )
    assert candidates_df.count() < 5000 * 100


def test_proximity_groups_match_connected_components(spark, everything_is_hot):
    drones = generate_sensor_positions("d", 3, 1500, [0, 20, 250, 600, 30000])
    adjacency = haversine_distances(drones, drones) <= 100
    labels = np.arange(len(drones))
    while (
        (min_labels := np.where(adjacency, labels, len(drones)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    drone_ids = np.array([drone_id for drone_id, *_ in drones], object)
    members = [drone_ids[labels == label] for label in labels]
    expected = [
        (drone_id, min(group), len(group))
        for drone_id, group in zip(drone_ids, members)
    ]
    assert collect_sorted_rows(
        proximity_groups(create_small_dataframe(spark, drones, COLUMNS), 100)
    ) == collect_sorted_rows(expected)


def test_long_chain_splits_into_groups_only_at_gap(spark):
    step = 99.9 / METRES_PER_DEGREE
    chain_df = spark.range(60_000).filter("id <> 100")
    drones_df = chain_df.select(
        format_string("d%05d", "id"), col("id") * step - 20, lit(33.0)
    ).toDF("sensorID", "latitude", "longitude")
    groups_df = (
        proximity_groups(drones_df, 100).groupBy("group_id", "group_size").count()
    )
    assert collect_sorted_rows(groups_df) == [
        ("d00000", 100, 100),
        ("d00101", 59_899, 59_899),
    ]
