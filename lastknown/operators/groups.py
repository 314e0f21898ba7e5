"""Group sensors into connected components by proximity.

Space is divided into grid cells small enough that all sensors in a cell are linked. Components are then computed on
the graph of cells, whose degree is bounded regardless of how many sensors share a location.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)

from lastknown.functions import sphere
from lastknown.functions.columns import SENSOR_ID
from lastknown.functions.sphere import AXES, EARTH_RADIUS_M, DISTANCE_TOLERANCE_M, point
from lastknown.operators.nearest import (
    LATITUDE,
    LONGITUDE,
    NODE,
    candidates,
    grid_cell,
    with_cartesian_coordinates,
    explode_to_grid_cells,
)
from lastknown.operators.skew import find_hot_keys, salted_join
from lastknown.session import checkpoint_dataframe, get_shuffle_partitions

# A cell ID packs its three grid indexes into this many bits each.
INDEX_BITS = 21

# Components are computed within tiles of 2**8 cells per side, then in progressively larger tiles, and finally globally.
TILE_BITS = (8, 12, 15, INDEX_BITS)
BUNDLES_PER_TASK = 8


def proximity_groups(table: DataFrame, link_distance_m: float) -> DataFrame:
    """Return each sensor that has a valid position, with its group's lowest sensor ID and size.

    Sensors at most ``link_distance_m`` apart are linked.
    """
    cell_size = (sphere.chord_m(link_distance_m) - DISTANCE_TOLERANCE_M) / math.sqrt(3)
    if cell_size * 2**INDEX_BITS <= 2 * EARTH_RADIUS_M:
        raise ValueError("the link distance must be at least 11 metres")
    x, y, z = (
        floor((coordinate + EARTH_RADIUS_M) / cell_size) for coordinate in point()
    )
    cell = shiftleft(x, 2 * INDEX_BITS) + shiftleft(y, INDEX_BITS) + z
    sensors = checkpoint_dataframe(
        with_cartesian_coordinates(
            table.select(SENSOR_ID, LATITUDE, LONGITUDE)
        ).withColumn("cell", cell)
    )
    cells = checkpoint_dataframe(
        sensors.groupBy("cell").agg(
            F.min(SENSOR_ID).alias("group_id"),
            count("*").alias("group_size"),
            *sphere.bounding_box(),
        )
    )
    hot_cells = find_hot_keys(sensors, ["cell"])
    links = _find_cell_links(sensors, cells, hot_cells, link_distance_m)
    members = _with_roots(cells.select("cell", "group_id", "group_size"), links)
    groups = members.groupBy("root").agg(
        F.min("group_id").alias("group_id"), F.sum("group_size").alias("group_size")
    )
    cell_groups = salted_join(
        members.select("cell", "root"), groups, ["root"], ["cell"]
    )
    sensor_groups = salted_join(
        sensors, cell_groups, ["cell"], [SENSOR_ID], hot=hot_cells
    )
    return sensor_groups.select(SENSOR_ID, "group_id", "group_size")


def _find_cell_links(
    sensors: DataFrame, cells: DataFrame, hot_cells: list[int], link_distance_m: float
) -> DataFrame:
    """Return the linked (``cell``, ``other_cell``) pairs.

    Most pairs are resolved by comparing their bounding boxes or one member of each cell. The rest need a
    nearest-neighbour search from the sensors of the smaller cell against those of the larger one.
    """
    chord = sphere.chord_m(link_distance_m)
    search_radius = chord + DISTANCE_TOLERANCE_M
    low, high, other_low, other_high = map(
        point, ("low_", "high_", "other_low_", "other_high_")
    )
    other_cells = cells.toDF(*(f"other_{name}" for name in cells.columns))
    pairs = checkpoint_dataframe(
        explode_to_grid_cells(cells, low, high, 2 * search_radius, 8 * search_radius)
        .join(
            other_cells.withColumn("_grid", grid_cell(other_low, 8 * search_radius)),
            "_grid",
        )
        .filter(array("group_size", "cell") < array("other_group_size", "other_cell"))
        .filter(sphere.box_distance(low, high, other_low, other_high) <= search_radius)
        .withColumn(
            "is_sure",
            sphere.euclidean_distance(point("member_"), point("other_member_"))
            < chord - DISTANCE_TOLERANCE_M,
        )
        .select("cell", "other_cell", "is_sure", *other_low, *other_high)
    )

    locations = sensors.select("cell", LATITUDE, LONGITUDE, *AXES).distinct()
    probes = (
        salted_join(
            locations, pairs.filter(~col("is_sure")), ["cell"], AXES, hot=hot_cells
        )
        .filter(
            sphere.box_distance(point(), point(), other_low, other_high)
            <= search_radius
        )
        .select(*locations.columns, "other_cell", col("other_cell").alias(NODE))
    )
    sites = locations.withColumn(NODE, col("cell")).withColumnRenamed("cell", "site")
    matches = candidates(
        checkpoint_dataframe(probes),
        ["cell", "other_cell", LATITUDE, LONGITUDE],
        sites,
        link_distance_m,
    )
    return (
        pairs.filter("is_sure")
        .select("cell", "other_cell")
        .union(matches.select("cell", "site").distinct())
    )


def _with_roots(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``root`` column with the lowest cell ID in each cell's connected component.

    Each pass computes the components within every tile and relabels their cells with the root. Only cross-tile links
    reach the next pass, so geometry bounds the work per task, and long chains need no extra passes.
    """
    cells = cells.withColumn("root", col("cell"))
    for tile_bits in TILE_BITS:
        links = checkpoint_dataframe(links)
        if links.isEmpty():
            break
        tile = _tile(col("cell"), tile_bits)
        other_tile = _tile(col("other_cell"), tile_bits)
        # Most tiles have only a few links, so hash them into buckets to batch the Python UDF calls.
        bucket = pmod(
            xxhash64(tile),
            lit(BUNDLES_PER_TASK * get_shuffle_partitions(links.sparkSession)),
        )
        local_links = links.filter(tile == other_tile).withColumn("bundle", bucket)
        roots = checkpoint_dataframe(
            local_links.groupBy("bundle").applyInArrow(
                _local_components, "_from bigint, _to bigint"
            )
        )
        cells = _relabel(cells, "root", roots)
        links = _relabel(
            _relabel(links.filter(tile != other_tile), "cell", roots),
            "other_cell",
            roots,
        ).distinct()
    return checkpoint_dataframe(cells)


def _tile(cell: Column, tile_bits: int) -> Column:
    axis_mask = (1 << INDEX_BITS) - (1 << tile_bits)
    return cell.bitwiseAND(
        sum(axis_mask << (axis * INDEX_BITS) for axis in range(len(AXES)))
    )


def _relabel(df: DataFrame, label_col: str, roots: DataFrame) -> DataFrame:
    root_mapping = roots.withColumnRenamed("_from", label_col)
    return (
        df.join(root_mapping, label_col, "left")
        .withColumn(label_col, coalesce("_to", label_col))
        .drop("_to")
    )


def _local_components(links: pa.Table) -> pa.Table:
    """Map each linked cell to the lowest cell ID in its component, using union-find with path compression."""
    cells, endpoints = np.unique(
        [links["cell"].to_numpy(), links["other_cell"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(cells))
    while (
        (endpoint_roots := parent[endpoints.reshape(2, -1)])[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(parent, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.table({"_from": cells, "_to": cells[parent]})
