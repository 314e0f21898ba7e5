"""Exact geospatial nearest-neighbour search that stays efficient for densely clustered points.

A fixed grid would compare every probe (query point) in a dense cell with every site in it. Instead, dense cells are
recursively split into smaller bounding boxes, and each probe prunes the boxes that cannot contain its nearest site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lastknown.functions import sphere
from lastknown.functions.columns import SENSOR_ID
from lastknown.functions.sphere import AXES, DISTANCE_TOLERANCE_M, point
from lastknown.operators.skew import salted_join
from lastknown.session import checkpoint_dataframe, union_by_name

LATITUDE = "latitude"
LONGITUDE = "longitude"
NODE = "_node"
DISTANCE = "distance_m"

# A node with more sites than this is split into up to SPLITS_PER_AXIS ** 3 child nodes.
LEAF_SITES = 64
SPLITS_PER_AXIS = 4


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Return the rows with a valid latitude and longitude."""
    return df.filter(sphere.is_valid_position(col(LATITUDE), col(LONGITUDE)))


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Drop invalid positions, canonicalize longitudes, and add Cartesian coordinates."""
    latitude = col(LATITUDE)
    longitude = col(LONGITUDE)
    valid_df = filter_valid_positions(df).withColumn(
        LONGITUDE, sphere.canonical_longitude(latitude, longitude)
    )
    return valid_df.withColumns(sphere.to_cartesian(latitude, longitude))


def explode_to_grid_cells(
    df: DataFrame,
    low: sphere.Point,
    high: sphere.Point,
    margin: float,
    cell_size: float,
) -> DataFrame:
    """Explode each row into one row per grid cell within ``margin`` of its bounding box, keyed by ``_grid``."""
    for axis, start, end in zip(AXES, low, high):
        indexes = sequence(
            floor((start - margin) / cell_size), floor((end + margin) / cell_size)
        )
        df = df.withColumn(f"_grid_{axis}", explode(indexes))
    return df.withColumn("_grid", xxhash64(*point("_grid_"))).drop(*point("_grid_"))


def grid_cell(coordinates: sphere.Point, cell_size: float) -> Column:
    """Return a point's grid cell key, using the same hash as ``explode_to_grid_cells``."""
    return xxhash64(*(floor(coordinate / cell_size) for coordinate in coordinates))


def nearest_within(sensors: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Find the nearest ``site`` within the radius, and its ``distance_m``, for each sensor with a valid position.

    ``site`` is the matching row of ``sites`` as a struct. Both are null if no site is in range. Ties go to the lowest ID.
    """
    site_struct = struct(
        SENSOR_ID,
        *(
            name
            for name in sites.columns
            if name not in (SENSOR_ID, LATITUDE, LONGITUDE)
        ),
    )
    search_radius = sphere.chord_m(radius_m) + DISTANCE_TOLERANCE_M
    cell_size = 4 * search_radius
    unique_sites = (
        with_cartesian_coordinates(sites)
        .groupBy(LATITUDE, LONGITUDE, *AXES)
        .agg(min_by(site_struct, SENSOR_ID).alias("site"))
        .withColumn(NODE, grid_cell(point(), cell_size))
    )
    probes = checkpoint_dataframe(
        with_cartesian_coordinates(sensors.select(SENSOR_ID, LATITUDE, LONGITUDE))
    )
    probe_cells = explode_to_grid_cells(
        probes, point(), point(), search_radius, cell_size
    ).withColumnRenamed("_grid", NODE)
    matches = candidates(
        probe_cells, [SENSOR_ID], checkpoint_dataframe(unique_sites), radius_m
    )
    sort_key = when(col(DISTANCE).isNotNull(), struct(DISTANCE, col("site")[SENSOR_ID]))
    return (
        union_by_name([matches, probes.select(SENSOR_ID)])
        .groupBy(SENSOR_ID)
        .agg(min_by("site", sort_key).alias("site"), F.min(DISTANCE).alias(DISTANCE))
    )


def candidates(
    probes: DataFrame, probe_keys: Sequence[str], sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return candidate sites within the radius of each probe, including all the nearest ones in its searched nodes.

    Both inputs need coordinates and a ``_node``. Sites must have distinct positions and their attributes in ``site``.
    The result has the ``probe_keys`` columns, ``site`` and ``distance_m``.
    """
    probes = probes.withColumn(
        "_reach", lit(sphere.chord_m(radius_m) + DISTANCE_TOLERANCE_M)
    )
    matches = []
    while not (
        oversized_nodes := checkpoint_dataframe(_find_oversized_nodes(sites))
    ).isEmpty():
        sites = checkpoint_dataframe(_with_child_node(sites, oversized_nodes))
        matches.append(
            _compute_leaf_distances(
                probes, probe_keys, sites.filter(col("_child").isNull())
            )
        )
        sites = sites.filter(col("_child").isNotNull())
        probes = checkpoint_dataframe(_descend(probes, probe_keys, sites))
        sites = sites.drop(NODE).withColumnRenamed("_child", NODE)
    return union_by_name(
        [*matches, _compute_leaf_distances(probes, probe_keys, sites)]
    ).filter(col(DISTANCE) <= radius_m)


def _find_oversized_nodes(sites: DataFrame) -> DataFrame:
    extent = greatest(*(high - low for low, high in zip(point("low_"), point("high_"))))
    return (
        sites.groupBy(NODE)
        .agg(count("*").alias("sites"), *sphere.bounding_box())
        .filter((col("sites") > LEAF_SITES) & (extent > 0))
        .select(NODE, *point("low_"), extent.alias("extent"))
    )


def _with_child_node(sites: DataFrame, oversized_nodes: DataFrame) -> DataFrame:
    """Add each site's child node as ``_child``, or null if its node does not need splitting."""
    indexes = [
        floor((coord - low) / col("extent") * SPLITS_PER_AXIS)
        for coord, low in zip(point(), point("low_"))
    ]
    child = xxhash64(
        NODE, *(least(index, lit(SPLITS_PER_AXIS - 1)) for index in indexes)
    )
    joined = salted_join(sites, oversized_nodes, [NODE], AXES, "left")
    return joined.select(
        *sites.columns, when(col("extent").isNotNull(), child).alias("_child")
    )


def _descend(
    probes: DataFrame, probe_keys: Sequence[str], sites: DataFrame
) -> DataFrame:
    """Move each probe to the child nodes, pruning those further away than the nearest site seen so far."""
    boxes = sites.groupBy(NODE, "_child").agg(*sphere.bounding_box())
    children = boxes.groupBy(NODE).agg(
        collect_list(struct(*boxes.drop(NODE).columns)).alias("_children")
    )

    def distance_upper_bound(box: Column) -> Column:
        return (
            sphere.euclidean_distance(point(), point("member_", box))
            + DISTANCE_TOLERANCE_M
        )

    box = col("_box")
    is_in_range = col("_to_box") <= col("_reach")
    return (
        salted_join(probes, children, [NODE], probe_keys)
        .withColumn(
            "_reach",
            least("_reach", array_min(transform("_children", distance_upper_bound))),
        )
        .withColumn("_box", explode("_children"))
        .withColumn(
            "_to_box",
            sphere.box_distance(
                point(), point(), point("low_", box), point("high_", box)
            ),
        )
        .withColumn(NODE, box["_child"])
        .filter(is_in_range)
        .withColumn("_reach", F.min("_reach").over(Window.partitionBy(*probe_keys)))
        .filter(is_in_range)
        .select(*probes.columns)
    )


def _compute_leaf_distances(
    probes: DataFrame, probe_keys: Sequence[str], leaves: DataFrame
) -> DataFrame:
    sites = leaves.select(
        NODE,
        "site",
        col(LATITUDE).alias("_latitude"),
        col(LONGITUDE).alias("_longitude"),
    )
    distance = sphere.great_circle_m(
        col(LATITUDE), col(LONGITUDE), col("_latitude"), col("_longitude")
    )
    return salted_join(probes, sites, [NODE], probe_keys).select(
        *probe_keys, "site", distance.alias(DISTANCE)
    )
