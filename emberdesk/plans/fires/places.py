"""Spatial queries on hotspot detections against user-defined zones and protected sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberdesk.functions.geometry import MICRODEGREES_PER_DEGREE
from emberdesk.operators.nearest import nearest_points
from emberdesk.operators.polygons import points_in_polygons
from emberdesk.operators.skew import ensure_parallelism
from emberdesk.plans.fires.detections import plane_position


def hotspots_in_zones(hotspots: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate detections by zone and year using a point-in-polygon join.

    Zones can be any simple polygons and may overlap. ``corners`` is an array of (``lon``,
    ``lat``) vertices, used at a precision of six decimal places. The remaining columns identify
    the zone and come first in the output. Detections on a zone's boundary count as inside.
    """
    vertices = F.transform(
        "corners",
        lambda vertex: F.struct(*plane_position(vertex["lon"], vertex["lat"])),
    )
    polygons = zones.select(
        F.struct(*zones.drop("corners").columns).alias("zone"),
        vertices.alias("corners"),
    )
    points = ensure_parallelism(hotspots).select(
        *plane_position(F.col("lon"), F.col("lat")), "data"
    )
    return (
        points_in_polygons(points, polygons)
        .groupBy("zone", F.year("data").alias("year"))
        .agg(
            F.count("*").alias("detections"),
            F.min("data").alias("first_at"),
            F.max("data").alias("last_at"),
        )
        .select("zone.*", "year", "detections", "first_at", "last_at")
    )


def nearest_hotspots_to_sites(
    hotspots: DataFrame, sites: DataFrame, *, per_site: int = 10
) -> DataFrame:
    """Return the ``per_site`` nearest detections to each site, with no time or distance limit.

    Ties are broken by lowest id. A site's ``lat`` and ``lon`` are used at a precision of six
    decimal places. The remaining columns identify the site and come first in the output.
    """
    lon, lat = F.col("lon"), F.col("lat")
    site_points = sites.dropna(subset=["lat", "lon"]).select(
        F.struct(*sites.drop("lat", "lon").columns).alias("site"),
        *plane_position(lon, lat, prefix="site_"),
    )
    hotspot_points = hotspots.select("id", "data", *plane_position(lon, lat))
    distance_degrees = F.col("distance") / MICRODEGREES_PER_DEGREE
    return nearest_points(site_points, hotspot_points, per_site).select(
        "site.*", "position", "id", "data", distance_degrees.alias("distance_degrees")
    )
