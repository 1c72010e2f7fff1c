"""Polygon helpers: GeoJSON rings and the even-odd point-in-polygon test.

Both are higher-order built-in expressions over the vertex arrays, evaluated
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _feature_collection(ring: Column) -> Column:
    geometry = F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"))
    return F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), F.array(feature).alias("features")))


def polygon_geojson(lons: Column, lats: Column) -> Column:
    """GeoJSON FeatureCollection of one polygon, its ring closed by repeating the first vertex.

    The first vertex is appended even when the ring is already closed.  NULL
    when the lists differ in length or are empty.
    """
    pairs = F.zip_with(lons, lats, lambda x, y: F.array(x, y))
    ring = F.concat(pairs, F.slice(pairs, 1, 1))
    ok = (F.size(lons) == F.size(lats)) & (F.size(lons) >= 1)
    return F.when(ok, _feature_collection(ring))


def box_geojson(lon_min: Column, lat_min: Column, lon_max: Column, lat_max: Column) -> Column:
    """GeoJSON FeatureCollection of a closed lon/lat rectangle, starting at its north-west corner."""
    ring = F.array(F.array(lon_min, lat_max), F.array(lon_max, lat_max), F.array(lon_max, lat_min),
                   F.array(lon_min, lat_min), F.array(lon_min, lat_max))
    return _feature_collection(ring)


def inside_polygon(px: Column, py: Column, lons: Column, lats: Column) -> Column:
    """Even-odd rule: the point (px, py) lies inside the ring given by the vertex lists.

    The ring joins the vertices in order and back to the first; a repeated
    closing vertex adds a zero-length edge that never crosses.
    """
    n = F.size(lons)

    def crosses(acc: Column, i: Column) -> Column:
        j = F.when(i == 0, n - 1).otherwise(i - 1)
        xi, yi = F.element_at(lons, i + 1), F.element_at(lats, i + 1)
        xj, yj = F.element_at(lons, j + 1), F.element_at(lats, j + 1)
        straddles = (yi > py) != (yj > py)
        x_cross = (xj - xi) * (py - yi) / F.when(yj != yi, yj - yi) + xi
        hit = straddles & F.coalesce(px < x_cross, F.lit(False))
        return acc != hit

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), crosses)
