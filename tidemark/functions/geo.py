"""Point normalisation: degrees or Web Mercator metres to latitude and longitude."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.values import as_double, is_number

# Half the Web Mercator world width in metres, the sphere constant the feeds use.
MERCATOR_HALF_WIDTH = 20037508.34


def mercator_lon(x: Column) -> Column:
    return F.lit(180.0) * x / F.lit(MERCATOR_HALF_WIDTH)


def mercator_lat(y: Column) -> Column:
    return (F.lit(180.0 / math.pi)
            * (F.lit(2.0) * F.atan(F.exp(F.lit(math.pi) * y / F.lit(MERCATOR_HALF_WIDTH)))
               - F.lit(math.pi / 2.0)))


def point_columns(geometry: Column) -> dict[str, Column]:
    """lat, lon, units and raw x, y for a geometry variant.

    Both parts must be JSON numbers; numeric strings and booleans are
    rejected. Magnitude alone decides the unit: within +-180 / +-90 the
    point is taken as degrees, otherwise as metres.
    """
    xv = F.try_variant_get(geometry, "$.x", "variant")
    yv = F.try_variant_get(geometry, "$.y", "variant")
    ok = is_number(xv) & is_number(yv)
    x = as_double(xv)
    y = as_double(yv)
    degrees = (F.abs(x) <= 180) & (F.abs(y) <= 90)
    lat = F.when(ok, F.when(degrees, y).otherwise(mercator_lat(y)))
    lon = F.when(ok, F.when(degrees, x).otherwise(mercator_lon(x)))
    units = F.when(ok, F.when(degrees, F.lit("degrees")).otherwise(F.lit("metres")))
    return {"lat": lat, "lon": lon, "units": units,
            "x": F.when(ok, x), "y": F.when(ok, y)}
