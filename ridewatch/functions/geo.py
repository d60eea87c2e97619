"""Geographic expressions over float longitude and latitude columns.

The service area is a box around one city, cut into a grid of 250 columns and
400 rows numbered from 0 in the north-west corner. The formulas reproduce the
established ride-analytics numbers bit for bit, including two long-standing
quirks that downstream consumers depend on:

* ``cos`` is applied to the latitude in degrees as if it were radians, in the
  planar distance and in the heading. ``corrected=True`` converts to radians.
* coordinate differences are taken in float and then widened, while box and
  grid arithmetic widens each value to double first.

Null or NaN coordinates are outside the area and give null cells, distances
and headings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """The service area and its grid (degrees); defaults are the city box."""

    lon_east: float = -73.7
    lon_west: float = -74.05
    lat_north: float = 41.0
    lat_south: float = 40.5
    cell_width: float = 0.0014    # degrees of longitude per column
    cell_height: float = 0.00125  # degrees of latitude per row
    columns: int = 250
    km_per_degree: float = 110.25


CITY = Grid()


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(*cols) -> Column:
    """True when every coordinate is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        c = _c(c)
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def in_area(lon, lat, grid: Grid = CITY) -> Column:
    """Point-in-box test, edges included, comparing the float values as doubles.

    A plain conjunction of column-versus-literal comparisons: false (never
    null) for null or NaN points, and simple enough for Parquet to use the
    bounds to skip row groups.
    """
    lon_d, lat_d = _c(lon).cast("double"), _c(lat).cast("double")
    inside = (lon_d >= F.lit(grid.lon_west)) & (lon_d <= F.lit(grid.lon_east)) & \
             (lat_d >= F.lit(grid.lat_south)) & (lat_d <= F.lit(grid.lat_north))
    return valid(lon, lat) & inside


def grid_x(lon, grid: Grid = CITY) -> Column:
    return F.floor((F.lit(-grid.lon_west) - F.abs(_c(lon).cast("double"))) / F.lit(grid.cell_width))


def grid_y(lat, grid: Grid = CITY) -> Column:
    return F.floor((F.lit(grid.lat_north) - _c(lat).cast("double")) / F.lit(grid.cell_height))


def grid_cell(lon, lat, grid: Grid = CITY) -> Column:
    """Cell id ``x + columns * y``; no bounds check, null for null or NaN points."""
    # In doubles, so that an infinite coordinate gives null instead of an overflow.
    cell = (grid_x(lon, grid).cast("double") + F.lit(grid.columns) * grid_y(lat, grid).cast("double")).try_cast("int")
    return F.when(valid(lon, lat), cell)


def cell_center_lon(cell, grid: Grid = CITY) -> Column:
    x = _c(cell) % F.lit(grid.columns)
    return (-(F.lit(-grid.lon_west) - F.lit(grid.cell_width) * x - F.lit(grid.cell_width / 2))).cast("float")


def cell_center_lat(cell, grid: Grid = CITY) -> Column:
    c = _c(cell)
    x = c % F.lit(grid.columns)
    y = ((c - x) / F.lit(grid.columns)).cast("long")
    return (F.lit(grid.lat_north) - F.lit(grid.cell_height) * y - F.lit(grid.cell_height / 2)).cast("float")


def planar_distance_km(lon1, lat1, lon2, lat2, corrected: bool = False, grid: Grid = CITY) -> Column:
    """Planar distance in km: ``k * sqrt(dlat^2 + (dlon * cos(lat2))^2)``.

    Differences are float subtractions widened to double. By default ``cos``
    receives the degree value; ``corrected`` converts it to radians first.
    """
    dlat = (_c(lat1).cast("float") - _c(lat2).cast("float")).cast("double")
    dlon = (_c(lon1).cast("float") - _c(lon2).cast("float")).cast("double")
    lat2d = _c(lat2).cast("double")
    factor = F.cos(F.radians(lat2d)) if corrected else F.cos(lat2d)
    dist = F.lit(grid.km_per_degree) * F.sqrt(dlat * dlat + (dlon * factor) * (dlon * factor))
    return F.when(valid(lon1, lat1, lon2, lat2), dist)


def heading_degrees(start_lon, start_lat, end_lon, end_lat) -> Column:
    """Direction of travel in whole degrees, ``trunc(degrees(atan2(dlat, dlon * cos(lat)))) + 179``.

    ``cos`` gets the start latitude in degrees, and atan2 honours signed zeros:
    a zero-length ride (dlat = 0, dlon * cos = -0.0 at these latitudes) points
    at 180 degrees, so it gives 359.
    """
    dlat = (_c(end_lat).cast("float") - _c(start_lat).cast("float")).cast("double")
    dlon = (_c(end_lon).cast("float") - _c(start_lon).cast("float")).cast("double")
    x = dlon * F.cos(_c(start_lat).cast("double"))
    # Spark's atan2 drops the sign of zero arguments; IEEE atan2(+-0, x) is +-pi for
    # x < 0 or x = -0.0, and +-0 otherwise.
    x_negative = (x < F.lit(0.0)) | (x.cast("string") == F.lit("-0.0"))
    dlat_negative = dlat.cast("string").startswith("-")
    on_axis = F.when(x_negative, F.when(dlat_negative, F.lit(-180.0)).otherwise(F.lit(180.0))).otherwise(F.lit(0.0))
    angle = F.when(dlat == F.lit(0.0), on_axis).otherwise(F.degrees(F.atan2(dlat, x)))
    return F.when(valid(start_lon, start_lat, end_lon, end_lat), angle.cast("int") + F.lit(179))
