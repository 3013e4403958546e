"""Geospatial expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName, as_column

# All distances assume a spherical Earth with this radius.
EARTH_RADIUS_M = 6_373_000.0

_Z_ORDER_BITS = 20


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are in range. Returns false for NaN and null for null."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def distance_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance in metres: 0 for identical points, finite for antipodes."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def segment_distance_m(
    point: tuple[str, str], start: tuple[str, str], end: tuple[str, str]
) -> Column:
    """Return point-to-segment distance in metres, using a planar projection centred on the point.

    Each argument is a (lat, lon) pair of column names. A zero-length segment is treated as a point.
    """
    lat, lon = map(F.col, point)

    def project(position: tuple[str, str]) -> tuple[Column, Column]:
        east_rad = F.radians(F.col(position[1]) - lon) * F.cos(F.radians(lat))
        return EARTH_RADIUS_M * east_rad, EARTH_RADIUS_M * F.radians(
            F.col(position[0]) - lat
        )

    (x1, y1), (x2, y2) = project(start), project(end)
    dx, dy = x2 - x1, y2 - y1
    fraction = F.try_divide(-(x1 * dx + y1 * dy), dx * dx + dy * dy)
    clamped_fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x1 + clamped_fraction * dx, y1 + clamped_fraction * dy)


def cartesian_m(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    lat, lon = F.radians(lat), F.radians(lon)
    axis_distance = EARTH_RADIUS_M * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_M * F.sin(lat),
    )


def z_order(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return a position's Z-order (Morton) code. Sorting by it preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor(fraction * (2**_Z_ORDER_BITS - 1))), 4, 10).cast(
            "long"
        )

    lat_bits = spread_bits((as_column(lat) + 180) / 360)
    lon_bits = spread_bits((as_column(lon) + 180) / 360)
    return 2 * lat_bits + lon_bits
