"""Column expressions for coordinates, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_coordinate(text: Column | str) -> Column:
    """Parse a decimal number, ignoring padding. "48,5", "NaN" and "48.5d" return null; the range is not validated."""
    return F.when(F.rlike(text, F.lit(_DECIMAL_NUMBER)), F.trim(text).cast("double"))


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), a common placeholder for unknown. Never returns null."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def grid_cell(degrees: Column, decimals: int) -> Column:
    """Return a coordinate's grid cell index, rounding half to even. Uses a double so extreme values cannot overflow."""
    return (
        F.rint(degrees * 10**decimals) + 0.0
    )  # Adding zero normalizes -0.0 to 0.0, so both have the same hash.


def haversine_distance_metres(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance with the haversine formula. Returns null if any coordinate is null."""
    # Subtracting nearby values in degrees is exact. Converting to radians first adds rounding error that can break ties.
    sin_half_dlat = F.sin(F.radians(F.try_subtract(lat_b, lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.try_subtract(lon_b, lon_a)) / 2)
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2)
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(sin_half_dlon, 2)
    )
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.asin(F.lit(1.0))) * (2 * EARTH_RADIUS_METRES)
