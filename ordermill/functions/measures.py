"""Column expressions for monetary amounts and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(22,2)"
EARTH_RADIUS_KM = 6371.0


def sum_amount(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal; null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast the amount to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def convert_to_usd(amount: Column | str, brl_per_usd: Column | str) -> Column:
    """Convert BRL to USD, rounded to cents (HALF_UP); null if the rate is null or zero."""
    return F.round(F.try_divide(amount, brl_per_usd), 2).try_cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def great_circle_km(origin: str, destination: str) -> Column:
    """Return the haversine distance in km between two `latitude`/`longitude` structs (degrees)."""
    lat_a, lat_b = (F.radians(f"{point}.latitude") for point in (origin, destination))
    lng_a, lng_b = (F.radians(f"{point}.longitude") for point in (origin, destination))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    # Floating-point error can push the haversine slightly outside [0, 1].
    angle = F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return 2 * EARTH_RADIUS_KM * angle
