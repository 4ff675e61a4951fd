"""Geohash cells and the service area, as plain column arithmetic.

A geohash of precision ``p`` interleaves ``5p`` bits, longitude first, from
the bisection of longitude over [-180, 180] and latitude over [-90, 90], and
writes each group of five bits as a base-32 character.  Bisection with
"value >= midpoint gives 1" equals the leading bits of
``floor((value - low) / (high - low) * 2^n)``, so each cell is computed with
scaling, shifts and masks inside generated code, with no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.parse import lenient_double

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

# Service area of the geocoder, in degrees (inclusive bounds).
MIN_LONGITUDE, MAX_LONGITUDE = 73.0, 135.0
MIN_LATITUDE, MAX_LATITUDE = 3.0, 54.0


def _scaled(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    raw = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(top)).cast("long")


def _bit_widths(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


def cell_indices(lat: Column, lon: Column, precision: int = 8) -> tuple[Column, Column]:
    """Integer cell indices ``(x, y)``: longitude and latitude scaled to the cell grid."""
    lon_bits, lat_bits = _bit_widths(precision)
    return _scaled(lon, -180.0, 360.0, lon_bits), _scaled(lat, -90.0, 180.0, lat_bits)


def geohash_of_indices(x: Column, y: Column, precision: int = 8) -> Column:
    """Base-32 geohash text of cell indices from :func:`cell_indices`.

    ``x`` and ``y`` are read many times, so pass plain column references to
    values computed in an earlier projection.
    """
    lon_bits, lat_bits = _bit_widths(precision)
    chars = []
    for c in range(precision):
        value = F.lit(0).cast("long")
        for i in range(5):
            k = 5 * c + i  # position in the interleaved bit string, 0 = most significant
            src, width = (x, lon_bits) if k % 2 == 0 else (y, lat_bits)
            bit = F.shiftright(src, width - 1 - k // 2).bitwiseAND(F.lit(1))
            value = value + F.shiftleft(bit, 4 - i)
        chars.append(F.substring(F.lit(BASE32), (value + 1).cast("int"), 1))
    return F.concat(*chars)


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """Standard base-32 geohash of ``(lat, lon)`` with ``precision`` characters."""
    x, y = cell_indices(lat, lon, precision)
    return geohash_of_indices(x, y, precision)


def parsed_coordinates(long_col: Column, lat_col: Column) -> tuple[Column, Column]:
    """Longitude and latitude strings read as lenient doubles."""
    return lenient_double(long_col), lenient_double(lat_col)


def in_service_area(lon: Column, lat: Column) -> Column:
    """Inside the geocoder's service area (inclusive bounds)."""
    return lon.between(MIN_LONGITUDE, MAX_LONGITUDE) & lat.between(MIN_LATITUDE, MAX_LATITUDE)
