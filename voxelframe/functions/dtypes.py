"""Element types of a volume and the column expressions that depend on them.

A volume's logical type lives in its descriptor (``data_type``); voxel values are
carried as ``v double`` plus ``iv bigint`` (the exact integer, or for ``uint64`` the
two's-complement bit pattern).  The expressions here turn a ``data_type`` column
into ranges, rounding and range checks so that one Spark job can serve datasets of
different types at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DType:
    name: str
    numpy: str  # numpy dtype code
    width: int  # bytes per value
    is_int: bool
    signed: bool
    lo: float  # default conversion range, lower end
    hi: float  # default conversion range, upper end
    ilo: int | None = None  # exact integer range
    ihi: int | None = None


# The ten element types with their default conversion ranges: integer types use
# their full value range, float types the unit interval.
DTYPES: dict[str, DType] = {
    "uint8": DType("uint8", "u1", 1, True, False, 0, 255, 0, 255),
    "int8": DType("int8", "i1", 1, True, True, -128, 127, -128, 127),
    "uint16": DType("uint16", "u2", 2, True, False, 0, 65535, 0, 65535),
    "int16": DType("int16", "i2", 2, True, True, -32768, 32767, -32768, 32767),
    "uint32": DType("uint32", "u4", 4, True, False, 0, 4294967295, 0, 4294967295),
    "int32": DType("int32", "i4", 4, True, True, -2147483648, 2147483647, -2147483648, 2147483647),
    "uint64": DType("uint64", "u8", 8, True, False, 0, 18446744073709551615, 0, 18446744073709551615),
    "int64": DType("int64", "i8", 8, True, True, -9223372036854775808, 9223372036854775807,
                   -9223372036854775808, 9223372036854775807),
    "float32": DType("float32", "f4", 4, False, True, 0.0, 1.0),
    "float64": DType("float64", "f8", 8, False, True, 0.0, 1.0),
}

INT_TYPES = [n for n, d in DTYPES.items() if d.is_int]
FLOAT_TYPES = ["float32", "float64"]
WIDE_INT_TYPES = ["uint64", "int64"]  # not exactly representable as double
LABEL_TYPES = ["uint32", "uint64"]


def np_dtype(name: str, big_endian: bool = True) -> np.dtype:
    return np.dtype(DTYPES[name].numpy).newbyteorder(">" if big_endian else "<")


def _case(dtype_col: Column, values: dict[str, object], default=None) -> Column:
    expr = None
    for name, val in values.items():
        lit = F.lit(val)
        expr = F.when(dtype_col == name, lit) if expr is None else expr.when(dtype_col == name, lit)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def range_lo(dtype_col: Column) -> Column:
    """Default range's lower end as a double."""
    return _case(dtype_col, {n: float(d.lo) for n, d in DTYPES.items()})


def range_hi(dtype_col: Column) -> Column:
    """Default range's upper end as a double."""
    return _case(dtype_col, {n: float(d.hi) for n, d in DTYPES.items()})


def byte_width(dtype_col: Column) -> Column:
    return _case(dtype_col, {n: d.width for n, d in DTYPES.items()})


def is_int(dtype_col: Column) -> Column:
    return dtype_col.isin(INT_TYPES)


def is_float(dtype_col: Column) -> Column:
    return dtype_col.isin(FLOAT_TYPES)


def round_half_away(x: Column) -> Column:
    """Round a double half away from zero (Spark's ``round`` on doubles does this)."""
    return F.round(x, 0)


def store_as(x: Column, dtype_col: Column, ends: tuple[Column, Column] | None = None) -> Column:
    """Value of a real ``x`` once stored in ``dtype_col``: integers rounded half away
    from zero and saturated at the type's range, float32 rounded to single precision.
    NaN stays NaN for float types and becomes 0 for integer types. ``ends`` are the type's
    range, if columns hold it already."""
    lo, hi = ends or (range_lo(dtype_col), range_hi(dtype_col))
    r = round_half_away(x)
    as_int = F.when(F.isnan(x), F.lit(0.0)).otherwise(F.least(F.greatest(r, lo), hi))
    return (
        F.when(dtype_col == "float32", x.cast("float").cast("double"))
        .when(dtype_col == "float64", x)
        .otherwise(as_int)
    )


def fits_exact(v: Column, dtype_col: Column) -> Column:
    """True when a double value is representable in the type: integral and in range
    for integer types; anything (NaN included) for float32 and float64."""
    lo = range_lo(dtype_col)
    hi = range_hi(dtype_col)
    integral = (~F.isnan(v)) & (F.floor(v) == v) & (v >= lo) & (v <= hi)
    # As doubles, the ends of the 64-bit types round up to the first value out of range.
    integral = integral & ~((dtype_col == "uint64") & (v >= 2.0**64)) & ~((dtype_col == "int64") & (v >= 2.0**63))
    return F.when(is_int(dtype_col), integral).otherwise(F.lit(True))


TWO_64 = 18446744073709551616


def exact_value(iv: Column, dtype_col: Column) -> Column:
    """The exact integer as ``decimal(20,0)`` from the carried ``iv`` bits."""
    dec = iv.cast("decimal(20,0)")
    return F.when(
        (dtype_col == "uint64") & (iv < 0), dec + F.expr(f"CAST('{TWO_64}' AS DECIMAL(21,0))")
    ).otherwise(dec).cast("decimal(20,0)")


def unsigned_order_key(iv: Column, dtype_col: Column) -> Column:
    """A signed long that sorts like the unsigned value (flips the sign bit for uint64)."""
    return F.when(dtype_col == "uint64", iv.bitwiseXOR(F.lit(-9223372036854775808))).otherwise(iv)


def iv_from_double(v: Column, dtype_col: Column) -> Column:
    """Integer bits for a double value already known to be integral and in range. The upper
    ends of the 64-bit types have no exact double; their neighbours above stand for them."""
    return F.when(
        is_int(dtype_col),
        F.when((dtype_col == "int64") & (v >= F.lit(2.0**63)), F.lit((1 << 63) - 1))
        .when(v >= F.lit(2.0**64), F.lit(-1).cast("long"))
        .when(v >= F.lit(2.0**63), (v - F.lit(2.0**64)).cast("long"))
        .otherwise(v.cast("long")),
    )
