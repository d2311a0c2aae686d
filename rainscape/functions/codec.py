"""Quantised rain-rate storage codes.

Rain rates are stored as unsigned 16-bit codes with scale 0.01 mm/h and offset
0; the top code 65535 means missing.  Spark has no unsigned 16-bit type, so
codes travel as INT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# storage constants of the rain-rate codes: scale, offset, missing code, largest valid code
PRECIP_SCALE = 0.01
PRECIP_OFFSET = 0.0
PRECIP_MISSING = 65535
PRECIP_MAX_CODE = 65534


def _raw_code(v: Column) -> Column:
    # rint rounds half to even
    return F.rint((v - F.lit(PRECIP_OFFSET)) / F.lit(PRECIP_SCALE))


def precip_out_of_range(v: Column) -> Column:
    """True for a non-null value whose code falls outside 0..65534."""
    raw = _raw_code(v)
    return v.isNotNull() & ((raw < 0) | (raw > PRECIP_MAX_CODE) | F.isnan(raw))


def encode_precip(v: Column) -> Column:
    """Code of a rain rate; NULL and out-of-range values give 65535."""
    raw = _raw_code(v)
    ok = v.isNotNull() & (raw >= 0) & (raw <= PRECIP_MAX_CODE)
    return F.when(ok, raw.cast("int")).otherwise(F.lit(PRECIP_MISSING))


def decode_precip(code: Column) -> Column:
    """Rain rate of a code; NULL for 65535."""
    return F.when(code != PRECIP_MISSING, code * F.lit(PRECIP_SCALE) + F.lit(PRECIP_OFFSET))


def encode_mask(m: Column) -> Column:
    return m.cast("tinyint")
