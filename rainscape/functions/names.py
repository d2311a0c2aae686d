"""Column expressions over scan member names and archive paths.

A scan member is named ``<product><yy><ddd><HH><MM><AA>.801``: a three-letter
product, the scan time to the minute (two-digit year from 2000, day of year,
hour, minute) and a two-letter availability code.  A minute ending in 2 or 7
stands for the half minute after it (``..02`` is ``:02:30``), which puts the
scans on a 150-second grid.

Everything is built from JVM-side functions with ``try_cast`` so that garbled
names give NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact form of a scan member name: product, yyDDDHHMM, availability, suffix.
SCAN_NAME_PATTERN = r"^[A-Z]{3}[0-9]{9}[A-Z]{2}\.801$"


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def date_from_yyddd(yy: Column, ddd: Column) -> Column:
    """Date of a two-digit year (2000-2099) and a day of year; NULL when invalid."""
    year = (yy.try_cast("int") + F.lit(2000))
    doy = ddd.try_cast("int")
    valid = doy.isNotNull() & year.isNotNull() & (doy >= 1) & (
        doy <= F.when(_is_leap(year), 366).otherwise(365)
    )
    return F.when(valid, F.date_add(F.make_date(year, F.lit(1), F.lit(1)), doy - 1))


def time_from_digits(digits: Column) -> Column:
    """Scan time of nine digits ``yyDDDHHMM``, +30 s for minutes ending in 2 or 7.

    NULL when the text is not nine digits forming a valid time (day beyond the
    year's length, hour above 23, minute above 59).
    """
    ok_digits = digits.rlike(r"^[0-9]{9}$")
    day = date_from_yyddd(F.substring(digits, 1, 2), F.substring(digits, 3, 3))
    hh = F.substring(digits, 6, 2).try_cast("int")
    mm = F.substring(digits, 8, 2).try_cast("int")
    half = F.when(F.substring(digits, 9, 1).isin("2", "7"), 30).otherwise(0)
    valid = ok_digits & day.isNotNull() & (hh <= 23) & (mm <= 59)
    start = day.cast("timestamp_ntz")
    return F.when(
        valid,
        start + F.make_dt_interval(F.lit(0), hh, mm, half.cast("decimal(18,6)")),
    )


def scan_time(member: Column) -> Column:
    """Scan time coded in characters 4-12 of a member name."""
    return time_from_digits(F.substring(member, 4, 9))


def scan_product(member: Column) -> Column:
    return F.substring(member, 1, 3)


def scan_availability(member: Column) -> Column:
    """Characters 13-14 of the name; NULL when the name is shorter than 14."""
    return F.when(F.length(member) >= 14, F.substring(member, 13, 2))


def is_scan_member(member: Column) -> Column:
    """Member is a scan file (``.801``), whatever the rest of its name."""
    return member.endswith(".801")


def archive_file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def archive_day(path: Column) -> Column:
    """Date coded ``yyddd`` in an archive's file name (five digits before ``.zip``)."""
    digits = F.regexp_extract(archive_file_name(path), r"^[A-Z]{3}([0-9]{5})\.zip\z", 1)
    return F.when(
        digits != "",
        date_from_yyddd(F.substring(digits, 1, 2), F.substring(digits, 3, 3)),
    )


def yyddd(day: Column) -> Column:
    """Two-digit year and three-digit day of year of a date, e.g. ``21172``."""
    return F.concat(F.date_format(day, "yy"), F.lpad(F.dayofyear(day).cast("string"), 3, "0"))


def archive_path(product: Column, day: Column) -> Column:
    """Expected landing path ``<yyyy>/<yyddd>/<product><yyddd>.zip`` of a product day."""
    code = yyddd(day)
    return F.concat(F.date_format(day, "yyyy"), F.lit("/"), code, F.lit("/"), product, code, F.lit(".zip"))


def radar_letters(names: Column) -> Column:
    """Number of ASCII letters in a radar list: how many radars were merged."""
    return F.length(F.regexp_replace(F.coalesce(names, F.lit("")), "[^a-zA-Z]", "")).cast("int")
