"""Time-axis operators: duplicate scans, the regular 2.5-minute axis, periods,
strict selection and gap runs.

All of them work on the small per-scan (frame) table, keyed by product and
time, never on pixel rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
DEFAULT_STEP_SECONDS = 150


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def step_number(ts: Column, step_seconds: int = DEFAULT_STEP_SECONDS) -> Column:
    """Index of the step holding ``ts``, counted from 1970-01-01 (zone-free)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.floor((days * DAY_SECONDS + seconds_of_day(ts)) / F.lit(step_seconds))


def microseconds(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a zone-free time, whatever the session's time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint") % 1_000_000
    return (days * DAY_SECONDS + seconds_of_day(ts)) * 1_000_000 + fraction


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a zone-free time (``date_trunc`` would follow the session's zone)."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def on_step_grid(ts: Column, step_seconds: int = DEFAULT_STEP_SECONDS) -> Column:
    """Time lies exactly on the step grid counted from midnight."""
    return (seconds_of_day(ts) % step_seconds) == 0


def keep_most_radars(
    scans: DataFrame,
    keys: Sequence[str] = ("product", "time"),
    letters: str = "letters",
    tie_breakers: Sequence[str] = ("member", "file_id"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """One scan per key: most radar letters, then smallest tie-breakers.

    Implemented as ``min(struct(-letters, tie_breakers..., carry...))`` per key,
    a hash aggregate with map-side partial aggregation, so a time with many
    duplicates never gathers its rows in one place.
    """
    order = [(-F.col(letters)).alias("_neg_letters")] + [F.col(c) for c in tie_breakers]
    extra = [c for c in [letters, *carry] if c not in tie_breakers and c not in keys]
    best = F.min(F.struct(*order, *[F.col(c) for c in extra])).alias("_best")
    names = [c for c in [*tie_breakers, *extra] if c not in keys]
    return scans.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in names]
    )


def day_steps(
    days: DataFrame,
    day_col: str = "day",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    time_col: str = "time",
) -> DataFrame:
    """Explode each row's date into its steps 00:00:00 .. 24:00 - step."""
    start = F.col(day_col).cast("timestamp_ntz")
    end = start + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(DAY_SECONDS - step_seconds).cast("decimal(18,6)")
    )
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds).cast("decimal(18,6)"))
    return days.withColumn(time_col, F.explode(F.sequence(start, end, step)))


def days_between(first: Column, last: Column) -> Column:
    """Array of all dates from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def regular_axis(
    scans: DataFrame,
    key: str = "product",
    time_col: str = "time",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    whole_range: bool = False,
) -> DataFrame:
    """Steps of the regular axis of each key.

    ``whole_range=False`` gives every step of every date that holds a scan (the
    per-day build); ``True`` every step from the first scan's date to the last
    scan's date, empty days included.  Output: ``key, day, time``.
    """
    dated = scans.select(F.col(key), F.to_date(F.col(time_col)).alias("day"))
    if whole_range:
        days = (
            dated.groupBy(key)
            .agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
            .select(key, F.explode(days_between(F.col("_first"), F.col("_last"))).alias("day"))
        )
    else:
        days = dated.distinct()
    return day_steps(days, "day", step_seconds, time_col)


def fill_axis(
    axis: DataFrame,
    scans: DataFrame,
    keys: Sequence[str] = ("product", "time"),
    presence_col: str = "file_id",
) -> DataFrame:
    """Left-join scans onto the axis; ``filled`` marks steps without a scan."""
    return axis.join(scans, list(keys), "left").withColumn("filled", F.col(presence_col).isNull())


def period_start(ts: Column, freq: str = "month") -> Column:
    """Start of the calendar period holding ``ts``: months, or half months (1st and 15th)."""
    month = F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")
    if freq == "month":
        return month
    if freq == "half_month":
        return F.when(
            F.dayofmonth(ts) >= 15, month + F.make_dt_interval(F.lit(14))
        ).otherwise(month)
    raise ValueError("freq must be 'month' or 'half_month'")


def period_end(start: Column, freq: str = "month") -> Column:
    """Exclusive end of the period that starts at ``start``."""
    next_month = F.add_months(F.trunc(start, "month"), 1).cast("timestamp_ntz")
    if freq == "month":
        return next_month
    if freq == "half_month":
        return F.when(
            F.dayofmonth(start) == 1, start + F.make_dt_interval(F.lit(14))
        ).otherwise(next_month)
    raise ValueError("freq must be 'month' or 'half_month'")


def periods(
    frames: DataFrame,
    key: str = "product",
    freq: str = "month",
    complete_only: bool = False,
) -> DataFrame:
    """Half-open calendar periods of each key's axis with step and gap counts.

    ``complete_only=True`` keeps whole periods only: it drops each key's last
    period, which may still grow, and a first one that starts after its period does.
    """
    out = (
        frames.withColumn("period_start", period_start(F.col("time"), freq))
        .groupBy(key, "period_start")
        .agg(
            F.count(F.lit(1)).alias("n_steps"),
            F.count_if(F.col("filled")).alias("n_filled"),
            F.min("time").alias("_from"),
        )
        .withColumn("period_end", period_end(F.col("period_start"), freq))
    )
    if complete_only:
        bounds = out.groupBy(key).agg(
            F.min("period_start").alias("_first"), F.max("period_start").alias("_last")
        )
        whole = (F.col("period_start") > F.col("_first")) | (F.col("_from") == F.col("period_start"))
        out = out.join(bounds, key).where(whole & (F.col("period_start") < F.col("_last")))
    return out.select(key, "period_start", "period_end", "n_steps", "n_filled")


def gap_runs(
    frames: DataFrame,
    key: str = "product",
    step_seconds: int = DEFAULT_STEP_SECONDS,
) -> DataFrame:
    """Maximal runs of consecutive gap steps per key (gaps-and-islands).

    Steps are consecutive when ``step_seconds`` apart, so a run may cross
    midnight, and a date missing from the axis ends a run.

    No window spans a whole key: islands are found per (key, day) — at most one
    day of steps per window partition — and only the segments that touch
    midnight (at most two per day) are chained across days by a second,
    small window.
    """
    last_second = DAY_SECONDS - step_seconds
    gaps = frames.where(F.col("filled")).select(key, F.to_date("time").alias("day"), "time")
    per_day = Window.partitionBy(key, "day").orderBy("time")
    local = (
        gaps.withColumn("_island", step_number(F.col("time"), step_seconds) - F.row_number().over(per_day))
        .groupBy(key, "day", "_island")
        .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("n_steps"))
        .withColumn("_head", seconds_of_day(F.col("start")) == 0)
        .withColumn("_tail", seconds_of_day(F.col("end")) == last_second)
    )
    inner = local.where(~F.col("_head") & ~F.col("_tail")).select(key, "start", "end", "n_steps")
    edge = local.where(F.col("_head") | F.col("_tail"))
    by_start = Window.partitionBy(key).orderBy("start")
    continues = (
        F.col("_head")
        & F.coalesce(F.lag("_tail").over(by_start), F.lit(False))
        & (F.lag("day").over(by_start) == F.date_sub(F.col("day"), 1))
    )
    chained = (
        edge.withColumn("_new", F.when(continues, 0).otherwise(1))
        .withColumn("_chain", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_steps").alias("n_steps"))
        .select(key, "start", "end", F.col("n_steps").cast("bigint").alias("n_steps"))
    )
    return inner.unionByName(chained)
