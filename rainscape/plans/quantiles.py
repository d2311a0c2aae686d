"""Quantiles of every pixel's rain rates from monthly summaries that combine.

A summary is a KLL sketch of one pixel's rain rates in one month. Sketches merge
without the values they came from, so any span of months gets its quantiles from the
stored summaries alone, and a new month only adds its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.plans.field import open_archive
from rainscape.session import written

#: Size of a sketch. Ranks are then off by about half a percent at most; up to so many values all are kept.
SKETCH_SIZE = 1000


def monthly_summaries(listed: DataFrame, wet: float = 0.1) -> DataFrame:
    """A sketch of each pixel's wet values in every month: ``product, i, j, period, n_wet, summary``.

    ``listed`` holds ``product, time, i, j, value``; periods are written like 2021-06.
    """
    month = F.date_format(F.to_date("time"), "yyyy-MM").alias("period")
    return listed.where(F.col("value") >= wet).groupBy("product", "i", "j", month).agg(
        F.count(F.lit(1)).alias("n_wet"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("summary")
    )


def merged(summaries: DataFrame, period: str) -> DataFrame:
    """One summary for each pixel over all months of ``summaries``, under the name ``period``."""
    return summaries.groupBy("product", "i", "j").agg(
        F.sum("n_wet").alias("n_wet"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary")
    ).select("product", "i", "j", F.lit(period).alias("period"), "n_wet", "summary")


def quantiles(summaries: DataFrame, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """The rates that the given shares of a summary's values don't exceed, as ``q50, q90, ...``."""
    found = F.kll_sketch_get_quantile_double("summary", F.array(*map(F.lit, shares)))
    named = summaries.withColumn("_q", found)
    return named.select(
        "product", "i", "j", "period", "n_wet", *(F.col("_q")[k].alias(f"q{share * 100:g}") for k, share in enumerate(shares))
    )


def rain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and high quantiles of every pixel's rain rates, by month and for the whole archive."""
    months = written(monthly_summaries(open_archive(spark, folder).listed), "rain-summaries")
    return quantiles(months.unionByName(merged(months, "all")))
