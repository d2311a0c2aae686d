"""Hours at which a radar's availability changed for good.

Steps are counted per clock hour first, so a radar's whole history is a short series.
It is cut into stretches of even availability: each stretch costs the entropy of its
steps and a fixed price, and the cheapest partition is found exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.operators import timeaxis as T
from rainscape.operators.whole_frames import map_groups, starts_of_groups
from rainscape.plans import ingest as I
from rainscape.sources import tables as S

PRICE = 10.0
TOLERANCE = 1e-6
SCHEMA = "product string, radar string, start timestamp_ntz, end timestamp_ntz, n_steps long, n_present long"


def cheapest_stretches(n: np.ndarray, k: np.ndarray, price: float = PRICE) -> list[int]:
    """Where each stretch of the cheapest partition starts, and the end.

    ``n`` counts the steps of each hour and ``k`` those with the radar. Of partitions that
    cost the same the one with fewer stretches wins, then the one with earlier cuts. Costs
    are found from the end on; a cut that can't pay any more for earlier starts is dropped.
    """
    total, present = (np.concatenate(([0], np.cumsum(x))) for x in (n, k))
    hours = len(n)
    best, count, following = np.zeros(hours + 1), np.zeros(hours + 1, np.int64), np.zeros(hours + 1, np.int64)
    cuts = np.array([hours])
    for start in range(hours - 1, -1, -1):
        steps, on = total[cuts] - total[start], present[cuts] - present[start]
        off = steps - on
        entropy = -on * np.log(np.maximum(on, 1) / steps) - off * np.log(np.maximum(off, 1) / steps)
        costs = entropy + best[cuts]
        low = costs.min()
        even = np.flatnonzero(costs <= low + TOLERANCE)
        chosen = even[np.lexsort((cuts[even], count[cuts[even]]))[0]]
        best[start], count[start], following[start] = costs[chosen] + price, count[cuts[chosen]] + 1, cuts[chosen]
        cuts = np.append(cuts[costs <= low + price + 2 * TOLERANCE], start)
    found = [0]
    while found[-1] < hours:
        found.append(int(following[found[-1]]))
    return found


def hourly_presence(frames: DataFrame) -> DataFrame:
    """Steps of each clock hour, with and without each of the product's radars: ``product, radar, hour, n, k``."""
    hour = T.hour_start(F.col("time")).alias("hour")
    hours = frames.groupBy("product", hour).agg(F.count(F.lit(1)).alias("n"))
    letters = F.array_distinct(F.split(F.upper(F.regexp_replace("radar_names", "[^A-Za-z]", "")), ""))
    heard = frames.select("product", hour, F.explode(letters).alias("radar")).where("radar <> ''").groupBy("product", "radar", "hour").agg(
        F.count(F.lit(1)).alias("k")
    )
    radars = heard.select("product", "radar").distinct()
    return hours.join(radars, "product").join(heard, ["product", "radar", "hour"], "left").select(
        "product", "radar", "hour", "n", F.coalesce("k", F.lit(0)).cast("long").alias("k")
    )


def availability_breaks(frames: DataFrame) -> DataFrame:
    """Stretches of even availability of each radar; every hour with steps lies in one of them."""
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, k = (batch.column(c).to_numpy() for c in ("n", "k"))
        edges = [*starts_of_groups(batch, ["product", "radar"]).tolist(), batch.num_rows]
        rows = []
        for a, b in zip(edges, edges[1:]):
            found = cheapest_stretches(n[a:b], k[a:b])
            rows += [(a + x, a + y - 1, int(n[a + x:a + y].sum()), int(k[a + x:a + y].sum())) for x, y in zip(found, found[1:])]
        first, last, steps, present = (pa.array(c) for c in zip(*rows))
        named = batch.take(first)
        return pa.RecordBatch.from_arrays(
            [named.column("product"), named.column("radar"), named.column("hour"), batch.column("hour").take(last), steps, present],
            ["product", "radar", "start", "end", "n_steps", "n_present"],
        )

    return map_groups(hourly_presence(frames), ["product", "radar"], ["hour"], cut, SCHEMA)


def radar_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each radar's stretches of even availability over the whole archive."""
    return availability_breaks(I.build_frames(S.scan_files(spark, folder)))
