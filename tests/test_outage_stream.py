"""The alert stream on scans made up for the test: any order of arrival ends in the same alerts."""

from __future__ import annotations

import datetime as dt
import random

from rainscape.streaming.outage_stream import read_alerts, watch_radars

START = dt.datetime(2021, 7, 1, 10, 0)


def scan(number, minute, radars, header="radar={}\nend_header\n"):
    time = START + dt.timedelta(minutes=minute)
    member = f"HFO{time:%y%j%H%M}VL.801"
    return number, member, START, bytearray(header.format(radars).encode())


def land(spark, rows, path):
    spark.createDataFrame(rows, "scan_id long, member string, received timestamp_ntz, content binary").coalesce(1).write.mode("append").parquet(path)


def alerts(spark, store):
    return sorted(
        (r.radar, (r.last_heard - START).seconds // 60, r.heard_again and (r.heard_again - START).seconds // 60, r.minutes)
        for r in read_alerts(spark, store).collect()
    )


def test_alerts_are_raised_corrected_and_kept(spark, tmp_path):
    source, store, checkpoint = (f"{tmp_path}/{x}" for x in ("scans", "store", "checkpoint"))
    run = lambda rows: (land(spark, rows, source), watch_radars(spark, source, store, checkpoint))
    run([scan(1, 0, "A-D"), scan(2, 5, "aD"), scan(3, 15, "D"), scan(4, 20, "D"), scan(5, 20, "L", "radar={}\n")])
    assert alerts(spark, store) == [("A", 5, None, 15.0)]
    run([scan(6, 30, "AD")])
    assert alerts(spark, store) == [("A", 5, 30, 25.0)]
    run([scan(7, 15, "DA"), scan(6, 30, "AD")])  # a late scan and a repeated one
    assert alerts(spark, store) == [("A", 15, 30, 15.0)]
    run([scan(8, 25, "A"), scan(9, 50, "D")])
    assert alerts(spark, store) == [("A", 30, None, 20.0), ("D", 30, 50, 20.0)]
    events = spark.read.parquet(f"{store}/changes").orderBy("batch", "event", "radar", "last_heard").collect()
    assert [(r.batch, r.radar, r.event) for r in events] == [
        (0, "A", "raised"), (1, "A", "ended"), (2, "A", "raised"), (2, "A", "withdrawn"),
        (3, "A", "raised"), (3, "D", "raised"), (3, "A", "withdrawn"),
    ]


def test_order_of_arrival_does_not_matter(spark, tmp_path):
    rng = random.Random(11)
    rows = [scan(k, 5 * k, "".join(r for r in "ADL" if rng.random() < 0.4)) for k in range(60)]
    want = []
    for radar in "ADL":
        times = [5 * k for k, r in enumerate(rows) if radar in bytes(r[3]).decode().split("\n")[0][6:]]
        want += [(radar, a, b, float(b - a)) for a, b in zip(times, times[1:]) if b - a > 10]
        want += [(radar, times[-1], None, 295.0 - times[-1])] if 295 - times[-1] > 10 else []
    mixed = [*rows, *rows[:9]]
    rng.shuffle(mixed)
    for name, order in (("in order", rows), ("mixed", mixed)):
        source, store = f"{tmp_path}/{name}/scans", f"{tmp_path}/{name}/store"
        for part in range(3):
            land(spark, order[part::3] if order is mixed else order[20 * part:20 * part + 20], source)
        watch_radars(spark, source, store, f"{tmp_path}/{name}/checkpoint", files_per_batch=2)
        assert alerts(spark, store) == sorted(want)
