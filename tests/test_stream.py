"""The streaming frame build resumes from its checkpoint without losing or repeating rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rainscape.sinks.stores import archive_ingest_frames
from rainscape.plans.ingest import build_frames
from rainscape.sources import tables as S
from rainscape.streaming.frames_stream import read_frames, run_frame_stream


def test_stream_restart_equals_batch_build(spark, sf0001, tmp_path):
    members = S.scan_files(spark, sf0001)
    times = sorted(r[0] for r in members.select("landed_at").distinct().collect())
    assert len(times) >= 2
    landing = str(tmp_path / "landing")

    def land(t):
        members.where(F.col("landed_at") == F.lit(t)).coalesce(1).write.mode("append").parquet(landing)

    out = {name: str(tmp_path / name) for name in ("frames", "seen", "quarantine", "checkpoint")}

    def run():
        run_frame_stream(spark, landing, out["frames"], out["seen"], out["quarantine"], out["checkpoint"])

    land(times[0])
    run()
    for t in times[1:]:
        land(t)
    run()  # resumes: only the files landed since the first run are new
    streamed = read_frames(spark, out["frames"])
    batch = archive_ingest_frames(spark, sf0001)
    assert streamed.count() == batch.count()
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_redelivery_removes_a_day_it_empties(spark, tmp_path):
    """A second delivery lacks the one scan of the next day: that day's frames go."""
    header = b"radar=ADL\nquality=7\nend_header\n"  # made-up scans for the test
    rows = [
        (1, "2021/21172/HFO21172.zip", "HFO211720000AA.801", "2021-06-22 00:00:00", header),
        (2, "2021/21172/HFO21172.zip", "HFO211730000AA.801", "2021-06-22 00:00:00", header),
        (3, "2021/21172/HFO21172.zip", "HFO211720000AA.801", "2021-06-23 00:00:00", header),
        (4, "2021/21172/HFO21172.zip", "HFO2117200.801", "2021-06-23 00:00:00", header),
    ]
    members = spark.createDataFrame(
        rows, "file_id long, archive string, member string, landed_at string, content binary"
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    landing = str(tmp_path / "landing")
    out = [str(tmp_path / name) for name in ("frames", "seen", "quarantine", "checkpoint")]
    for ids in ([1, 2], [3, 4]):
        members.where(F.col("file_id").isin(ids)).coalesce(1).write.mode("append").parquet(landing)
        run_frame_stream(spark, landing, *out)
        kept = read_frames(spark, out[0])
        assert sorted(kept.collect(), key=str) == sorted(
            build_frames(members.where(F.col("file_id") <= max(ids))).collect(), key=str
        )
    assert kept.count() == 576
    assert [r.error_class for r in spark.read.parquet(out[2]).collect()] == ["bad_name"]
