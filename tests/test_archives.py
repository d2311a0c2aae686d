"""The ZIP landing-area reader against archives the test writes itself."""

from __future__ import annotations

import io
import zipfile

from rainscape.plans import ingest as I
from rainscape.sources.archives import read_archives


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives_unpack_to_member_rows(spark, tmp_path):
    # made-up scans and side files for the test
    scan_a = b"product=HFO\nradar=ADL\nquality=7\nend_header\n\x00\x01\xff"
    scan_b = b"product=HFO\nradar=AD\nend_header\n\x10"
    layout = {
        "2021/21172/HFO21172.zip": _zip({"HFO211720000AA.801": scan_a, "HFO211720002AB.801": scan_b,
                                         "notes.txt": b"side file"}),
        "2015/15001/HFO15001.zip": _zip({"HFO150010000AA.801": scan_a}),
        "2021/21173/HFO21173.zip.part": b"unfinished",
        "2021/21174/HFO21174.zip": b"not a zip archive",
    }
    for rel, data in layout.items():
        target = tmp_path / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)

    df = read_archives(spark, str(tmp_path), start_year=2016)
    rows = {(r.archive, r.member): r for r in df.collect()}
    assert set(rows) == {
        ("2021/21172/HFO21172.zip", "HFO211720000AA.801"),
        ("2021/21172/HFO21172.zip", "HFO211720002AB.801"),
        ("2021/21172/HFO21172.zip", "notes.txt"),
        ("2021/21174/HFO21174.zip", None),
    }
    assert bytes(rows[("2021/21172/HFO21172.zip", "HFO211720000AA.801")].content) == scan_a
    assert len({r.file_id for r in rows.values()}) == 4

    frames = I.build_frames(df.where(df.member.isNotNull()))
    chosen = frames.where("NOT filled").collect()
    assert [(r.radar_names, r.radar_availability) for r in sorted(chosen, key=lambda r: r.time)] == [
        ("ADL", "AA"), ("AD", "AB"),
    ]
    assert frames.count() == 576
