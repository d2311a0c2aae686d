"""Rain events and payload decoding against plain Python versions."""

from __future__ import annotations

import struct

from rainscape.plans import payloads


def test_payloads(spark):
    codes, mask = [0, 250, 65535, 65534, 7, 10], [0, 0, 1, 5, 0, 0]
    body = struct.pack("<6H6B", *codes, *mask)
    cases = [  # made-up scans for the test
        b"row= 2\r\ncolumn=3\nend_header\n" + body,
        b"row=2\ncolumn=3\nend_header of two\n" + body,
        b"row=2\ncolumn=3\nend_header\n" + body[:-1],
        b"row=2\ncolumn=3\nend_header\n" + body + b"\n",
        b"row=two\ncolumn=3\nend_header\n" + body,
        b"row=-1\ncolumn=-4\nend_header\n" + body,
        b"row=9999999999\ncolumn=9999999999\nend_header\n" + body,
        b"column=3\nend_header\n" + body,
        b"column=3\nend_header",
        b"",
        None,
    ]
    scans = spark.createDataFrame(
        [(k, "x", c and bytearray(c)) for k, c in enumerate(cases)], "scan_id long, member string, content binary"
    )
    found = payloads.scan_payloads(scans)
    assert [r.error_class for r in found.orderBy("scan_id").collect()] == [
        None, None, "bad_payload", "bad_payload", "bad_size", "bad_size", "bad_payload", "bad_payload", None,
        "unreadable", "unreadable",
    ]
    got = payloads.decode_payloads(found).orderBy("scan_id", "i", "j").collect()
    values = [None if c == 65535 else c * 0.01 for c in codes]
    assert [tuple(r) for r in got] == [
        (s, k // 3, k % 3, values[k], int(mask[k] != 0)) for s in (0, 1) for k in range(6)
    ]
