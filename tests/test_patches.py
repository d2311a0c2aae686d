from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from rainscape.operators import patches as P
from rainscape.plans import patches as PP


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_patch_json_is_patch_info_by_position(spark, sf0001):
    import json

    names = {"Max": "max", "Min": "min", "Mean": "mean", "Sum": "sum", "Area >= 1": "area_ge_1",
             "Area >= 5": "area_ge_5", "Area >= 20": "area_ge_20", "Dry-Wet Area Ratio": "dry_wet_area_ratio",
             "Patch Area": "patch_area", "HasNaN": "has_nan", "upper_left_idx": "upper_left_idx"}
    docs = {(r.product, r.time): json.loads(r.doc) for r in PP.patch_json(spark, sf0001).collect()}
    info = {}
    for r in PP.patch_info(spark, sf0001).collect():
        info.setdefault((r.product, r.time), []).append(r.asDict())
    assert set(info) <= set(docs)
    for key, doc in docs.items():
        rows = sorted(info.get(key, []), key=lambda r: (r["label"], r["tile_seq"]))
        if not rows:
            assert doc == {}
            continue
        assert set(doc) == set(names)
        for name, col in names.items():
            assert len(doc[name]) == len(rows)
            for pos, row in enumerate(rows):
                assert _close(doc[name][str(pos)], row[col]), (key, name, pos)


def test_frames_without_any_patch_have_no_statistics():
    none = np.zeros((0, 8, 8))
    assert all(len(x) == 0 for x in P.window_stats(none).values())
    assert all(len(x) == 0 for x in P.value_counts(none))
