"""Jobs that look at one frame at a time do it where the frame's packed cells lie, without shuffling pixels."""

from __future__ import annotations

import pytest

from rainscape.plans import patches, scans


def test_listed_cells_of_scans_are_shuffled_packed(spark, sf0001, capsys):
    found = scans.scan_pixels(spark, sf0001)
    capsys.readouterr()
    found.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any(" i#" in line for line in shuffles)


def test_values_of_a_patch_are_shuffled_as_one_row(spark, sf0001, capsys):
    found = patches.patch_custom_stats(spark, sf0001)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.find("Generate inline") < plan.find("Exchange hashpartitioning(file_id")
