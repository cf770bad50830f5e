"""Landing folders keep every quote when their files are merged, also across stops."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from harvestlens.sources.compaction import LandingCompaction, compact_landing


@pytest.fixture
def landing(spark, tmp_path):
    """Lands lines given as ``(dt, text)``, one file per line."""
    path = str(tmp_path / "landing")

    def land(*rows):
        for row in rows:
            spark.createDataFrame([row], "dt string, value string").coalesce(1).write.mode("append").partitionBy("dt").text(path)

    land(("2025-01-01", '{"a": 1}'), ("2025-01-01", '{"a":  1}'), ("2025-01-01", '{"a": 1}'), ("2025-01-02", "x"), ("2025-01-03", "苹果"), ("2025-01-03", "y"))
    return path, land


def lines(path):
    found = Counter()
    for file in glob.glob(f"{path}/dt=*/[!._]*"):
        with open(file, encoding="utf-8") as text:
            found.update((os.path.basename(os.path.dirname(file)), line) for line in text.read().splitlines())
    return found


def files(path):
    return sorted(glob.glob(f"{path}/dt=*/[!._]*"))


def test_merges_keeps_lines_and_leaves_single_files(spark, landing):
    path, land = landing
    before, single = lines(path), glob.glob(f"{path}/dt=2025-01-02/[!._]*")
    rows = {(str(r.dt), r.quotes, r.files) for r in compact_landing(spark, path).collect()}
    assert rows == {("2025-01-01", 3, 1), ("2025-01-02", 1, 1), ("2025-01-03", 2, 1)}
    assert lines(path) == before and glob.glob(f"{path}/dt=2025-01-02/[!._]*") == single
    once = files(path)
    compact_landing(spark, path)
    assert files(path) == once
    land(("2025-01-01", "late"))
    compact_landing(spark, path)
    assert lines(path) == before + Counter({("dt=2025-01-01", "late"): 1}) and len(files(path)) == 3


@pytest.mark.parametrize("stop", ["before the copy counts", "before replacing", "between delete and move", "half replaced", "before the final note"])
@pytest.mark.parametrize("more", [False, True])
def test_a_stop_at_any_step_loses_and_doubles_nothing(spark, landing, monkeypatch, stop, more):
    path, land = landing
    before = lines(path)
    run = LandingCompaction(spark, path)
    if stop == "before the copy counts":
        monkeypatch.setattr(run, "_note", lambda step: None)
    run.store_copy()
    if stop == "between delete and move":
        shutil.rmtree(f"{path}/dt=2025-01-01")
    elif stop in ("half replaced", "before the final note"):
        old = str(path) + "-old"
        shutil.copytree(f"{path}/dt=2025-01-03", old)
        run.replace_folders()
        if stop == "half replaced":
            shutil.rmtree(f"{path}/dt=2025-01-03")
            shutil.copytree(old, f"{path}/dt=2025-01-03")
    if more:  # the same line as before lands again, and a new one
        land(("2025-01-01", '{"a": 1}'), ("2025-01-03", "new"))
        before += Counter({("dt=2025-01-01", '{"a": 1}'): 1, ("dt=2025-01-03", "new"): 1})
    # The next run stops as well, before it replaces anything.
    LandingCompaction(spark, path).store_copy()
    compact_landing(spark, path)
    assert lines(path) == before and len(files(path)) == 3


def test_nothing_landed(spark, tmp_path):
    assert LandingCompaction(spark, str(tmp_path / "none")).store_copy() == []
