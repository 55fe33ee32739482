"""Versioned outputs: reruns publish new versions, unfinished attempts stay invisible, nothing is removed."""

from __future__ import annotations

import os

from shelfscan.sources import snapshots


def test_publish_retry_and_skip(spark, scratch):
    root = os.path.join(scratch, "table")
    first = snapshots.publish(spark.createDataFrame([(1,)], "x int"), root)
    second = snapshots.publish(spark.createDataFrame([(2,)], "x int"), root)
    assert [r.x for r in first.collect()] == [1] and [r.x for r in second.collect()] == [2]
    assert [r.x for r in snapshots.read_latest(spark, root).collect()] == [2]
    # An attempt that stopped before finishing is ignored by readers ...
    os.makedirs(os.path.join(root, "0000000003-000"))
    assert snapshots.latest(spark, root) == 2
    # ... and a retry of that version writes a new attempt beside it.
    path = snapshots.write_version(spark.createDataFrame([(3,)], "x int"), root, 3)
    assert path.endswith("0000000003-001") and snapshots.latest(spark, root) == 3
    # Rewriting a finished version changes nothing.
    assert snapshots.write_version(spark.createDataFrame([(9,)], "x int"), root, 3) == path
    assert [r.x for r in snapshots.read_latest(spark, root).collect()] == [3]
    assert sorted(os.listdir(root)) == ["0000000001-000", "0000000002-000", "0000000003-000", "0000000003-001"]
