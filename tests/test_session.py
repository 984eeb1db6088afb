"""Work areas and spreading unsplittable inputs over the cores."""

from __future__ import annotations

from cardwatch import session

from conftest import tables_dir


def test_work_areas_are_fresh_folders_below_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.work_area(spark, "job"), session.work_area(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_spread_only_when_the_scan_is_narrow(spark):
    narrow = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    assert session.scan_partitions(narrow) == 1
    spread = session.spread(narrow, ["partition", "offset"], partitions=4)
    assert session.scan_partitions(spread) == 4
    assert spread.count() == narrow.count()
    wide = spark.range(0, 100, numPartitions=8)
    assert session.spread(wide, ["id"], partitions=4) is wide
