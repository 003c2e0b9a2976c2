"""What is left in storage after a workbook is withdrawn, and comparing tables key by key."""

import os

import pytest
from podium.operators.compare import changed_keys
from podium.plans.tables import Load


def test_changed_keys(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "a", 1), (3, "é", 1), (4, None, None)], "k int, x string, y int")
    new = spark.createDataFrame([(1, "a", None), (2, "A", None), (3, "é", 1), (5, None, None)], "k int, x string, y int")
    assert sorted(map(tuple, changed_keys(old, new, ["k"], ["x", "y"]).collect())) == [
        (2, "changed", ["x", "y"]), (3, "changed", ["x"]), (4, "removed", []), (5, "added", [])]
