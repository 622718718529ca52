"""Old versions of a published table go; the newest stay readable."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ratepanel.sources.versioned import VersionedTable


def test_prune_removes_own_outdated_versions_and_leftovers(spark, tmp_path):
    root = str(tmp_path / "table")
    foreign = VersionedTable(spark, root)
    foreign.commit(spark.range(1))
    table = VersionedTable(spark, root)
    for n in (2, 3, 4):
        table.commit(spark.range(n))
    with pytest.raises(Exception):
        table.write(spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id")))
    assert [table.read(v).count() for v in (1, 2, 3, 4)] == [1, 2, 3, 4]  # a failed write removes nothing
    table.prune(2)
    assert len([name for name in os.listdir(root) if name.startswith("data-")]) == 3  # those of versions 1, 3 and 4
    assert table.stored_versions() == {3, 4} and table.read(1).count() == 1
    assert len(table.leftovers(2, timedelta(0))) == 1 and not table.leftovers(2, timedelta(hours=1))
    assert [table.read(v).count() for v in (3, 4)] == [3, 4]
    with pytest.raises(ValueError):
        table.prune(0)
