"""Several writers of one table: no commit is lost, and readers see whole commits only."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ratepanel.operators.latest import latest_per_key
from ratepanel.plans import records
from ratepanel.session import fresh_work_path
from ratepanel.sources import tables
from ratepanel.sources.layered import LayeredTable
from ratepanel.sources.versioned import VersionedTable
from tests.compare import assert_same_rows


def test_two_writers_from_the_same_version(spark, tmp_path):
    root = str(tmp_path)
    one, two = VersionedTable(spark, root), VersionedTable(spark, root)
    first, second = one.write(spark.range(5)), two.write(spark.range(9))
    assert one.publish(first) == 1
    reader = VersionedTable(spark, root)
    assert reader.read().count() == 5  # the other's files are not committed yet
    assert two.publish(second, after=0) is None and two.publish(second) == 2
    assert reader.read().count() == 9 and reader.read(1).count() == 5

    def add(n):
        table = VersionedTable(spark, root)
        table.update(lambda before: before.union(spark.range(n, n + 1)))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(100, 104)))
    assert sorted(r.id for r in reader.read().collect()) == [*range(9), *range(100, 104)]


def test_layers_stay_few_and_keep_labels(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), partition_by=("kind",))
    assert table.read() is None and table.add(spark.range(0).withColumn("kind", F.lit("a"))) is None

    def add(n):
        own = LayeredTable(spark, str(tmp_path), partition_by=("kind",))
        return own.add(spark.range(n, n + 1).withColumn("kind", F.lit("ab"[n % 2])), spark.createDataFrame([(str(n),)], "label string"))

    with ThreadPoolExecutor(3) as pool:
        assert sorted(pool.map(add, range(12))) == list(range(1, 13))
    assert sorted((r.id, r.kind) for r in table.read().collect()) == [(n, "ab"[n % 2]) for n in range(12)]
    assert sorted(int(r.label) for r in table.labels().collect()) == list(range(12))
    assert len(table.state()[1]) <= 5


@pytest.mark.parametrize("writers", [1, 5])
def test_concurrent_merges(spark, sf001, writers):
    store = fresh_work_path(spark, "test-shared")
    obs = tables.observations(spark, sf001)
    rows = records.concurrent_merges(spark, sf001, writers, store).collect()
    assert sorted(r.version for r in rows) == list(range(1, len(rows) + 1)) and len(rows) == 12
    assert sum(r.n_rows for r in rows) == obs.count()
    current = records.CurrentRecords(spark, store).read()
    assert_same_rows(current.collect(), latest_per_key(obs).collect())
    assert sum(r.n_current for r in rows) == current.count()
    assert records.concurrent_merges(spark, sf001, writers, store).count() == 0  # every month is in the table already
