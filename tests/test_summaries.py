"""Stored totals and ranks follow the deliveries and equal tables built afresh."""

import pytest
from pyspark.sql import functions as F

from ratepanel.operators import rank_index
from ratepanel.plans import summaries
from ratepanel.session import fresh_work_path
from ratepanel.sources import tables
from ratepanel.sources.sliced import SlicedTable
from tests.compare import assert_same_rows


@pytest.mark.parametrize("schema,combine", [(summaries.TOTALS, summaries._totals), (summaries.RANKS, summaries._ranks)],
                         ids=["totals", "ranks"])
def test_deliveries_update_what_they_touch(spark, sf001, schema, combine):
    obs, places = tables.observations(spark, sf001).where("ParentLocation IS NOT NULL"), tables.places(spark, sf001)

    def follow(deliveries, dimension="places 1", store=None):
        table = SlicedTable(spark, store or fresh_work_path(spark, "test-summary"), schema)
        for until in deliveries:
            summaries.update(table, obs.where(until), places, dimension, combine)
        return table

    months = ["ingested_at < '2024-05-01'", "ingested_at < '2024-09-01' OR Id % 997 = 0 AND ingested_at > '2024-12-01'"]
    table = follow([months[0], months[0], months[1], months[1]])
    assert table.commits.last() == 2
    afresh = follow([months[1]])
    assert_same_rows(table.read().collect(), afresh.read().collect())
    # A month that grew, a changed dimension: built anew. One year of one indicator: only its slice moves.
    summaries.update(table, obs.where("ingested_at < '2024-09-01'"), places, "places 2", combine)
    assert_same_rows(table.read().collect(), follow(["ingested_at < '2024-09-01'"]).read().collect())
    before = table.state()[1]["slices"]
    one = obs.where("ingested_at < '2024-09-01'").union(
        obs.where("IndicatorCode = 'HX_INC_0020' AND TimeDimensionValue = '2016' AND ingested_at >= '2024-10-01'"))
    summaries.update(table, one, places, "places 2", combine)
    after = table.state()[1]["slices"]
    assert sum(before.get(name) != folder for name, folder in after.items()) == 1


def test_index_gives_quantiles_by_hand(spark):
    # Made-up rates of two continents: 1, 2, 3, 4, 5, 100 and 7, 7.
    rows, counts = [], {}
    for continent, rate in [("A", v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0)] + [("B", 7.0)] * 2:
        counts[continent, rate] = counts.get((continent, rate), 0) + 1
    for continent, rate in counts:
        rows.append((continent, rate, sum(n for (c, r), n in counts.items() if c == continent and r <= rate),
                     sum(n for (_, r), n in counts.items() if r <= rate)))
    index = spark.createDataFrame(rows, "continent string, tb_incidence double, n_up_to long, n_up_to_all long")
    got = {r.continent: tuple(r)[1:] for r in rank_index.box_stats(index, ["continent"]).collect()}
    assert got == {"A": (6, 1.0, 2.0, 3.5, 5.0, 100.0, 1.0, 5.0), "B": (2, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0)}
    cap = rank_index.quantiles(index.withColumn("year", F.lit(1)), ["year"], {"cap": 0.95 * (F.col("n") - 1)}, "n_up_to_all").first()
    assert cap.n == 8 and abs(cap.cap - (7 + 93 * 0.65)) < 1e-9
