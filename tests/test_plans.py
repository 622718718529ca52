"""Physical-plan guards: no cross joins, no row-at-a-time Python, pruned scans."""

import re

import pytest

from ratepanel.operators import kpi, views
from ratepanel.plans import dashboard, distribution, etl, quality, records, trends
from ratepanel.sources import tables

JOBS = [
    etl.panel, etl.joined_feed, etl.validation_report, etl.preview,
    dashboard.kpi_summary, dashboard.kpi_by_year, dashboard.indicator_kpi_summary,
    dashboard.format_labels, dashboard.map_layer, dashboard.group_averages,
    dashboard.group_trend, dashboard.group_trend_by_area, dashboard.group_heatmap_cells,
    dashboard.entity_ranking, dashboard.entity_ranking_by_group, dashboard.entity_comparison,
    dashboard.extreme_rows, dashboard.coverage_by_group_year, dashboard.duplicate_key_report,
    distribution.box_stats, distribution.group_distribution, distribution.density_curve,
    distribution.approx_box_stats, trends.group_year_over_year, trends.entity_latest_value,
    trends.entity_year_gaps, trends.entity_trend_projection, trends.indicator_pair_correlation,
    quality.join_miss_codes, quality.continent_mismatch, quality.late_arrivals,
    quality.revision_summary, quality.indicator_coverage, records.snapshot_changes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_join_or_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_panel_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(etl.panel(spark, sf001, published=False))
    scan = next(line for line in plan.splitlines()
                if "FileScan parquet" in line and "IndicatorCode" in line)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert not re.search(r"\b(Comments|Value|Low|High|Dim1|Dim2)#", columns), columns
    assert "EqualTo(IndicatorCode,HX_INC_0020)" in scan


def test_dimension_is_broadcast_after_its_size_check(spark, sf001):
    plan = _plan(etl.joined_feed(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_views_of_one_year_read_only_its_files(spark, sf001):
    assert re.search(r"PartitionFilters: \[[^\]]*year#", _plan(dashboard.map_layer(spark, sf001)))
    files = dashboard.group_averages(spark, sf001, year=2016).inputFiles()
    assert files and all("_2016/" in file for file in files)


def test_headline_figures_sort_place_totals_only(spark, sf001):
    plan = _plan(kpi.kpi_summary(etl.panel(spark, sf001)))
    sorts = plan.split(" Sort [")[1:]
    assert sorts
    for below in sorts:
        assert "Aggregate" in below.split("Scan")[0], below[:2000]


def test_pages_join_to_the_whole_table(spark):
    # Made-up panel with repeated rows, ties and nameless places; pages end inside the repeats.
    rows = [("B", "c", 2020, 5.0, name) for name in ("x", "x", "x", None, None, "y")]
    rows += [("A", "c", 2020, 5.0, "x"), ("A", "c", 2021, 1.0, "x"), ("A", "c", 2019, 9.0, None), ("A", "c", 2020, 6.0, "z")]
    panel = spark.createDataFrame(rows, "continent string, country_code string, year int, tb_incidence double, Country string")
    whole = views.browse_table(panel).collect()
    for size in (1, 2, 3, 7):
        shown = views.browse_page(panel, size).collect()
        while page := views.browse_page(panel, size, shown[-1], shown.count(shown[-1])).collect():
            shown += page
        assert shown == whole
    assert "TakeOrderedAndProject" in _plan(views.browse_page(panel, 3))


def test_new_source_files_are_noticed(spark, sf001, tmp_path):
    records = tables.observations(spark, sf001)
    records.where("Id % 2 = 0").write.parquet(f"{tmp_path}/observations.parquet")
    tables.places(spark, sf001).write.parquet(f"{tmp_path}/places.parquet")
    before = etl.panel(spark, str(tmp_path))
    n = before.count()
    assert etl.panel(spark, str(tmp_path)).inputFiles() == before.inputFiles()
    records.where("Id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/observations.parquet")
    assert etl.panel(spark, str(tmp_path)).count() == etl.panel(spark, sf001).count() > n
    assert before.count() == n
