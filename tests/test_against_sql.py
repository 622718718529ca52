"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

import os

import pytest

from ratepanel.plans import dashboard, distribution, etl, quality, records, series, snapshot, summaries, trends
from ratepanel.streaming import jobs as streaming
from tests.compare import check_against_sql, duck

CASES = [
    (etl.build_clean_table, etl.CLEAN_TABLE_SQL),
    (etl.build_unfiltered_table, etl.UNFILTERED_TABLE_SQL),
    (etl.build_panel, etl.PANEL_SQL),
    (etl.load_panel, etl.LOAD_PANEL_SQL),
    (etl.panel_csv_round_trip, etl.PANEL_SQL),
    (etl.preview, etl.PREVIEW_SQL),
    (etl.dimension_scan, etl.DIMENSION_SCAN_SQL),
    (etl.joined_feed, etl.ENRICHED_FEED_SQL),
    (etl.panel, etl.PANEL_SQL),
    (dashboard.latest_year_rows, dashboard.LATEST_YEAR_ROWS_SQL),
    (dashboard.year_span, dashboard.YEAR_SPAN_SQL),
    (etl.quarantine_rows, etl.QUARANTINE_ROWS_SQL),
    (etl.validation_report, etl.VALIDATION_REPORT_SQL),
    (etl.indicator_panels_build, etl.INDICATOR_PANELS_SQL),
    (dashboard.kpi_summary, dashboard.KPI_SUMMARY_SQL),
    (dashboard.kpi_by_year, dashboard.KPI_BY_YEAR_SQL),
    (dashboard.indicator_kpi_summary, dashboard.INDICATOR_KPI_SUMMARY_SQL),
    (dashboard.format_labels, dashboard.FORMAT_LABELS_SQL),
    (dashboard.map_layer, dashboard.MAP_LAYER_SQL),
    (dashboard.map_caps_by_year, dashboard.MAP_CAPS_BY_YEAR_SQL),
    (dashboard.group_averages, dashboard.GROUP_AVERAGES_SQL),
    (dashboard.group_trend, dashboard.GROUP_TREND_SQL),
    (dashboard.group_trend_by_area, dashboard.GROUP_TREND_BY_AREA_SQL),
    (dashboard.group_heatmap_cells, dashboard.GROUP_HEATMAP_CELLS_SQL),
    (dashboard.mean_by_entity, dashboard.MEAN_BY_ENTITY_SQL),
    (dashboard.entity_ranking, dashboard.ENTITY_RANKING_SQL),
    (dashboard.entity_ranking_by_group, dashboard.ENTITY_RANKING_BY_GROUP_SQL),
    (dashboard.present_candidates, dashboard.PRESENT_CANDIDATES_SQL),
    (dashboard.entity_comparison, dashboard.ENTITY_COMPARISON_SQL),
    (dashboard.distinct_values, dashboard.DISTINCT_VALUES_SQL),
    (dashboard.search_name_literal, dashboard.SEARCH_NAME_LITERAL_SQL),
    (dashboard.search_name, dashboard.SEARCH_NAME_SQL),
    (dashboard.extreme_rows, dashboard.EXTREME_ROWS_SQL),
    (dashboard.coverage_by_group_year, dashboard.COVERAGE_BY_GROUP_YEAR_SQL),
    (dashboard.duplicate_key_report, dashboard.DUPLICATE_KEY_REPORT_SQL),
    (distribution.box_stats, distribution.BOX_STATS_SQL),
    (distribution.box_stats_by_year, distribution.BOX_STATS_BY_YEAR_SQL),
    (distribution.group_distribution, distribution.GROUP_DISTRIBUTION_SQL),
    (distribution.outlier_points, distribution.OUTLIER_POINTS_SQL),
    (distribution.density_curve, distribution.DENSITY_CURVE_SQL),
    (distribution.density_curve_by_year, distribution.DENSITY_CURVE_BY_YEAR_SQL),
    (trends.group_year_over_year, trends.GROUP_YEAR_OVER_YEAR_SQL),
    (trends.entity_year_over_year, trends.ENTITY_YEAR_OVER_YEAR_SQL),
    (trends.entity_latest_value, trends.ENTITY_LATEST_VALUE_SQL),
    (trends.entity_year_gaps, trends.ENTITY_YEAR_GAPS_SQL),
    (trends.entity_rank_history, trends.ENTITY_RANK_HISTORY_SQL),
    (trends.entity_trend_projection, trends.ENTITY_TREND_PROJECTION_SQL),
    (trends.indicator_pair_correlation, trends.INDICATOR_PAIR_CORRELATION_SQL),
    (quality.join_miss_codes, quality.JOIN_MISS_CODES_SQL),
    (quality.dimension_conflicts, quality.DIMENSION_CONFLICTS_SQL),
    (quality.continent_mismatch, quality.CONTINENT_MISMATCH_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (quality.revision_summary, quality.REVISION_SUMMARY_SQL),
    (quality.observation_dedup, quality.OBSERVATION_DEDUP_SQL),
    (quality.indicator_coverage, quality.INDICATOR_COVERAGE_SQL),
    (quality.unknown_indicator_codes, quality.UNKNOWN_INDICATOR_CODES_SQL),
    (records.panel_upsert, records.PANEL_UPSERT_SQL),
    (records.snapshot_changes, records.SNAPSHOT_CHANGES_SQL),
    (quality.extract_reconciliation, quality.EXTRACT_RECONCILIATION_SQL),
    (series.place_year_panel, series.PLACE_YEAR_PANEL_SQL),
    (series.gap_filled_series, series.GAP_FILLED_SERIES_SQL),
    (series.restated_averages, series.RESTATED_AVERAGES_SQL),
    (snapshot.snapshot_retention, snapshot.SNAPSHOT_RETENTION_SQL),
    (series.area_figure_check, series.AREA_FIGURE_CHECK_SQL),
    (series.rank_uncertainty, series.RANK_UNCERTAINTY_SQL),
    (trends.trend_backtest, trends.TREND_BACKTEST_SQL),
    (summaries.view_totals, summaries.VIEW_TOTALS_SQL),
    (summaries.rate_ranks, summaries.RATE_RANKS_SQL),
    (streaming.streaming_panel_ingest, etl.PANEL_SQL),
    (streaming.streaming_group_means, streaming.STREAMING_GROUP_MEANS_SQL),
    (streaming.streaming_kpi_summary, dashboard.KPI_SUMMARY_SQL),
    (streaming.streaming_dedup, streaming.STREAMING_DEDUP_SQL),
    (streaming.streaming_upsert, streaming.STREAMING_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    check_against_sql(job(spark, data_dir), duck(data_dir), sql)
