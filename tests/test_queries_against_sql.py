"""Check that each built-in query with an exact result matches its DuckDB reference SQL."""

import pytest

from tallymap.plans import (
    ingest,
    ingest_sql,
    maps,
    maps_sql,
    survival,
    survival_sql,
    video_profile,
    video_profile_sql,
    video_trends,
    video_trends_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    ingest.csv_type_inference: ingest_sql.INFERRED_TYPES,
    ingest.passenger_csv_load: ingest_sql.LOADED_PASSENGERS,
    ingest.passenger_csv_rejects: ingest_sql.REJECTED_LINES,
    ingest.point_csv_load: ingest_sql.LOADED_POINTS,
    ingest.wkt_geometry_load: ingest_sql.GEOMETRY_STRUCTURE,
    video_profile.video_column_statistics: video_profile_sql.COLUMN_STATISTICS,
    video_profile.video_null_audit: video_profile_sql.NULL_AUDIT,
    video_profile.video_total_views: video_profile_sql.TOTAL_VIEWS,
    video_profile.video_totals_summary: video_profile_sql.TOTALS_SUMMARY,
    video_profile.daily_row_counts: video_profile_sql.DAILY_ROW_COUNTS,
    video_profile.feature_value_counts: video_profile_sql.FEATURE_VALUE_COUNTS,
    video_profile.counts_with_features: video_profile_sql.COUNTS_WITH_FEATURES,
    video_profile.feature_key_coverage: video_profile_sql.KEY_COVERAGE,
    video_profile.video_day_gaps: video_profile_sql.DAY_GAPS,
    video_profile.video_days_to_peak: video_profile_sql.DAYS_TO_PEAK,
    video_profile.video_histograms: video_profile_sql.HISTOGRAMS,
    video_profile.view_count_quantiles: video_profile_sql.VIEW_COUNT_QUANTILES,
    video_trends.trend_indicators: video_trends_sql.INDICATORS,
    video_trends.trend_buckets: video_trends_sql.BUCKETS,
    video_trends.bucket_sizes: video_trends_sql.BUCKET_SIZES,
    video_trends.video_master_table: video_trends_sql.MASTER_TABLE,
    video_trends.hot_video_statistics: video_trends_sql.HOT_STATISTICS,
    video_trends.hot_language_quality_mix: video_trends_sql.HOT_MIX,
    video_trends.bucket_age_distribution: video_trends_sql.AGE_DISTRIBUTION,
    video_trends.top_hot_videos_by_language: video_trends_sql.TOP_HOT_BY_LANGUAGE,
    video_trends.bucket_check_series: video_trends_sql.CHECK_SERIES,
    video_trends.named_video_curves: video_trends_sql.NAMED_CURVES,
    video_trends.trend_bucket_history: video_trends_sql.BUCKET_HISTORY,
    video_trends.bucket_transitions: video_trends_sql.BUCKET_TRANSITIONS,
    video_trends.trend_threshold_sweep: video_trends_sql.THRESHOLD_SWEEP,
    video_trends.trend_buckets_by_language: video_trends_sql.BUCKETS_BY_LANGUAGE,
    survival.passenger_category_counts: survival_sql.CATEGORY_COUNTS,
    survival.labelled_passengers: survival_sql.LABELLED_PASSENGERS,
    survival.category_index: survival_sql.CATEGORY_INDEX,
    survival.passenger_feature_vectors: survival_sql.FEATURE_VECTORS,
    survival.scaled_feature_vectors: survival_sql.SCALED_FEATURES,
    survival.feature_roc_areas: survival_sql.FEATURE_ROC_AREAS,
    survival.fare_roc_curve: survival_sql.FARE_ROC_CURVE,
    maps.zone_point_pairs: maps_sql.ZONE_POINT_PAIRS,
    maps.zone_point_counts: maps_sql.ZONE_POINT_COUNTS,
    maps.zone_point_distances: maps_sql.ZONE_POINT_DISTANCES,
    maps.points_outside_zones: maps_sql.POINTS_OUTSIDE_ZONES,
    maps.landmark_point_pairs: maps_sql.LANDMARK_POINT_PAIRS,
    maps.point_neighbour_counts: maps_sql.NEIGHBOUR_COUNTS,
    maps.crowd_densities: maps_sql.CROWD_DENSITIES,
    maps.close_pair_count: maps_sql.CLOSE_PAIR_COUNT,
    maps.nearest_landmark: maps_sql.NEAREST_LANDMARKS,
    maps.spatial_sql_views: maps_sql.LANDMARKS_PER_ZONE,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), EXPECTED_SQL[query], awkward_dir)
