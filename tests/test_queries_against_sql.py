"""Every ready-made query that SQL can state gives the same columns and rows as that SQL."""

import pytest

from farpoint.plans import (
    anomalies,
    anomalies_sql,
    captures,
    captures_sql,
    clusters,
    clusters_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    plots,
    plots_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    captures.load_connection_csv: captures_sql.TYPED_RECORDS,
    captures.csv_rejected_lines: captures_sql.REJECTED_LINES,
    captures.csv_label_census: captures_sql.MOST_FREQUENT_LABELS,
    captures.infer_csv_types: captures_sql.FIELD_TYPE_COUNTS,
    features.unusable_records: features_sql.INVALID_RECORDS,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.label_distribution: features_sql.LABEL_DISTRIBUTION,
    features.keyed_sample: features_sql.KEYED_SAMPLE,
    features.numeric_vectors: features_sql.NUMERIC_VECTORS,
    features.standard_scale: features_sql.SCALED_NUMBERS,
    features.index_categories: features_sql.CATEGORY_INDEXES,
    features.one_hot_encode: features_sql.ONE_HOT_VECTORS,
    features.mixed_features: features_sql.NONZERO_ENTRIES,
    features.feature_slots: features_sql.FEATURE_SLOTS,
    clusters.assign_clusters: clusters_sql.NEAREST_CENTERS,
    clusters.cluster_sizes: clusters_sql.RAW_CLUSTER_SIZES,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.cluster_label_counts: clusters_sql.RANKED_LABEL_COUNTS,
    clusters.cluster_entropy: clusters_sql.CLUSTER_ENTROPY,
    clusters.score_center_sets: clusters_sql.CENTER_SET_SCORES,
    anomalies.anomaly_threshold: anomalies_sql.THRESHOLD_SUMMARY,
    anomalies.filter_anomalies: anomalies_sql.FLAGGED_RECORDS,
    anomalies.anomaly_label_breakdown: anomalies_sql.FLAGS_BY_LABEL,
    anomalies.threshold_tradeoff: anomalies_sql.THRESHOLD_TRADEOFF,
    anomalies.explain_anomalies: anomalies_sql.FEATURE_CONTRIBUTIONS,
    anomalies.farthest_per_cluster: anomalies_sql.FARTHEST_PER_CLUSTER,
    feed.score_new_rows: feed_sql.FEED_SCORES,
    feed.new_rows_cost_by_k: feed_sql.HISTORY_AND_FEED_COSTS,
    feed.unseen_categories: feed_sql.UNSEEN_CATEGORIES,
    feed.feature_drift: feed_sql.FEATURE_DRIFT,
    feed.cluster_drift: feed_sql.DAILY_CLUSTER_SHARES,
    feed.daily_score_upsert: feed_sql.SCORES_WITH_VERDICTS,
    feed.alert_verdict_review: feed_sql.ALERTS_BY_VERDICT,
    feed.alert_incidents: feed_sql.INCIDENTS,
    feed.suggest_labels: feed_sql.MAJORITY_LABELS,
    plots.random_projection: plots_sql.RANDOM_COORDINATES,
    plots.anomaly_plot_table: plots_sql.ANOMALY_PLOT,
    streams.stream_csv_ingest: captures_sql.TYPED_LINES,
    streams.stream_anomaly_alerts: streams_sql.ALERTS,
    streams.stream_hourly_alert_rates: streams_sql.HOURLY_ALERT_RATES,
    streams.stream_top_anomalies: streams_sql.TOP_ANOMALIES,
    streams.stream_scaler_update: streams_sql.POOLED_STATISTICS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
