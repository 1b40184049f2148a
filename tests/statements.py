"""Map each job that can be expressed in SQL to its reference query."""

from tallyward.jobs import (
    catalog,
    catalog_sql,
    history,
    history_sql,
    learning,
    learning_sql,
    lineage,
    lineage_sql,
    readings,
    readings_sql,
    spot_checks,
    spot_checks_sql,
    streams,
    streams_sql,
    suites,
    suites_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    suites.run_shared_table_suite: suites_sql.SHARED_TABLE_VERDICTS,
    spot_checks.check_freshness: spot_checks_sql.TABLE_FRESHNESS,
    spot_checks.check_uniqueness: spot_checks_sql.KEY_UNIQUENESS,
    spot_checks.check_consistency: spot_checks_sql.LOAD_CONSISTENCY,
    catalog.load_definitions: catalog_sql.LOADED_DEFINITIONS,
    catalog.validate_definitions: catalog_sql.VALIDATED_DEFINITIONS,
    catalog.deploy_checks: catalog_sql.DEPLOYED_CHECKS,
    catalog.upsert_definitions: catalog_sql.UPSERTED_DEFINITIONS,
    catalog.drop_checks: catalog_sql.REMAINING_DEFINITIONS,
    catalog.capture_definition_changes: catalog_sql.CAPTURED_DEFINITION_CHANGES,
    catalog.apply_definition_changes: catalog_sql.CHANGED_DEFINITIONS,
    catalog.dispatch_definition_changes: catalog_sql.DISPATCH_OUTCOMES,
    catalog.net_definition_changes: catalog_sql.NET_DEFINITION_CHANGES,
    catalog.definition_versions: catalog_sql.DEFINITION_VERSIONS,
    catalog.definition_field_changes: catalog_sql.DEFINITION_FIELD_CHANGES,
    catalog.check_coverage: catalog_sql.CHECK_COVERAGE,
    catalog.redundant_checks: catalog_sql.REDUNDANT_CHECKS,
    readings.freshness_by_feed: readings_sql.FRESHNESS_BY_FEED,
    readings.freshness_backfill: readings_sql.FRESHNESS_BACKFILL,
    readings.stale_intervals: readings_sql.STALE_INTERVALS,
    readings.duplicate_keys: readings_sql.DUPLICATE_KEYS,
    readings.duplicate_keys_normalized: readings_sql.DUPLICATE_SERIALS,
    readings.duplicate_clusters: readings_sql.DUPLICATE_CLUSTERS,
    readings.uniqueness_backfill: readings_sql.UNIQUENESS_BACKFILL,
    readings.incremental_uniqueness: readings_sql.NEW_DUPLICATES,
    readings.quarantine_duplicates: readings_sql.QUARANTINED_READINGS,
    readings.batch_control_totals: readings_sql.BATCH_CONTROL_TOTALS,
    readings.publish_checked_batches: readings_sql.BATCH_DECISIONS,
    readings.orphan_references: readings_sql.ORPHAN_REFERENCES,
    warehouse.reconcile_keys: warehouse_sql.UNMATCHED_KEYS,
    warehouse.reconcile_keys_by_day: warehouse_sql.UNMATCHED_KEYS_BY_DAY,
    warehouse.consistency_by_feed_day: warehouse_sql.CONSISTENCY_BY_FEED_DAY,
    warehouse.column_profile_diff: warehouse_sql.COLUMN_PROFILE_DIFF,
    warehouse.reconcile_row_values: warehouse_sql.VALUE_MISMATCHES,
    warehouse.explain_missing_readings: warehouse_sql.MISSING_READING_SLICES,
    warehouse.discover_candidate_keys: warehouse_sql.CANDIDATE_KEYS,
    warehouse.merge_readings: warehouse_sql.MERGED_READINGS,
    warehouse.capture_reading_changes: warehouse_sql.READING_CHANGES,
    warehouse.batches_to_reload: warehouse_sql.BATCHES_TO_RELOAD,
    warehouse.purge_unsourced_readings: warehouse_sql.SOURCED_READINGS,
    warehouse.sync_meter_register: warehouse_sql.SYNCED_METERS,
    history.append_results: history_sql.TYPED_RESULTS,
    history.compact_result_history: history_sql.COMPACTED_RESULTS,
    history.due_checks: history_sql.DUE_CHECKS,
    history.missed_runs: history_sql.MISSED_RUNS,
    history.table_health: history_sql.TABLE_HEALTH,
    history.quality_scorecard: history_sql.QUALITY_SCORECARD,
    history.failure_incidents: history_sql.FAILURE_INCIDENTS,
    history.flapping_checks: history_sql.FLAPPING_CHECKS,
    history.metric_drift_daily: history_sql.METRIC_DRIFT_DAILY,
    history.row_count_jumps: history_sql.ROW_COUNT_JUMPS,
    history.threshold_what_if: history_sql.THRESHOLD_WHAT_IF,
    history.results_with_definition_version: history_sql.RUNS_WITH_DEFINITION_VERSION,
    history.orphaned_tasks: history_sql.ORPHANED_TASKS,
    history.silenced_failures: history_sql.SILENCED_FAILURES,
    lineage.downstream_impact: lineage_sql.DOWNSTREAM_IMPACT,
    lineage.failure_root_causes: lineage_sql.FAILURE_ROOT_CAUSES,
    lineage.check_run_order: lineage_sql.CHECK_RUN_ORDER,
    lineage.failure_spread_by_link: lineage_sql.FAILURE_SPREAD_BY_LINK,
    streams.stream_definition_changes: streams_sql.VERSIONED_DEFINITIONS,
    streams.stream_edits_to_tasks: streams_sql.EDITED_TASKS,
    streams.stream_meter_freshness: streams_sql.METER_FRESHNESS,
    streams.stream_duplicate_keys: streams_sql.DUPLICATED_READINGS,
    streams.stream_consistency_windows: streams_sql.CONSISTENCY_BY_HOUR,
    streams.stream_unpublished_readings: streams_sql.UNPUBLISHED_READINGS,
    streams.stream_verdict_alerts: streams_sql.VERDICT_ALERTS,
    streams.stream_status_board: streams_sql.STATUS_BOARD,
    learning.learn_freshness_sla: learning_sql.LEARNED_FRESHNESS_SLAS,
    learning.learn_metric_thresholds: learning_sql.LEARNED_METRIC_THRESHOLDS,
    learning.forecast_row_counts: learning_sql.ROW_COUNT_FORECASTS,
    learning.feed_volume_anomalies: learning_sql.FEED_VOLUME_ANOMALIES,
}
