"""Every report with reference SQL gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest
from support import duckdb_rows, normalized, spark_rows, diff

from flowtally.plans.deployment import FlowDeployment
from flowtally.plans import corrections, exports, history, imports
from flowtally.plans import queries as q
from flowtally.plans.reference_sql import all_queries

QUERIES = {
    "import_flows": imports.import_flows,
    "flow_state_upsert": imports.flow_state_upsert,
    "window_flow_rollup": q.window_flow_rollup,
    "window_file_manifest": q.window_file_manifest,
    "window_from_filename": q.window_from_filename,
    "flow_header_audit": q.flow_header_audit,
    "flow_csv_scan": q.flow_csv_scan,
    "flow_row_quarantine": q.flow_row_quarantine,
    "file_quality_report": q.file_quality_report,
    "load_hosts": q.load_hosts,
    "host_row_rejects": q.host_row_rejects,
    "load_dest_map": q.load_dest_map,
    "address_hostname": q.address_hostname_report,
    "enriched_flows": q.enriched_flows,
    "application_volume_share": q.application_volume_share,
    "source_fanout": q.source_fanout,
    "distinct_sources_per_destination": q.distinct_sources_per_destination,
    "direction_mismatch_flows": q.direction_mismatch_flows,
    "hourly_application_volume": q.hourly_application_volume,
    "window_volume_series": q.window_volume_series,
    "subnet24_source_volume": q.subnet24_source_volume,
    "fingerprint_collisions": q.fingerprint_collisions,
    "host_pair_traffic_matrix": q.host_pair_traffic_matrix,
    "ip_range_join": q.ip_range_join_report,
    "host_block_conflicts": q.host_block_conflicts,
    "lookup_load_audit": q.lookup_load_audit,
    "unlabelled_addresses": q.unlabelled_addresses,
    "host_label_changes": q.host_label_changes,
    "unmapped_destinations": q.unmapped_destinations,
    "top_source_hosts": q.top_source_hosts,
    "application_port_profile": q.application_port_profile,
    "ipv4_to_integer": q.ipv4_to_integer,
    "busiest_windows": q.busiest_windows,
    "window_volume_anomalies": q.window_volume_anomalies,
    "flow_first_last_seen": q.flow_first_last_seen,
    "new_flows_per_window": q.new_flows_per_window,
    "dormant_flows": q.dormant_flows,
    "late_deliveries": q.late_deliveries,
    "overlapping_windows": q.overlapping_windows,
    "window_coverage_gaps": q.window_coverage_gaps,
    "duplicate_token_deliveries": q.duplicate_token_deliveries,
    "pending_windows": q.pending_windows,
    "flow_changes_after_cutoff": q.flow_changes_after_cutoff,
    "ingest_run_summary": q.ingest_run_summary,
    "weekly_top_applications": q.weekly_top_applications,
    "port_scan_suspects": q.port_scan_suspects,
    "daily_host_volume": q.daily_host_volume,
    "import_resume_after_stop": imports.import_resume_after_stop,
    "most_specific_match": q.most_specific_match,
    "dest_app_lookup": q.dest_app_lookup,
    "last_seen_window": q.last_seen_window,
    "flow_fingerprint": q.flow_fingerprint,
    "bad_file_isolation": q.bad_file_isolation,
    "window_backlog_order": q.window_backlog_order,
    "lenient_numeric_cast": q.lenient_numeric_cast,
    "required_field_filter": q.required_field_filter,
    "ipv4_encode_filter": q.ipv4_encode_filter,
    "hosts_csv_scan": q.hosts_csv_scan,
    "new_window_anti_join": q.new_window_anti_join,
    "report_projection": q.report_projection,
    "export_parquet": exports.export_parquet,
    "lookup_refresh": exports.lookup_refresh,
    "incremental_import": imports.incremental_import,
    "flow_state_retention": imports.flow_state_retention,
    "corrected_windows": corrections.corrected_windows,
    "service_dependencies": q.service_dependencies,
    "host_inventory": q.host_inventory,
    "monthly_burst_billing": q.monthly_burst_billing,
    "monthly_service_chargeback": q.monthly_service_chargeback,
    "export_report_text": exports.export_report_text,
    "tiered_flow_history": history.tiered_flow_history,
    "shared_flow_extract": exports.shared_flow_extract,
}


@pytest.fixture(scope="module")
def deployment(spark, sample_folder):
    return FlowDeployment(spark, sample_folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sample_folder, deployment, name):
    sql = all_queries()[name]
    columns, expected = duckdb_rows(sample_folder, sql)
    query = QUERIES[name]
    # Reports share one deployment's stages; imports and streams read the folder.
    shared = query.__module__ == q.__name__ and name != "monthly_burst_billing"
    got_columns, got = spark_rows(query(spark, deployment if shared else sample_folder))
    assert got_columns == columns
    assert normalized(got) == normalized(expected), diff(expected, got)
