"""Each job whose result SQL can state is compared with its reference SQL in DuckDB."""

import os

import pytest

from tablesync.plans import catalog, events, ledger, orders, replica, runs
from tablesync.plans import documents
from tablesync.plans.oracles import ORACLE_SQL

from helpers import bag, duckdb_rows

JOBS = {
    "order_header_incremental_load": ledger.order_header_incremental_load,
    "order_line_incremental_load": ledger.order_line_incremental_load,
    "order_bom_incremental_load": ledger.order_bom_incremental_load,
    "order_line_group_replace": orders.order_line_group_replace,
    "order_source_scan": orders.order_source_scan,
    "changed_orders_since": orders.changed_orders_since,
    "changed_or_undated_lines": orders.changed_or_undated_lines,
    "changed_orders_with_status": orders.changed_orders_with_status,
    "order_extract_export": orders.order_extract_export,
    "order_high_water_marks": orders.order_high_water_marks,
    "order_line_view_build": orders.order_line_view_build,
    "order_lines_missing_bom": orders.order_lines_missing_bom,
    "order_local_times": orders.order_local_times,
    "replica_health_check": replica.replica_health_check,
    "deals_with_changed_offers": catalog.deals_with_changed_offers,
    "deal_full_refresh": catalog.deal_full_refresh,
    "deal_snapshot_history": catalog.deal_snapshot_history,
    "location_log_tail_load": ledger.location_log_tail_load,
    "mail_event_decode_load": events.mail_event_decode_load,
    "watermark_resolution": runs.watermark_resolution,
    "dataset_spec_validation": runs.dataset_spec_validation,
    "stage_status_summary": runs.stage_status_summary,
    "run_status_derivation": runs.run_status_derivation,
    "dataset_last_success": runs.dataset_last_success,
    "attribution_extract_guard": documents.attribution_extract_guard,
    "run_history_stamp": runs.run_history_stamp,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, ORACLE_SQL[name])
    got = JOBS[name](spark, sf001).select(*cols).collect()
    assert bag(got) == bag(expected)


@pytest.mark.parametrize("name", ["order_header_incremental_load", "order_source_scan", "location_log_tail_load",
                                  "order_line_view_build", "watermark_resolution"])
def test_job_matches_reference_sql_on_untidy_tables(spark, data_dir, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    cols, expected = duckdb_rows(odd, ORACLE_SQL[name])
    got = JOBS[name](spark, odd).select(*cols).collect()
    assert bag(got) == bag(expected)
