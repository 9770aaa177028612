"""Physical plans: filters reach the scan, the e-mail decode scans once, order loads stay in the JVM."""

import io
from contextlib import redirect_stdout

from tablesync.plans import events, orders


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_change_capture_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = plan_text(orders.changed_orders_since(spark, sf0001))
    assert "PushedFilters: [Or(GreaterThan(createdat,1788201000000),GreaterThan(updatedat,1788201000000))]" in plan


def test_mail_decode_reads_the_staged_events_once(spark, sf0001):
    plan = plan_text(events.decode_mail_events(orders.read_table(spark, sf0001, "mail_events")))
    assert plan.split("\n\n")[0].count("Scan parquet") == 1
    assert "PushedFilters: [In(event_type_id" in plan


def test_order_loads_run_without_python_workers(spark, sf0001):
    plan = plan_text(orders.current_headers(orders.headers(spark, sf0001)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_keyed_replay_pre_aggregates_instead_of_windowing(spark, sf0001):
    plan = plan_text(orders.current_lines(orders.lines(spark, sf0001)))
    assert "Window" not in plan
    assert "partial_max" in plan
