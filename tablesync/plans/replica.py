"""Near-real-time order replicas: health checks, reseeding and polling cycles.

A replica is a second copy of an order table kept current between nightly loads.  Its health
compares row counts with the source; a missing or ``BAD`` replica is reseeded wholesale, and a
polling cycle bookmarks the replica by its own maxima before pulling newer source rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.joins import ORDER_LINE_VIEW
from tablesync.operators.lifetimes import UNTIL, until_replaced
from tablesync.operators.loads import BAD, KeyedUpsert, load_pending
from tablesync.operators.merge import union_all
from tablesync.operators.quality import replica_health
from tablesync.plans import orders
from tablesync.plans.common import NIGHT, latest_version, publish
from tablesync.plans.order_view import LOOKBACK_MS, TIMES, refresh_nights, refresh_order_line_view, settle, takeovers, with_replacement
from tablesync.session import scratch_dir
from tablesync.sinks.lasting import PART, LastingTable
from tablesync.sources.tables import read_table

# Replicas are compared as they stood after the 2026-09-15 00:02 India-time extract.
REPLICA_CUT = 1789410720
ORDER_TABLES = {"order_headers": "orderid", "order_lines": "orderlineid", "order_boms": "orderbomid"}
CURRENT = {"order_headers": orders.current_headers, "order_lines": orders.current_lines, "order_boms": orders.current_boms}


def source_rows(extracts: DataFrame, key: str) -> DataFrame:
    """The source as it stood at the last extract: the row of each key's greatest
    ``extracted_at``, copies counted once."""
    return latest_version(extracts, key).drop(NIGHT)


def replicas(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> dict[str, DataFrame]:
    """The replicas under check: the order-header replica is current, the line and BOM
    replicas stopped at ``cut``."""
    out = {}
    for name in ORDER_TABLES:
        extracts = read_table(spark, root, name)
        if name != "order_headers":
            extracts = extracts.where(F.col(NIGHT) <= F.lit(cut))
        out[name] = CURRENT[name](extracts).drop(NIGHT)
    return out


def replica_health_check(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> DataFrame:
    """Source and replica row counts per order table, graded ``GOOD`` or ``BAD``."""
    reps = replicas(spark, root, cut)
    pairs = {
        name: (read_table(spark, root, name).select(key).distinct(), reps[name])
        for name, key in ORDER_TABLES.items()
    }
    return replica_health(pairs)


def repair(spark: SparkSession, root: str, existing: dict[str, DataFrame | None],
           health: dict[str, str]) -> tuple[dict[str, DataFrame], list[tuple[str, str]]]:
    """Reseed each missing or ``BAD`` replica from its source and publish it; keep the others."""
    result, actions = {}, []
    for name, key in ORDER_TABLES.items():
        replica = existing.get(name)
        if replica is None or health.get(name) != "GOOD":
            result[name] = publish(source_rows(read_table(spark, root, name), key), f"replica_{name}")
            actions.append((name, "reseeded"))
        else:
            result[name] = replica
            actions.append((name, "kept"))
    return result, actions


def replica_repair(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> DataFrame:
    """Reseed each order replica that is missing or ``BAD`` (the BOM replica does not exist
    yet); report the action and the replica's row count afterwards."""
    existing = replicas(spark, root, cut)
    existing["order_boms"] = None
    health = {r["table_name"]: r["health"] for r in replica_health_check(spark, root, cut).collect()}
    repaired, actions = repair(spark, root, existing, health)
    parts = [
        repaired[name].agg(F.count(F.lit(1)).alias("rows_after")).select(
            F.lit(name).alias("table_name"), F.lit(action).alias("action"), "rows_after")
        for name, action in actions
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- polling cycles -----------------------------------------------------------------------------

def lasting_replica(spark: SparkSession, work: str, name: str) -> LastingTable:
    return LastingTable(spark, work, name, schemas.TABLES[name])


def reseed_if_behind(replica: LastingTable, warehouse: DataFrame, key: str, load: int) -> str:
    """Replace a replica that is missing or has fewer rows than the warehouse table by a copy of it."""
    state = replica.state()
    if state.last_load is not None and state.rows >= warehouse.count():  # a missing one needs no count
        return "kept"
    replica.replace(warehouse.withColumn(NIGHT, F.lit(load).cast("bigint")).withColumn(PART, KeyedUpsert((key,)).part()), load)
    return "reseeded"


def poll_and_upsert(replica: LastingTable, extracts: DataFrame, key: str, cycles: Sequence[int]) -> DataFrame:
    """Polling cycles in ascending order: each bookmarks the replica by its own creation and update maxima,
    pulls the source rows past either bookmark and upserts them by key.

    The source at a cycle holds the distinct rows of each key's latest extract up to then.  All bookmarks are
    settled over a few narrow columns before anything is pulled, so the replica is written once however many
    cycles there are.  A row of the replica keeps the cycle that brought it.  Returns all rows that the replica
    held since before the first cycle, with the cycle that replaced each in ``_until``.
    """
    spark, stored = replica.spark, replica.read()
    if not cycles or not replica.state().rows:  # an empty replica has no bookmarks to pull by
        return stored.withColumn(UNTIL, F.lit(None).cast("bigint"))
    landed = extracts.where(F.col(NIGHT) <= cycles[-1])
    spans = with_replacement(landed.select(key, *TIMES, NIGHT), key).where(F.col(UNTIL).isNull() | (F.col(UNTIL) > cycles[0]))
    spans = stored_once(spans.withColumnsRenamed({NIGHT: "_from", UNTIL: "_to"}), "source_versions")
    marks, _ = settle(stored, spans, cycles, -1, key)  # past a bookmark, not at it
    taken = takeovers(spans, marks, -1).select(key, "_from", "_to").distinct()
    pulled = takeovers(landed.withColumnRenamed(NIGHT, "_from").join(taken, [key, "_from"]), marks, -1)
    pulled = stored_once(pulled.select(*replica.schema.names).distinct(), "pulled")
    load_pending(replica, pulled.withColumn(BAD, F.lit(False)), KeyedUpsert((key,)))
    return until_replaced(stored.unionByName(pulled), [key], NIGHT)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, so that later steps do not compute it again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def order_replica_poll_cycle(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> DataFrame:
    """One near-real-time cycle for the order-header replica: a missing or short replica is first
    copied from the warehouse table as it stood at ``cut``, then the source is polled."""
    extracts = read_table(spark, root, "order_headers")
    replica = lasting_replica(spark, scratch_dir(spark, "order_replica"), "order_headers")
    reseed_if_behind(replica, orders.current_headers(extracts.where(F.col(NIGHT) <= cut)), "orderid", cut)
    source = stored_once(orders.source_headers(extracts).withColumn(NIGHT, F.lit(cut + 1).cast("bigint")), "order_source")
    poll_and_upsert(replica, source, "orderid", [cut + 1])
    return replica.read().select(*schemas.field_names(orders.HEADER_COLUMNS))


def run_cycles(spark: SparkSession, root: str, work: str, cut: int, cycles: Sequence[int], names: Sequence[str]) -> dict[str, str]:
    """Start the replicas ``names`` and the order-line view below ``work`` from the warehouse tables as of
    ``cut``, then poll each replica and refresh the view once per cycle; returns what was done to each at first.

    What a replica pulls does not depend on the others or the view, so each goes through all cycles in turn."""
    extracts = {name: read_table(spark, root, name) for name in names}
    replicas = {name: lasting_replica(spark, work, name) for name in names}
    actions = {
        name: reseed_if_behind(replicas[name], CURRENT[name](extracts[name].where(F.col(NIGHT) <= cut)), ORDER_TABLES[name], cut) for name in names
    }
    view = refresh_order_line_view(spark, root, warehouse=work, until=cut)
    held = {name: poll_and_upsert(replicas[name], extracts[name], ORDER_TABLES[name], cycles) for name in names}
    if cycles:
        refresh_nights(view, held["order_lines"], held["order_boms"], cycles, LOOKBACK_MS)
    return actions | {"order_line_view": "refreshed"}


def nights_after(spark: SparkSession, root: str, names: Sequence[str], cut: int) -> list[int]:
    landed = union_all(*(read_table(spark, root, name).select(NIGHT) for name in names)).where(F.col(NIGHT) > cut)
    return sorted(r[0] for r in landed.distinct().collect())


def near_real_time_refresh_cycle(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> DataFrame:
    """One whole near-real-time cycle: check and reseed the replicas, poll each from its source, then
    refresh the derived order-line table from them.

    Returns one row per table: the action taken, and the row count after the cycle.
    """
    work = scratch_dir(spark, "near_real_time")
    actions = run_cycles(spark, root, work, cut, nights_after(spark, root, list(ORDER_TABLES), cut)[-1:], list(ORDER_TABLES))
    rows = [(name, action, LastingTable(spark, work, name, "").state().rows) for name, action in actions.items()]
    return spark.createDataFrame(rows, "table_name string, action string, rows_after bigint")


def near_real_time_line_view(spark: SparkSession, root: str, cut: int = REPLICA_CUT) -> DataFrame:
    """The derived order-line table after a cycle for every extract since ``cut``, with the cycle that
    brought each row (null: it was there before)."""
    work, names = scratch_dir(spark, "near_real_time"), ["order_lines", "order_boms"]
    run_cycles(spark, root, work, cut, nights_after(spark, root, names, cut), names)
    view = LastingTable(spark, work, "order_line_view", f"{ORDER_LINE_VIEW}, {NIGHT} bigint").read()
    return view.select(*schemas.field_names(ORDER_LINE_VIEW), F.when(F.col(NIGHT) > cut, F.col(NIGHT)).alias("refreshed_at"))
