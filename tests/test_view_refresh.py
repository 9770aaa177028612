"""The incremental order-line view against a night-by-night rebuild in plain steps, on small extracts
made up for the test: late BOMs, clock-skewed updates, lines without product, repeated rows."""

import random

from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.joins import refresh_join_view
from tablesync.operators.merge import replay_upserts
from tablesync.plans.order_view import refresh_order_line_view

from helpers import bag


def extracts(seed):
    """Lines and BOMs of eight nights."""
    rng = random.Random(seed)
    lines, boms = [], []
    for night in range(1, 9):
        for _ in range(rng.choice([0, 2, 5])):
            product = rng.choice([None, *range(100, 106)])
            row = (rng.randrange(8), 10, product, night, night * 100 + rng.randrange(60), "a", rng.choice([None, night * 100 + rng.randrange(-300, 90)]), None, "v", night)
            lines += [row] * rng.choice([1, 1, 2])
        for _ in range(rng.choice([0, 1, 3])):
            price = rng.choice([2.7, -2.7, None])
            boms.append((rng.randrange(50, 58), 10, rng.randrange(100, 106), 1, night, "d", "m", f"t{night}", 1, price, price, 0, None, None, night))
    return lines, boms


def night_by_night(spark, lines, boms, lookback):
    view, history = None, []
    for night in sorted({r[-1] for r in lines} | {r[-1] for r in boms}):
        landed = [spark.createDataFrame([r for r in rows if r[-1] <= night], ddl) for rows, ddl in ((lines, schemas.ORDER_LINES), (boms, schemas.ORDER_BOMS))]
        current = [replay_upserts(df, [key]) for df, key in zip(landed, ("orderlineid", "orderbomid"))]
        before = view.agg(F.max("createdat"), F.max("updatedat")).first() if view is not None else (None, None)
        held = view.count() if view is not None else 0
        view = refresh_join_view(view if held else None, *current, lookback)
        view = spark.createDataFrame(view.collect(), view.schema)
        history.append((night, *before, held == 0, view.count()))
    return view, history


def test_incremental_view_equals_night_by_night_refresh(spark, tmp_path):
    for seed in (1, 4):
        lines, boms = extracts(seed)
        expected, history = night_by_night(spark, lines, boms, 40)
        ends = {"at_once": [8], "in_steps": [2, 3, 6, 8]}
        for name, nights in ends.items():
            for night in nights:
                root = str(tmp_path / f"{seed}-{name}-{night}")
                for table, rows, ddl in (("order_lines", lines, schemas.ORDER_LINES), ("order_boms", boms, schemas.ORDER_BOMS)):
                    spark.createDataFrame([r for r in rows if r[-1] <= night], ddl).write.parquet(f"{root}/{table}.parquet")
                view = refresh_order_line_view(spark, root, 40, str(tmp_path / f"warehouse-{seed}-{name}"))
            assert bag(view.read().drop("extracted_at").collect()) == bag(expected.collect())
            log = view.log().orderBy("load").collect()
            assert [(r["load"], r["details"]["created_mark"], r["details"]["updated_mark"], bool(r["details"]["full_build"]), r["target_rows"]) for r in log] == history
            sizes = [0, *(r["target_rows"] for r in log)]
            assert all(b == a - r["details"]["removed_rows"] + r["rows_read"] for a, b, r in zip(sizes, sizes[1:], log))
