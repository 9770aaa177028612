"""Joins of the order-line rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.merge import upsert_by_key
from tablesync.schemas import struct_type

# The derived order-line layout: output column and its type.
ORDER_LINE_VIEW = (
    "orderlineid bigint, orderid bigint, productid bigint, createdat bigint, createdby string, "
    "updatedat bigint, updatedby string, dealid string, merchantid string, title string, "
    "quantity bigint, unitprice bigint, finalprice bigint, status bigint, vouchercode string, "
    "bookingdate string, endat bigint, cda string"
)
LINE_COLUMNS = ("orderlineid", "orderid", "productid", "createdat", "createdby", "updatedat", "updatedby")
BOM_COLUMNS = ("dealid", "merchantid", "title", "quantity", "unitprice", "finalprice", "status", "vouchercode", "bookingdate")


def join_lines_to_bom(lines: DataFrame, bom: DataFrame, on: str = "productid", keep: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join of order lines to their bill of materials, projected into the derived
    order-line layout, plus the line columns in ``keep``.

    Order id and audit columns come from the line, the rest from the BOM.  Prices are truncated
    toward zero to whole numbers, the booking date becomes ``yyyy-MM-dd`` text and the retired
    ``endat`` and ``cda`` columns are typed nulls.  A null product id matches nothing.
    """
    l = lines.select(*LINE_COLUMNS, *keep)
    b = bom.select(F.col(on).alias("_bom_key"), *BOM_COLUMNS)
    return to_view_layout(l.join(b, l[on] == b["_bom_key"], "inner"), keep)


def view_columns() -> list[Column]:
    """The derived order-line layout as expressions over joined line and BOM columns.

    Prices are truncated toward zero, the booking date becomes ``yyyy-MM-dd`` text and the
    retired ``endat`` and ``cda`` columns are typed nulls.
    """
    special = {
        "unitprice": F.col("unitprice").cast("bigint"),
        "finalprice": F.col("finalprice").cast("bigint"),
        "bookingdate": F.date_format("bookingdate", "yyyy-MM-dd"),
    }
    cols = []
    for f in struct_type(ORDER_LINE_VIEW).fields:
        expr = special.get(f.name)
        if expr is None:
            expr = F.col(f.name) if f.name in LINE_COLUMNS + BOM_COLUMNS else F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return cols


def to_view_layout(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project joined line and BOM columns into the derived order-line layout, plus ``keep``."""
    return joined.select(*view_columns(), *keep)


def lines_without_bom(lines: DataFrame, bom: DataFrame, keys: Sequence[str] = ("orderlineid", "productid"),
                      on: str = "productid") -> DataFrame:
    """Distinct line keys whose product id is null or matches no BOM row."""
    pairs = lines.select(*keys).distinct()
    unmatched = pairs.join(bom.select(on).distinct(), on=on, how="left_anti")
    return unmatched.select(*keys)


def changed_after(created: int | None, updated: int | None, lookback: int) -> Column:
    """Lines past either bookmark, less the look-back; a missing bookmark selects none."""
    past = F.lit(False)
    for column, mark in (("createdat", created), ("updatedat", updated)):
        if mark is not None:
            past = past | (F.col(column) >= F.lit(mark - lookback))
    return F.coalesce(past, F.lit(False))


def refresh_join_view(view: DataFrame | None, lines: DataFrame, bom: DataFrame, lookback: int = 100,
                      marks: tuple[int | None, int | None] | None = None) -> DataFrame:
    """One incremental refresh of the derived order-line table.

    Lines created or updated at or after the view's matching maximum minus ``lookback`` are
    joined to their BOM and upserted by line id.  An empty (or missing) view takes the full
    join.  Changes made only to a BOM are not picked up.  ``marks`` passes the view's
    (max createdat, max updatedat) when the caller already holds them.
    """
    if view is None:
        return join_lines_to_bom(lines, bom)
    if marks is None:
        row = view.agg(F.max("createdat").alias("c"), F.max("updatedat").alias("u")).first()
        marks = (row["c"], row["u"])
    c, u = marks
    if c is None and u is None and view.isEmpty():
        changed = lines
    else:
        changed = lines.where(changed_after(c, u, lookback))
    return upsert_by_key(view, join_lines_to_bom(changed, bom), ["orderlineid"])
