"""Change-capture predicates and row filters.

These are the filters every partial export applies at its source.  They are plain ``where``
clauses over column comparisons, so Catalyst pushes them into the Parquet or JDBC scan.  A null
time never passes: ``where`` drops rows whose predicate is null, so no null guard is needed
(one would also stop the pushdown).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import period_bounds


def _passes(col: Column, mark, inclusive: bool) -> Column:
    return col >= F.lit(mark) if inclusive else col > F.lit(mark)


def changed_since_predicate(marks: int | Mapping[str, int], cols: Sequence[str] | None = None,
                            inclusive: bool = False) -> Column:
    """Any listed time column passes its mark: one shared mark or one per column."""
    if isinstance(marks, Mapping):
        pairs = list(marks.items())
    else:
        pairs = [(c, marks) for c in (cols or [])]
    if not pairs:
        raise ValueError("no time columns given")
    return reduce(lambda a, b: a | b, [_passes(F.col(c), m, inclusive) for c, m in pairs])


def changed_since(df: DataFrame, marks: int | Mapping[str, int], cols: Sequence[str] | None = None,
                  inclusive: bool = False) -> DataFrame:
    """Rows where any listed time column passes its mark (``>`` or, inclusive, ``>=``)."""
    return df.where(changed_since_predicate(marks, cols, inclusive))


def changed_since_nested(df: DataFrame, paths: Sequence[str], mark: int, inclusive: bool = True) -> DataFrame:
    """``changed_since`` on dotted paths into sub-documents.

    A path that crosses an array, written ``offers[].startAt``, passes when any element passes;
    a null or empty array adds nothing.
    """
    preds = []
    for path in paths:
        if "[]." in path:
            array_col, field = path.split("[].", 1)
            preds.append(F.exists(F.col(array_col), lambda o: _passes(o.getField(field), mark, inclusive)))
        else:
            preds.append(_passes(F.col(path), mark, inclusive))
    return df.where(reduce(lambda a, b: a | b, preds))


def changed_or_undated(df: DataFrame, marks: int | Mapping[str, int], cols: Sequence[str] | None = None,
                       null_col: str = "createdat", inclusive: bool = False) -> DataFrame:
    """``changed_since`` that also takes rows with no creation time."""
    return df.where(changed_since_predicate(marks, cols, inclusive) | F.col(null_col).isNull())


def changed_with_status(df: DataFrame, marks: int | Mapping[str, int], status: int,
                        cols: Sequence[str] | None = None, status_col: str = "status",
                        inclusive: bool = False) -> DataFrame:
    """``changed_since`` restricted to one status code."""
    return df.where(changed_since_predicate(marks, cols, inclusive) & (F.col(status_col) == F.lit(status)))


def filter_flags(df: DataFrame, **flags: bool) -> DataFrame:
    """Rows whose boolean flags equal the given values; a null flag never matches."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in flags.items()]))


def filter_date_range(df: DataFrame, col: str, period: str | None, as_of: dt.date,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose date lies in a named or explicit reporting period, both ends inclusive."""
    first, last = period_bounds(period, as_of, start, end)
    if first is None:
        return df
    return df.where(F.col(col).between(F.lit(first), F.lit(last)))
