"""Merge strategies: how a delta is applied to a current-state table.

``T`` is the target, ``D`` the delta and ``+`` a bag union.  A missing target counts as empty.
None of the strategies removes duplicates unless it says so, and a key deleted at the source
stays in a keyed target.

Each function applies one delta to a DataFrame.  ``replay_upserts`` gives what keyed upserts of a whole
landed history leave, in one pass.  Loads into lasting tables, many nights at once, are in
``operators.loads``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _all_set(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def anti_join_keys(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in the delta.

    Keys compare column by column with ``=``, so a null key part never matches and a null-keyed
    target row survives.  The delta side is reduced to its distinct keys before the shuffle.
    """
    return target.join(delta.select(*keys).distinct(), on=list(keys), how="left_anti")


def upsert_by_key(target: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                  null_as: dict | None = None) -> DataFrame:
    """``(T anti D) + D``: whole rows are replaced and the delta wins whatever its timestamps."""
    if null_as:
        delta = delta.fillna(null_as, subset=list(null_as))
    if target is None:
        return delta
    return anti_join_keys(target, delta, keys).unionByName(delta)


def replace_groups(target: DataFrame | None, delta: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Keyed upsert on a non-unique key: every old row of a touched group goes."""
    return upsert_by_key(target, delta, group_keys)


def upsert_by_composite_key(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert on several columns compared separately (never concatenated)."""
    return upsert_by_key(target, delta, keys)


def restate_slices(target: DataFrame | None, delta: DataFrame, slice_cols: Sequence[Column | str]) -> DataFrame:
    """Replace every slice found in the delta.  ``slice_cols`` build the slice key, e.g. a
    trimmed, lower-cased dimension name and a date."""
    names = [f"_slice{i}" for i in range(len(slice_cols))]

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("*", *[(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(slice_cols, names)])

    d = keyed(delta)
    if target is None:
        return delta
    kept = anti_join_keys(keyed(target), d, names).drop(*names)
    return kept.unionByName(delta)


def replace_tail_from_mark(target: DataFrame | None, delta: DataFrame, time_col: str, mark: int) -> DataFrame:
    """``T[time < mark] + D``.  An empty delta still cuts the tail; undated rows fall away."""
    if target is None:
        return delta
    return target.where(F.col(time_col) < F.lit(mark)).unionByName(delta)


def replace_tail_from_delta(target: DataFrame | None, delta: DataFrame, time_col: str,
                            fallback: int | None = None, keep_undated: bool = False) -> DataFrame:
    """``T[time < min(D.time)] + D``.

    When the delta has no dated row the cut is ``fallback`` if given, else every dated target
    row stays.  Undated target rows survive only with ``keep_undated``.
    """
    if target is None:
        return delta
    cut = delta.agg(F.min(time_col).alias("_cut"))
    if fallback is not None:
        cut = cut.select(F.coalesce("_cut", F.lit(fallback)).alias("_cut"))
    dated = F.col(time_col).isNotNull() & (F.col("_cut").isNull() | (F.col(time_col) < F.col("_cut")))
    keep = dated | F.col(time_col).isNull() if keep_undated else dated
    kept = target.crossJoin(F.broadcast(cut)).where(keep).drop("_cut")
    return kept.unionByName(delta)


def replace_versions(target: DataFrame | None, delta_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all rows of each version key in the (already flattened) delta; the retained
    target rows are de-duplicated."""
    if target is None:
        return delta_rows
    return anti_join_keys(target, delta_rows, keys).distinct().unionByName(delta_rows)


def append_and_compact(target: DataFrame | None, delta: DataFrame, keys: Sequence[str], max_col: str) -> DataFrame:
    """Append, then keep one row per key (nulls group together) with the greatest ``max_col``.
    Columns other than the keys and ``max_col`` are dropped."""
    both = delta if target is None else target.select(*keys, max_col).unionByName(delta.select(*keys, max_col))
    return both.groupBy(*keys).agg(F.max(max_col).alias(max_col))


def replay_upserts(history: DataFrame, keys: Sequence[str], night: str = "extracted_at") -> DataFrame:
    """Keyed upserts night after night, in one pass.

    A row survives when its night is the latest night that carried its key; repeats within that
    night stay.  Rows with a null key part never match a later delta, so they all survive.  The
    latest night per key is a map-side-combined aggregate, joined back on (key, night).
    """
    keys = list(keys)
    dated = history.where(_all_set(keys))
    latest = dated.groupBy(*keys).agg(F.max(night).alias(night))
    kept = dated.join(latest, on=keys + [night], how="left_semi")
    return kept.unionByName(history.where(_any_null(keys)))
