"""Tables that last from run to run, with a commit log.

A table is a folder.  Its rows lie in parts (hash buckets of a key, or days), and a load writes only
the parts it changes, each time into a new folder.  The load becomes visible when its records are
appended to the log: one per load, which names the version written, the watermark and the figures
of the run history together (``details`` has those that only some tables keep).  A run that dies before that leaves the table, the watermark and the
history as they were, and the next one starts from there.

Folders of superseded versions stay in place, so readers that still use them are not disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.schemas import struct_type

PART, VERSION = "_part", "_version"
LOG = (
    "load bigint, rows_read bigint, bad_rows bigint, status string, next_watermark bigint, "
    "target_rows bigint, version string, parts array<struct<part:bigint,rows:bigint>>, details map<string,bigint>"
)


def read_or_none(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet files below ``path``, or ``None`` if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass
class State:
    """What the log says: loads so far, and the version and row count of each part."""

    records: list[Row] = field(default_factory=list)
    parts: dict[int, tuple[str, int]] = field(default_factory=dict)

    @property
    def last_load(self) -> int | None:
        return self.records[-1]["load"] if self.records else None

    @property
    def last_success(self) -> int | None:
        return max((r["load"] for r in self.records if r["status"] == "success"), default=None)

    @property
    def rows(self) -> int:
        return sum(n for _, n in self.parts.values())


class LastingTable:
    """A table below ``root`` under a stable ``name``; ``schema`` has all columns but the part."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str | StructType):
        self.spark, self.path = spark, f"{root.rstrip('/')}/{name}"
        self.schema = struct_type(schema) if isinstance(schema, str) else schema

    def log(self) -> DataFrame:
        """One row per load, refused ones included."""
        log = read_or_none(self.spark, f"{self.path}/log", LOG)
        return self.spark.createDataFrame([], LOG) if log is None else log

    def state(self) -> State:
        """The log, read to the Spark driver: a row per load and a number per part that it wrote."""
        state = State(sorted(self.log().collect(), key=lambda r: r["load"]))
        for record in state.records:
            for part, rows in record["parts"] or []:
                state.parts[part] = (record["version"], rows)
        return state

    def read(self, state: State | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of some parts; other parts' files are not even listed."""
        live = (state or self.state()).parts
        chosen = sorted(live if parts is None else set(parts) & set(live))
        paths = [f"{self.path}/data/{VERSION}={live[p][0]}/{PART}={p}" for p in chosen if live[p][1]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, touched: Iterable[int]) -> tuple[str, list[tuple[int, int]]]:
        """Write ``rows`` (with their part) as the new content of the ``touched`` parts.

        Nothing is visible before ``commit``.  Returns the version and each touched part's row count.
        """
        version = uuid.uuid4().hex[:12]
        path = f"{self.path}/data/{VERSION}={version}"
        rows.select(*self.schema.names, F.col(PART).cast("bigint")).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        counts = {r[PART]: r["count"] for r in self.spark.read.schema(f"{PART} bigint").parquet(path).groupBy(PART).count().collect()}
        return version, [(p, counts.get(p, 0)) for p in sorted({*touched, *counts})]

    def commit(self, records: Sequence[tuple]) -> None:
        """Append the records of one or more loads in a single file, which makes them visible together."""
        named = [dict(zip(struct_type(LOG).names, r)) for r in records]
        for record in named:
            record["parts"] = record["parts"] and [{"part": p, "rows": n} for p, n in record["parts"]]
        rows = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(named)), f"array<struct<{LOG}>>")))
        rows.write.mode("append").parquet(f"{self.path}/log")

    def replace(self, rows: DataFrame, load: int) -> None:
        """Replace the whole table by ``rows`` (with their part) as load number ``load``."""
        version, parts = self.write(rows, self.state().parts)
        total = sum(n for _, n in parts)
        self.commit([(load, total, 0, "success", None, total, version, parts, None)])
