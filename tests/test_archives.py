"""Zipped vendor files.  The archives are made up for the test."""

import csv
import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tablesync.plans.events import load_mailing_keys, read_event_archives
from tablesync.sources.archives import BATCH_ROWS, read_zipped_csv

from helpers import bag

HEADER = ["issueid", "issuename", "timesent", "mailing_id", "subject", "mailing_name"]


def archive(folder, day, **members):
    with zipfile.ZipFile(folder / f"mail_{day}.zip", "w") as z:
        for name, rows in members.items():
            text = io.StringIO(newline="")
            csv.writer(text).writerows(rows)
            z.writestr(f"{name}_{day}.csv", text.getvalue())


def test_each_member_is_a_partition_read_in_batches(spark, tmp_path):
    awkward = ["a,b", 'say "hi"', "two\r\nlines", " padded ", "漢字 🙂", ""]
    many = [[str(k), "x" * (k % 7)] for k in range(BATCH_ROWS * 2 + 3)]
    archive(tmp_path, "20260701", one=[awkward], two=many)
    archive(tmp_path, "20260702", one=[["z"]], empty=[])
    got = read_zipped_csv(spark, str(tmp_path))
    assert got.rdd.getNumPartitions() == 4
    assert [r["fields"] for r in got.where(F.col("member") == "one_20260701.csv").collect()] == [awkward]
    two = got.where(F.col("member").startswith("two")).orderBy("record_no").collect()
    assert [r["fields"] for r in two] == many and two[-1]["record_no"] == len(many)
    assert {r["member"] for r in read_zipped_csv(spark, str(tmp_path), "one*").select("member").distinct().collect()} == {"one_20260701.csv", "one_20260702.csv"}


def test_mailing_keys_replace_their_day(spark, tmp_path):
    table = str(tmp_path / "table")
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    archive(first, "20260701", mailing_keys=[HEADER, ["i1", "Issue 1", "1782844200000", "20260701", 'Today, "i1"', ""]])
    archive(first, "20260702", mailing_keys=[HEADER, ["i2", "Issue 2", "5", "7", "", "m"]], events=[["x"]])
    archive(second, "20260702", mailing_keys=[HEADER, ["i3", "Issue\n3", "6", "8", "s", ""]])
    archive(second, "20260703", mailing_keys=[HEADER, ["i4", "Issue 4", "soon", "8", "s", ""], ["i5", "ok", "1", "2", "s", ""]])
    archive(second, "20260704", mailing_keys=[HEADER, ["i6", "short"]])
    load_mailing_keys(spark, str(first), table)
    got = load_mailing_keys(spark, str(second), table)
    assert bag(tuple(r) for r in got.collect()) == bag([
        (dt.date(2026, 7, 1), "i1", "Issue 1", 1782844200000, 20260701, 'Today, "i1"', None),
        (dt.date(2026, 7, 2), "i3", "Issue\n3", 6, 8, "s", None),
    ])


def test_event_archives_leave_the_keys_out(spark, tmp_path):
    archive(tmp_path, "20260701", events=[["10", "2026-07-01 10:00:00", "i1", "u1", "1.2.3.4"]], mailing_keys=[HEADER])
    (row,) = read_event_archives(spark, str(tmp_path)).collect()
    assert (row["file_date"], row["event_type_id"], row["resultcode_ip"], row["val4"]) == (dt.date(2026, 7, 1), 10, "1.2.3.4", None)
