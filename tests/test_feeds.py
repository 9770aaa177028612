"""Tables kept current by streams.  All extracts below are made up for the test."""

from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.plans import feeds
from tablesync.sinks.lasting import PART, LastingTable

from helpers import bag


def test_order_line_view_writes_only_what_lands(spark, tmp_path):
    """Two extracts land one after the other; the second changes few lines and leaves the rest unwritten."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    boms = LastingTable(spark, str(tmp_path / "warehouse"), "order_boms", schemas.ORDER_BOMS)
    bom = "named_struct('orderbomid', id, 'productid', id % 50, 'title', concat('deal ', id))"
    boms.replace(spark.range(60).select(F.from_json(F.to_json(F.expr(bom)), schemas.ORDER_BOMS).alias("r")).select("r.*", F.lit(0).alias(PART)), 1)

    def land(lines, night):
        rows = [(line, 1, product, 1, night, None, None, None, None, night) for line, product in lines]
        spark.createDataFrame(rows, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        view = feeds.order_line_view(spark, landing, work, boms)
        return bag(view.select("orderlineid", "productid", "title", "createdat").collect())

    def joined(lines, night):
        return [(line, product, f"deal {b}", night) for line, product in lines for b in range(60) if b % 50 == product]

    first, second = [(k, k % 50) for k in range(200)] + [(None, 3)], [(5, 7), (6, 11), (7, 99), (None, 4), (300, 12)]
    assert land(first, 100) == bag(joined(first, 100))
    stays = [line for line in first if line[0] not in (5, 6)]  # line 7 has no BOM now, so its old rows stay
    assert land(second, 200) == bag(joined(stays, 100) + joined(second, 200))
    written = spark.read.parquet(f"{work}/order_line_view/data").count()
    assert written == len(joined(first, 100) + joined(second, 200))
