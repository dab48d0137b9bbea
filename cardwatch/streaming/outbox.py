"""The notification outbox fed by both alert tables, batch by batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import notifications
from cardwatch.streaming.common import RunOptions, ledger_of


def start_outbox(spark: SparkSession, high_value: str, watchlist: str, outbox: str,
                 counts: str, checkpoint: str, run: RunOptions = RunOptions()) -> StreamingQuery:
    """Render the alerts of two tables, written batch by batch, into the outbox.

    The stream follows the tables' ledgers, not their files: a batch of alerts
    is read once, after it has finished, even if a crash made its table write
    it twice. Each micro-batch's messages replace the outbox partitions
    (batch_id, alert_type) of that batch, and its notification counts replace
    the counts partition of that batch, so replaying a batch leaves both tables
    unchanged. Rendering is column expressions only: a bad alert becomes a
    REJECTED message and never stops its batch.
    """
    renderers = {high_value: notifications.render_high_value, watchlist: notifications.render_watchlist}
    finished = [ledger_of(spark, table).finished().withColumn("table", F.lit(table)) for table in renderers]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ready: dict[str, list[str]] = {}
        for row in batch.collect():  # one row for each finished batch of alerts
            ready.setdefault(row.table, []).append(f"{row.table}/batch_id={row.batch_id}")
        if not ready:
            return
        messages = reduce(DataFrame.unionByName, (
            renderers[table](spark.read.parquet(*paths), batch_id) for table, paths in ready.items()))
        messages.persist()
        try:
            notifications.write_outbox(messages, outbox)
            (notifications.notification_counts(messages).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts))
        finally:
            messages.unpersist()

    writer = (finished[0].union(finished[1]).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName("outbox"))
    return run.apply(writer).start()


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox).select(*notifications.OUTBOX_COLUMNS)
