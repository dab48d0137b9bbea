"""Continuous bronze and silver loads for transactions and watchlist files.

Both layers are written with Spark's file sink, which commits each batch to
a log inside the table folder: a restarted query resumes from its
checkpoint, and readers (batch or streaming) see every committed row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.expectations import TRANSACTION_EXPECTATIONS, enforce
from cardwatch.operators import refine
from cardwatch.operators.quality import rejected_transactions
from cardwatch.schemas import BRONZE_TRANSACTION, BRONZE_WATCHLIST, MESSAGE_KEY, SILVER_TRANSACTION
from cardwatch.streaming.common import RunOptions, write_batch_partition
from cardwatch.streaming.live_table import LiveTable

# Name of the per-batch expectation counts published with the silver load.
EXPECTATION_METRICS = "transaction_expectations"


def _file_sink(df: DataFrame, path: str, checkpoint: str, run: RunOptions, name: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(name))
    return run.apply(writer).start(path)


def start_transactions_bronze(messages: DataFrame, bronze_path: str, checkpoint: str,
                              run: RunOptions = RunOptions()) -> StreamingQuery:
    """Land broker messages (Kafka envelope stream) as the bronze table."""
    return _file_sink(refine.land_messages(messages), bronze_path, checkpoint, run, "transactions_bronze")


def expectation_counts(parsed: DataFrame, rules=TRANSACTION_EXPECTATIONS) -> DataFrame:
    """Publish each batch's rows and rule violations as observed metrics."""
    return parsed.observe(
        EXPECTATION_METRICS, F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(~r.holds()).alias(r.name) for r in rules])


def start_transactions_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                              run: RunOptions = RunOptions(), max_files_per_trigger: int | None = None,
                              rules=TRANSACTION_EXPECTATIONS) -> StreamingQuery:
    """Parse new bronze rows, count every expectation, drop rows failing the
    not-null id rules, and append the rest to silver."""
    reader = spark.readStream.schema(BRONZE_TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parsed = expectation_counts(refine.parse_transactions(reader.parquet(bronze_path)), rules)
    return _file_sink(enforce(parsed, rules), silver_path, checkpoint, run, "transactions_silver")


def silver_table(spark: SparkSession, path: str) -> LiveTable:
    """A silver transaction table whose files can be merged while it is written and read."""
    return LiveTable(spark, path, SILVER_TRANSACTION, MESSAGE_KEY)


def start_live_silver(spark: SparkSession, bronze_path: str, table: LiveTable, checkpoint: str,
                      run: RunOptions = RunOptions(), max_files_per_trigger: int | None = None,
                      compact_every: int = 100) -> StreamingQuery:
    """Refine new bronze rows into ``table`` and merge its small files after every so many batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(refine.silver_transactions(batch), batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    reader = spark.readStream.schema(BRONZE_TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(bronze_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName("transactions_live_silver"))
    return run.apply(writer).start()


def start_transactions_quarantine(spark: SparkSession, bronze_path: str, quarantine_path: str, counts_path: str,
                                  checkpoint: str, run: RunOptions = RunOptions(),
                                  rules=TRANSACTION_EXPECTATIONS) -> StreamingQuery:
    """Write the messages the silver load drops, with the rules they fail, to a
    quarantine table beside silver, so they can be inspected and replayed.

    The same pass counts every expectation. Each batch's counts are stored with the
    batch, and a repeated batch replaces its own, so their sums stay right.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        write_batch_partition(rejected_transactions(batch, rules, seen), quarantine_path, batch_id)
        counts = [(seen.get["rows_checked"], r.name, seen.get[r.name]) for r in rules]
        write_batch_partition(spark.createDataFrame(counts, "rows_checked long, expectation string, violations long"),
                              counts_path, batch_id, files=1)

    bronze = spark.readStream.schema(BRONZE_TRANSACTION).parquet(bronze_path)
    writer = bronze.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("transactions_quarantine")
    return run.apply(writer).start()


def expectation_totals(spark: SparkSession, counts_path: str) -> DataFrame:
    """Messages checked and violations per expectation, over all batches so far."""
    return (spark.read.parquet(counts_path).groupBy("expectation")
            .agg(F.sum("rows_checked").alias("rows_checked"), F.sum("violations").alias("violations")))


def start_watchlist_bronze(files: DataFrame, bronze_path: str, checkpoint: str,
                           run: RunOptions = RunOptions()) -> StreamingQuery:
    """Land newly discovered watchlist files (file_path, landed_at, body)."""
    return _file_sink(refine.land_watchlist(files), bronze_path, checkpoint, run, "watchlist_bronze")


def start_watchlist_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                           run: RunOptions = RunOptions()) -> StreamingQuery:
    """Normalise new bronze watchlist rows into silver; unreadable effective
    times are counted per batch as an observed metric."""
    bronze = spark.readStream.schema(BRONZE_WATCHLIST).parquet(bronze_path)
    silver = refine.clean_watchlist(bronze).observe(
        "watchlist_effective_from",
        F.count_if(F.col("effective_from").isNull()).alias("unparsed_effective_from"))
    return _file_sink(silver, silver_path, checkpoint, run, "watchlist_silver")
