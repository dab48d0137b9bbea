"""The monitoring run: every streaming query plus the daily customer refresh.

Layout below ``root`` (a shared folder): one folder per table and one
checkpoint per query under ``_checkpoints``. Queries are started in
dependency order; ``supervise`` restarts any query that stopped with an
error from its checkpoint, and merges each UTC day's customer changes when
the day is over. ``run_once`` drains all available input through every query and
stops, which is also how a catch-up run works.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.plans.customer_refresh import CustomerDimension
from cardwatch.schemas import LANDED_FILE, SILVER_WATCHLIST
from cardwatch.sources import broker
from cardwatch.streaming import dedup, gold, ingest, outbox, scoring
from cardwatch.streaming.common import RunOptions


class MonitoringRun:
    def __init__(self, spark: SparkSession, root: str, message_source: str, watchlist_landing: str,
                 cardholders: DataFrame, cardholder_updates: DataFrame, merchants: DataFrame,
                 first_day: dt.date, kafka: dict[str, str] | None = None):
        """``first_day`` is the first one whose customer changes ``cardholders``
        lacks. ``message_source`` is a folder of landed broker messages, unless
        ``kafka`` options are given; ``watchlist_landing`` holds the landed
        watchlist file manifest (file_path, landed_at, body)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.message_source = message_source
        self.watchlist_landing = watchlist_landing
        self.cardholders = cardholders
        self.cardholder_updates = cardholder_updates
        self.merchants = merchants
        self.first_day = first_day
        self.kafka = kafka
        self.customers_store = CustomerDimension(spark, self.path("customers"))
        self.queries: dict[str, StreamingQuery] = {}
        self._starters: dict[str, Callable[[RunOptions], StreamingQuery]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # -- customer dimension --------------------------------------------------
    def refresh_customers(self, through: dt.date) -> None:
        """Merge all changes up to the end of a day, in one run however many days are missing."""
        self.customers_store.initial_load(self.cardholders, self.first_day)
        self.customers_store.run_day(self.cardholder_updates, through)

    def customers(self) -> DataFrame:
        return self.customers_store.silver()

    def watchlist(self) -> DataFrame:
        return self.spark.read.schema(SILVER_WATCHLIST).parquet(self.path("watchlist_silver"))

    # -- queries ---------------------------------------------------------------
    def _messages(self) -> DataFrame:
        if self.kafka:
            return broker.read_kafka(self.spark, self.kafka)
        return broker.read_landed_messages(self.spark, self.message_source)

    def _silver(self) -> DataFrame:
        return gold.read_silver_stream(self.spark, self.path("silver"))

    def _define(self) -> list[tuple[str, Callable[[RunOptions], StreamingQuery]]]:
        s, p, c = self.spark, self.path, self.checkpoint
        return [
            ("transactions_bronze", lambda run: ingest.start_transactions_bronze(
                self._messages(), p("bronze"), c("transactions_bronze"), run)),
            ("transactions_silver", lambda run: ingest.start_transactions_silver(
                s, p("bronze"), p("silver"), c("transactions_silver"), run)),
            ("transactions_quarantine", lambda run: ingest.start_transactions_quarantine(
                s, p("bronze"), p("quarantine"), p("expectation_counts"), c("transactions_quarantine"), run)),
            ("watchlist_bronze", lambda run: ingest.start_watchlist_bronze(
                s.readStream.schema(LANDED_FILE).parquet(self.watchlist_landing),
                p("watchlist_bronze"), c("watchlist_bronze"), run)),
            ("watchlist_silver", lambda run: ingest.start_watchlist_silver(
                s, p("watchlist_bronze"), p("watchlist_silver"), c("watchlist_silver"), run)),
            ("high_value_alerts", lambda run: gold.start_high_value_alerts(
                s, self._silver(), self.customers, p("gold_high_value"), c("high_value_alerts"), run)),
            ("watchlist_alerts", lambda run: gold.start_watchlist_alerts_static(
                s, self._silver(), self.watchlist, self.customers, p("gold_watchlist"),
                c("watchlist_alerts"), run)),
            ("counts_tumbling", lambda run: gold.start_window_counts(
                s, self._silver(), p("gold_counts_tumbling"), c("counts_tumbling"), "1 minute", None, run)),
            ("counts_sliding", lambda run: gold.start_window_counts(
                s, self._silver(), p("gold_counts_sliding"), c("counts_sliding"), "5 minutes", "1 minute", run)),
            ("fraud_scores", lambda run: scoring.start_fraud_scores(
                s, self._silver(), scoring.DailyCustomers(self.customers_store, self.merchants), p("gold_scores"),
                c("fraud_scores"), run)),
            ("dedup_transactions", lambda run: dedup.start_dedup(
                s, self._silver(), p("silver_deduplicated"), c("dedup_transactions"), run)),
        ]

    def _outbox_starter(self, run: RunOptions) -> StreamingQuery:
        return outbox.start_outbox(
            self.spark, self.path("gold_high_value"), self.path("gold_watchlist"), self.path("outbox"), self.path("outbox_counts"), self.checkpoint("outbox"), run)

    def start_all(self, run: RunOptions = RunOptions(available_now=False)) -> dict[str, StreamingQuery]:
        """Refresh the customers, then start every query whose inputs exist.

        On a new store some tables appear only once the queries before them have
        run; ``supervise`` starts the rest then.
        """
        self.refresh_customers(_yesterday())
        self._starters = dict([*self._define(), ("outbox", self._outbox_starter)])
        for name in self._starters:
            self._start(name, run)
        return self.queries

    def _start(self, name: str, run: RunOptions) -> None:
        """Start a query, unless a table that it reads isn't there yet."""
        try:
            if name == "watchlist_alerts":
                self.watchlist()  # read by each batch, so the query itself would start without it
            self.queries[name] = self._starters[name](run)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise

    def supervise(self, run: RunOptions, poll_seconds: float = 30.0, max_restarts: int = 3,
                  healthy_seconds: float = 3600.0, until: Callable[[], bool] = lambda: False) -> None:
        """Restart stopped queries from their checkpoints; merge each day's customer changes once it is over.

        A query that fails more than ``max_restarts`` times, never running for
        ``healthy_seconds`` in between, ends the supervision.
        """
        failures: dict[str, list[float]] = {}
        refreshed = None
        while not until():
            if refreshed != (day := _yesterday()):
                self.refresh_customers(day)
                refreshed = day
            for name in self._starters:
                q = self.queries.get(name)
                if q is not None and q.isActive:
                    continue
                if q is not None and q.exception() is not None:
                    now, before = time.monotonic(), failures.get(name, [])
                    if before and now - before[-1] > healthy_seconds:
                        before = []
                    failures[name] = [*before, now]
                    if len(failures[name]) > max_restarts:
                        raise RuntimeError(f"{name} failed {len(failures[name])} times: {q.exception()}")
                self._start(name, run)
            time.sleep(poll_seconds)

    def run_once(self) -> DataFrame:
        """Drain all available input through every query, in dependency order,
        and return one status row per query."""
        latest = self.cardholder_updates.agg(F.max("update_timestamp")).first()[0]
        self.refresh_customers(latest.astimezone(dt.timezone.utc).date() if latest is not None else self.first_day)
        run = RunOptions(available_now=True)
        status = []
        for name, starter in self._define() + [("outbox", self._outbox_starter)]:
            q = starter(run)
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"{name}: {q.exception()}")
            rows = sum(int(p.numInputRows) for p in q.recentProgress)
            status.append((name, len(q.recentProgress), rows))
        return self.spark.createDataFrame(status, "query string, batches int, input_rows long")


def _yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
