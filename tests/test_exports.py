"""Exports: resumable watchlist export, message encoding, CSV backfill."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cardwatch.functions.expectations import TRANSACTION_EXPECTATIONS
from cardwatch.operators import encode, refine, watchlist_export
from cardwatch.plans import batch
from cardwatch.plans.inputs import Inputs
from cardwatch.schemas import PAYLOAD_FIELDS, WATCHLIST_FIELDS
from tests.frames import normalized_rows


def _source(spark, ids):
    rows = [tuple([i] + [f"v{n}" for n in range(12)]) for i in ids]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in WATCHLIST_FIELDS))


def _landed(spark, bodies):
    return spark.createDataFrame([(f"f{i}", dt.datetime(2026, 3, 2), b) for i, b in enumerate(bodies)],
                                 "file_path string, landed_at timestamp, body string")


def test_resume_after_high_water_mark(spark):
    source = _source(spark, ["WL1", "WL2", "WL3", "WL4", "WL5", "X9"])
    landed = _landed(spark, ['{"watchlist_id": "WL1"}', '{"watchlist_id": "WL3"}', '{"watchlist_id": "WL9',
                             '{"watchlist_id": "wl7"}'])
    out = watchlist_export.resume_export(source, landed).collect()
    assert sorted(r.watchlist_id for r in out) == ["WL4", "WL5"]
    record = json.loads(out[0].record)
    assert list(record) == WATCHLIST_FIELDS and all(isinstance(v, str) for v in record.values())
    mark = watchlist_export.high_water_mark(landed).first()
    assert (mark.high_water_mark, mark.latest_watchlist_id) == (3, "WL3")


def test_rerun_after_landing_exports_nothing(spark, data_dir):
    raw = Inputs(spark, f"{data_dir}/sf0.01").raw
    first = watchlist_export.resume_export(raw.watchlist_source(), raw.watchlist_landed())
    newly = first.select(F.concat(F.lit("new/"), F.col("watchlist_id")).alias("file_path"),
                         F.current_timestamp().alias("landed_at"), F.col("record").alias("body"))
    assert first.count() > 0
    again = watchlist_export.resume_export(raw.watchlist_source(), raw.watchlist_landed().unionByName(newly))
    assert again.count() == 0


def test_no_mark_exports_everything(spark):
    source = _source(spark, ["WL1", "odd"])
    assert watchlist_export.resume_export(source, _landed(spark, ["{broken"])).count() == 2


def test_encoded_messages_parse_back(spark, data_dir):
    silver = Inputs(spark, f"{data_dir}/odd").transactions_silver
    messages = encode.encode_messages(silver)
    envelope = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                               F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                               F.monotonically_increasing_id().alias("offset"),
                               F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = refine.silver_transactions(refine.land_messages(envelope), rules=TRANSACTION_EXPECTATIONS)
    rounded = silver.select(*[F.round(F.col(c), 2).alias(c) if c == "amount" else
                              F.timestamp_seconds(F.floor(F.unix_micros(c) / 1e6)).alias(c)
                              if c == "transaction_timestamp" else F.col(c) for c in PAYLOAD_FIELDS])
    a = normalized_rows([tuple(r) for r in back.select(*PAYLOAD_FIELDS).collect()], PAYLOAD_FIELDS)
    b = normalized_rows([tuple(r) for r in rounded.collect()], PAYLOAD_FIELDS)
    assert a == b
    assert all(len(json.loads(r.value)) == 16 for r in messages.limit(50).collect())


def test_backfill_csv_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = batch.dimension_backfill_export(spark, root, out_path=str(tmp_path / "export"))
    merchants = Inputs(spark, root).merchants.withColumn("contact_email", F.lit("alerts@example.com"))
    assert normalized_rows([tuple(r) for r in out.collect()], out.columns) == \
        normalized_rows([tuple(r) for r in merchants.collect()], merchants.columns)
    replaced = batch.dimension_backfill_export(spark, root, column="merchant_risk", value="LOW",
                                               out_path=str(tmp_path / "export2"))
    assert replaced.columns == merchants.columns[:-1]
    assert {r.merchant_risk for r in replaced.collect()} == {"LOW"}
