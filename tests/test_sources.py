"""Sources: broker options, landed files, record exports, CSV."""

import json

from pyspark.sql import functions as F

from cardwatch.operators import refine, watchlist_export
from cardwatch.schemas import MERCHANT, WATCHLIST_FIELDS
from cardwatch.sources import broker, csvfiles, landing


def test_kafka_options_subscribe_from_earliest_over_sasl():
    # Credentials made up for the test.
    opts = broker.kafka_options("broker:9092", "card-txn-events", "user", "secret", max_offsets_per_trigger=500)
    assert opts["subscribe"] == "card-txn-events" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in opts["kafka.sasl.jaas.config"]
    assert opts["kafka.sasl.jaas.config"].startswith("org.apache.kafka.common.security.plain.PlainLoginModule")
    assert opts["maxOffsetsPerTrigger"] == "500"
    assert "kafka.security.protocol" not in broker.kafka_options("b:1", "t")


def _write_files(folder, bodies):
    folder.mkdir(parents=True, exist_ok=True)
    for i, body in enumerate(bodies):
        (folder / f"wl_{i:03d}.json").write_text(body, encoding="utf-8")


def test_landed_files_read_whole_and_stream_once(spark, tmp_path):
    bodies = [json.dumps({"watchlist_id": "WL1", "city": "Zürich"}, ensure_ascii=False),
              '{"watchlist_id": "WL2",\n "city": "Pune"}', ""]
    _write_files(tmp_path / "landing", bodies)
    files = landing.read_landed_files(spark, str(tmp_path / "landing"))
    got = {r.file_path.rsplit("/", 1)[1]: r.body for r in files.collect()}
    assert got == {"wl_000.json": bodies[0], "wl_001.json": bodies[1]}  # an empty file has no text
    bronze = refine.land_watchlist(files)
    assert sorted(r.city for r in bronze.collect()) == ["Pune", "Zürich"]

    stream = landing.read_landed_files(spark, str(tmp_path / "landing"), stream=True)
    out, chk = str(tmp_path / "bronze"), str(tmp_path / "chk")
    for _ in range(2):
        (refine.land_watchlist(stream).writeStream.format("parquet").option("checkpointLocation", chk)
         .trigger(availableNow=True).start(out).awaitTermination())
    assert spark.read.parquet(out).count() == 2


def test_exported_records_land_and_resume_to_nothing(spark, tmp_path):
    source = spark.createDataFrame([tuple([f"WL{i}"] + [f"v{n}" for n in range(12)]) for i in range(1, 6)],
                                   ", ".join(f"{f} string" for f in WATCHLIST_FIELDS))
    folder = str(tmp_path / "landing")
    _write_files(tmp_path / "landing", [json.dumps({"watchlist_id": "WL2"})])
    landed = landing.read_landed_files(spark, folder)
    export = watchlist_export.resume_export(source, landed)
    assert sorted(r.watchlist_id for r in export.collect()) == ["WL3", "WL4", "WL5"]
    landing.write_records(export, folder)
    assert watchlist_export.resume_export(source, landing.read_landed_files(spark, folder)).count() == 0


def test_csv_keeps_spaces_empty_text_and_nulls(spark, tmp_path):
    rows = [("M1", "  Café  ", "", None, "India", "HIGH", True), ("M2", 'a,"b"', "x", "Pune", "India", None, None)]
    df = spark.createDataFrame(rows, MERCHANT)
    csvfiles.write_csv(df, str(tmp_path / "out"))
    back = csvfiles.read_csv(spark, str(tmp_path / "out"), MERCHANT).orderBy("merchant_id").collect()
    assert [tuple(r) for r in back] == rows
    assert df.filter(F.col("merchant_id") == "M1").count() == 1


def test_publishing_signs_in_to_the_topic(spark, data_dir, monkeypatch):
    """The credentials are made up; the write itself is left out, as it needs a broker."""
    from cardwatch.plans.publish import transactions_publish
    from cardwatch.sources import broker
    options = broker.publish_options("broker:9092", "card-txn-events", "user", 'se"cret')
    assert options["kafka.security.protocol"] == "SASL_SSL" and options["topic"] == "card-txn-events"
    assert options["kafka.sasl.jaas.config"].endswith('username="user" password="se\\"cret";')
    assert "kafka.sasl.mechanism" not in broker.publish_options("broker:9092", "t")
    sent = []
    monkeypatch.setattr(broker, "publish_kafka", lambda messages, given: sent.append((messages, given)))
    transactions_publish(spark, f"{data_dir}/sf0.001", options)
    assert sent[0][0].columns == ["key", "value"] and sent[0][1] == options
