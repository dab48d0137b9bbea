"""The transaction topic: subscribing, replaying landed messages, publishing.

Messages keep the Kafka source's envelope (key, value, topic, partition,
offset, timestamp, timestampType) whichever way they arrive, so the bronze
operator is the same for a live subscription and for a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import MESSAGE_ENVELOPE

_ENVELOPE_COLUMNS = MESSAGE_ENVELOPE.fieldNames()


def sign_in_options(username: str | None, password: str | None) -> dict[str, str]:
    """PLAIN credentials over SASL_SSL, for reading and publishing alike; none without a user name."""
    if username is None:
        return {}
    # Spark ships the Kafka client unshaded, so the plain login module is
    # referenced by its own class name.
    quoted = [(text or "").replace("\\", "\\\\").replace('"', '\\"') for text in (username, password)]
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
                                  f'username="{quoted[0]}" password="{quoted[1]}";',
    }


def kafka_options(servers: str, topic: str, username: str | None = None,
                  password: str | None = None, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic from its earliest offset,
    over SASL_SSL with PLAIN credentials when they are given."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    options.update(sign_in_options(username, password))
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the topic as a stream (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load().select(*_ENVELOPE_COLUMNS)


def read_landed_messages(spark: SparkSession, path: str, *, stream: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read broker messages that a connector landed as Parquet files.

    As a stream, each new file is picked up once, oldest first; the file
    source's log in the query checkpoint remembers what was read.
    """
    if not stream:
        return spark.read.schema(MESSAGE_ENVELOPE).parquet(path)
    reader = spark.readStream.schema(MESSAGE_ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def publish_options(servers: str, topic: str, username: str | None = None, password: str | None = None) -> dict[str, str]:
    """Options for writing to one topic. A message counts as sent once all in-sync replicas have it."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all",
            "kafka.enable.idempotence": "true", **sign_in_options(username, password)}


def publish_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish keyed messages (key, value as text) in one batch (needs the Kafka connector).

    A task that is repeated sends its messages again; consumers see them as retries.
    """
    messages.select("key", "value").write.format("kafka").options(**options).save()
