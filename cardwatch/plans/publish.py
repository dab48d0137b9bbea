"""Publishing stored transactions to the broker."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardwatch.plans import batch
from cardwatch.sources import broker


def transactions_publish(spark: SparkSession, root: str, options: dict[str, str]) -> None:
    """Publish the encoded silver transactions to a topic, named and signed in to by
    :func:`cardwatch.sources.broker.publish_options`."""
    broker.publish_kafka(batch.transaction_messages_encode(spark, root), options)
