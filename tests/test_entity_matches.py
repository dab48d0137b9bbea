"""Watchlist entries for devices, merchants and customers against a comparison of every pair."""

from cardwatch.plans import batch
from cardwatch.plans.inputs import Inputs

COLUMNS = {"DEVICE": "device_id", "MERCHANT": "merchant_id", "CUSTOMER": "customer_id"}


def test_matches_equal_every_pair_compared(spark, data_dir):
    folder = f"{data_dir}/odd"
    inputs = Inputs(spark, folder)
    entries = [e for e in inputs.watchlist_current.collect() if e.watch_type in COLUMNS and e.entity_id is not None]
    expected = sorted(
        (t.kafka_topic, t.kafka_partition, t.kafka_offset, e.watchlist_id, e.watch_type)
        for t in inputs.transactions_silver.collect() for e in entries
        if (t[COLUMNS[e.watch_type]] or "").upper() == e.entity_id.upper() and t[COLUMNS[e.watch_type]] is not None)
    found = batch.watchlist_entity_matches(spark, folder)
    keys = ["kafka_topic", "kafka_partition", "kafka_offset", "watchlist_id", "watch_type"]
    assert expected and sorted(tuple(r) for r in found.select(*keys).collect()) == expected
    assert found.columns[-2:] == ["watchlist_status", "watchlist_effective_from"]
