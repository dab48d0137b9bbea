"""Small hand-built inputs for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from cardwatch.schemas import CUSTOMER_SOURCE, MERCHANT, SILVER_TRANSACTION

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def txn(offset: int, seconds: float | None, **fields) -> dict:
    base = {
        "transaction_id": f"TXN{offset:06d}", "customer_id": "CUST1", "card_number": "4000000000000001",
        "merchant_id": "MER1", "merchant_name": "Test Shop", "merchant_category": "Shopping",
        "amount": 100.0, "currency": "INR", "transaction_type": "PURCHASE", "payment_channel": "POS",
        "device_id": "DEV1", "city": "Mumbai", "country": "India",
        "transaction_timestamp": at(seconds) if seconds is not None else None,
        "is_international": False, "status": "APPROVED",
        "kafka_topic": "t", "kafka_partition": 0, "kafka_offset": offset,
        "kafka_timestamp": at(seconds if seconds is not None else 0),
        "bronze_ingestion_timestamp": T0, "silver_ingestion_timestamp": T0,
    }
    base.update(fields)
    return base


def silver_df(spark, rows: list[dict]):
    names = SILVER_TRANSACTION.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SILVER_TRANSACTION)


def customer(customer_id: str = "CUST1", **fields) -> dict:
    base = {c: None for c in CUSTOMER_SOURCE.fieldNames()}
    base.update({"customer_id": customer_id, "first_name": "Asha", "last_name": "Rao",
                 "email": f"{(customer_id or 'none').lower()}@example.com", "trusted_device_id": "DEV1",
                 "preferred_country": "India", "transaction_limit": None, "update_timestamp": T0,
                 "account_open_date": "2020-01-01"})
    base.update(fields)
    return base


def customers_df(spark, rows: list[dict]):
    names = CUSTOMER_SOURCE.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], CUSTOMER_SOURCE)


def merchants_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, MERCHANT)


def messages_df(spark, payloads: list[str | None]):
    """Broker messages around the given payload texts."""
    from cardwatch.schemas import MESSAGE_ENVELOPE
    rows = [(None, None if p is None else p.encode("utf-8"), "t", 0, i, T0, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def payload(**fields) -> str:
    base = {"transaction_id": "TXN1", "customer_id": "CUST1", "card_number": "4000000000000001",
            "merchant_id": "MER1", "amount": 10.5, "transaction_timestamp": "2026-03-02T10:00:00Z",
            "is_international": False}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})
