"""Reference SQL (DuckDB) for the batch jobs, used as independent tests.

Each statement runs over the raw tables registered as views under their own
names (txn_messages, cardholders, cardholder_updates, merchants,
watchlist_source, watchlist_landed). Times are returned as UTC wall-clock
TIMESTAMP values. Columns that hold the run clock are returned as the
statement's own clock, so only their presence can be compared.

``reference_sql(name)`` prefixes the shared definitions below to the
statement named ``name``.
"""

from __future__ import annotations

# Shared definitions: the refined tables, written once in DuckDB's dialect.
REFINED_TABLES_SQL = r"""
msg AS (
  SELECT decode(value) AS v, topic, "partition", "offset",
         timezone('UTC', "timestamp") AS kafka_timestamp, value IS NULL AS no_value
  FROM txn_messages
),
msg_valid AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM msg
),
msg_ok AS (
  SELECT * EXCLUDE (jv), CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM msg_valid
),
txn_time AS (
  SELECT *,
    CASE WHEN json_type(j, '$.transaction_timestamp') = 'VARCHAR'
         THEN json_extract_string(j, '$.transaction_timestamp') END AS ts_text
  FROM msg_ok
),
parsed_txn AS (
  SELECT
    json_extract_string(j, '$.transaction_id') AS transaction_id,
    json_extract_string(j, '$.customer_id') AS customer_id,
    json_extract_string(j, '$.card_number') AS card_number,
    json_extract_string(j, '$.merchant_id') AS merchant_id,
    json_extract_string(j, '$.merchant_name') AS merchant_name,
    json_extract_string(j, '$.merchant_category') AS merchant_category,
    CASE
        WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
          THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE)
        WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN'
          THEN CAST('NaN' AS DOUBLE)
      END AS amount,
    json_extract_string(j, '$.currency') AS currency,
    json_extract_string(j, '$.transaction_type') AS transaction_type,
    json_extract_string(j, '$.payment_channel') AS payment_channel,
    json_extract_string(j, '$.device_id') AS device_id,
    json_extract_string(j, '$.city') AS city,
    json_extract_string(j, '$.country') AS country,
    CASE
      WHEN ts_text IS NULL THEN NULL
      WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
        THEN timezone('UTC', TRY_CAST(ts_text AS TIMESTAMPTZ))
      ELSE TRY_CAST(ts_text AS TIMESTAMP)
    END AS transaction_timestamp,
    CASE WHEN json_type(j, '$.is_international') = 'BOOLEAN'
         THEN CAST(json_extract(j, '$.is_international') AS BOOLEAN) END AS is_international,
    json_extract_string(j, '$.status') AS status,
    topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
    kafka_timestamp, v AS message_value
  FROM txn_time
),
silver AS (
  SELECT * EXCLUDE (message_value) FROM parsed_txn
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND card_number IS NOT NULL AND merchant_id IS NOT NULL
),
cardholders_utc AS (
  SELECT * REPLACE (timezone('UTC', update_timestamp) AS update_timestamp) FROM cardholders
),
cardholder_updates_utc AS (
  SELECT * REPLACE (timezone('UTC', update_timestamp) AS update_timestamp) FROM cardholder_updates
),
customer_images AS (
  SELECT *, 0 AS src FROM cardholders_utc WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT *, 1 AS src FROM cardholder_updates_utc WHERE customer_id IS NOT NULL
),
customers_current AS (
  SELECT * EXCLUDE (src, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY update_timestamp IS NOT NULL DESC, update_timestamp DESC, src DESC,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
               age DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
               country DESC NULLS LAST, annual_income DESC NULLS LAST,
               customer_segment DESC NULLS LAST, account_open_date DESC NULLS LAST,
               risk_score DESC NULLS LAST, preferred_spending_min DESC NULLS LAST,
               preferred_spending_max DESC NULLS LAST, preferred_city DESC NULLS LAST,
               preferred_country DESC NULLS LAST, trusted_device_id DESC NULLS LAST,
               card_number DESC NULLS LAST, card_type DESC NULLS LAST, email DESC NULLS LAST,
               transaction_limit DESC NULLS LAST) AS rn
    FROM customer_images) WHERE rn = 1
),
customers_silver AS (
  SELECT customer_id, first_name, last_name, gender, age, city, state, country, annual_income,
         customer_segment,
         CASE WHEN regexp_full_match(account_open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(account_open_date, '%Y-%m-%d') AS DATE) END AS account_open_date,
         risk_score, preferred_spending_min, preferred_spending_max, preferred_city,
         preferred_country, trusted_device_id, card_number, card_type, email, transaction_limit
  FROM customers_current
),
customer_versions AS (
  SELECT *, update_timestamp AS valid_from,
         lead(update_timestamp) OVER (PARTITION BY customer_id ORDER BY update_timestamp) AS valid_to
  FROM (
    SELECT * EXCLUDE (src, rn) FROM (
      SELECT *, row_number() OVER (
        PARTITION BY customer_id, update_timestamp
        ORDER BY src DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST,
                 state DESC NULLS LAST, country DESC NULLS LAST, annual_income DESC NULLS LAST,
                 customer_segment DESC NULLS LAST, account_open_date DESC NULLS LAST,
                 risk_score DESC NULLS LAST, preferred_spending_min DESC NULLS LAST,
                 preferred_spending_max DESC NULLS LAST, preferred_city DESC NULLS LAST,
                 preferred_country DESC NULLS LAST, trusted_device_id DESC NULLS LAST,
                 card_number DESC NULLS LAST, card_type DESC NULLS LAST, email DESC NULLS LAST,
                 transaction_limit DESC NULLS LAST) AS rn
      FROM customer_images WHERE update_timestamp IS NOT NULL) WHERE rn = 1)
),
landed_valid AS (
  SELECT file_path, timezone('UTC', landed_at) AS landed_at, body,
         CASE WHEN json_valid(body) THEN body END AS jv
  FROM watchlist_landed WHERE body IS NOT NULL AND body <> ''
),
landed_ok AS (
  SELECT file_path, landed_at, body, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j
  FROM landed_valid
),
watchlist_bronze AS (
  SELECT
    json_extract_string(j, '$.watchlist_id') AS watchlist_id,
    json_extract_string(j, '$.watch_type') AS watch_type,
    json_extract_string(j, '$.entity_id') AS entity_id,
    json_extract_string(j, '$.risk_level') AS risk_level,
    json_extract_string(j, '$.action') AS action,
    json_extract_string(j, '$.reason_code') AS reason_code,
    json_extract_string(j, '$.reason_description') AS reason_description,
    json_extract_string(j, '$.status') AS status,
    json_extract_string(j, '$.effective_from') AS effective_from,
    json_extract_string(j, '$.reported_by') AS reported_by,
    json_extract_string(j, '$.reported_source') AS reported_source,
    json_extract_string(j, '$.country') AS country,
    json_extract_string(j, '$.city') AS city,
    CASE WHEN j IS NULL THEN body
         WHEN len(list_filter(json_keys(j), lambda k: NOT list_contains(
              ['watchlist_id', 'watch_type', 'entity_id', 'risk_level', 'action', 'reason_code',
               'reason_description', 'status', 'effective_from', 'reported_by', 'reported_source',
               'country', 'city'], k))) > 0 THEN 'rescued' END AS rescued_marker,
    list_sort(list_distinct(list_filter(coalesce(json_keys(j), []), lambda k: NOT list_contains(
              ['watchlist_id', 'watch_type', 'entity_id', 'risk_level', 'action', 'reason_code',
               'reason_description', 'status', 'effective_from', 'reported_by', 'reported_source',
               'country', 'city'], k)))) AS rescued_keys,
    file_path AS source_file_path, landed_at, j IS NOT NULL AS ok
  FROM landed_ok
),
watchlist_silver AS (
  SELECT watchlist_id, watch_type, upper(entity_id) AS entity_id, upper(risk_level) AS risk_level,
         upper(action) AS action, reason_code, reason_description, status,
         CASE WHEN regexp_full_match(effective_from, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(effective_from, 1, 3) || upper(substr(effective_from, 4, 1))
                                || lower(substr(effective_from, 5, 2)) || substr(effective_from, 7),
                                '%d-%b-%Y %H:%M:%S') END AS effective_from,
         reported_by, reported_source, country, city, source_file_path, landed_at
  FROM watchlist_bronze
),
watchlist_current AS (
  SELECT * EXCLUDE (rn, landed_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY watchlist_id
                                 ORDER BY landed_at DESC, source_file_path DESC) AS rn
    FROM watchlist_silver WHERE watchlist_id IS NOT NULL) WHERE rn = 1
),
high_value AS (
  SELECT 'ALERT-' || t.transaction_id AS alert_id, 'HIGH_VALUE_TRANSACTION' AS alert_type,
         timezone('UTC', current_timestamp) AS alert_timestamp,
         t.transaction_id, t.customer_id, c.email AS customer_email,
         concat_ws(' ', c.first_name, c.last_name) AS customer_name,
         t.amount AS transaction_amount, c.transaction_limit, t.currency, t.merchant_name,
         t.merchant_category, t.transaction_type, t.payment_channel, t.city, t.country,
         t.is_international, t.transaction_timestamp, t.status
  FROM silver t JOIN customers_silver c ON t.customer_id = c.customer_id
  WHERE t.amount > CAST(c.transaction_limit AS DOUBLE)
),
watchlist_alert AS (
  SELECT concat_ws('-', 'FRAUD', t.transaction_id, w.watchlist_id) AS alert_id,
         'FRAUD_WATCHLIST_MATCH' AS alert_type,
         timezone('UTC', current_timestamp) AS alert_timestamp,
         t.transaction_id, t.customer_id, c.email AS customer_email,
         concat_ws(' ', c.first_name, c.last_name) AS customer_name,
         t.amount AS transaction_amount, c.transaction_limit, t.currency, t.merchant_name,
         t.merchant_category, t.transaction_type, t.payment_channel,
         t.city AS transaction_city, t.country AS transaction_country, t.is_international,
         t.transaction_timestamp, t.status AS transaction_status,
         w.watchlist_id, w.watch_type, w.risk_level, w.action, w.reason_code, w.reason_description,
         w.effective_from AS watchlist_effective_from, w.reported_by, w.reported_source,
         w.city AS watchlist_city, w.country AS watchlist_country
  FROM silver t JOIN watchlist_silver w ON t.card_number = w.entity_id
  LEFT JOIN customers_silver c ON t.customer_id = c.customer_id
),
history AS (
  SELECT t.kafka_topic, t.kafka_partition, t.kafka_offset, t.transaction_id, t.customer_id,
         t.transaction_timestamp,
         (SELECT p.city FROM silver p
            WHERE p.customer_id = t.customer_id AND p.transaction_timestamp IS NOT NULL
              AND (p.transaction_timestamp, p.transaction_id, p.kafka_partition, p.kafka_offset)
                  < (t.transaction_timestamp, t.transaction_id, t.kafka_partition, t.kafka_offset)
            ORDER BY p.transaction_timestamp DESC, p.transaction_id DESC, p.kafka_partition DESC,
                     p.kafka_offset DESC LIMIT 1) AS prev_city,
         (SELECT max(p.transaction_timestamp) FROM silver p
            WHERE p.customer_id = t.customer_id AND p.transaction_timestamp IS NOT NULL
              AND (p.transaction_timestamp, p.transaction_id, p.kafka_partition, p.kafka_offset)
                  < (t.transaction_timestamp, t.transaction_id, t.kafka_partition, t.kafka_offset)
         ) AS prev_timestamp,
         (SELECT count(*) FROM silver p
            WHERE p.customer_id = t.customer_id AND p.transaction_timestamp IS NOT NULL
              AND p.transaction_timestamp >= t.transaction_timestamp - INTERVAL 30 SECOND
              AND (p.transaction_timestamp, p.transaction_id, p.kafka_partition, p.kafka_offset)
                  < (t.transaction_timestamp, t.transaction_id, t.kafka_partition, t.kafka_offset)
         ) AS n30,
         (SELECT count(*) FROM silver p
            WHERE p.customer_id = t.customer_id AND p.transaction_timestamp IS NOT NULL
              AND p.transaction_timestamp >= t.transaction_timestamp - INTERVAL 60 SECOND
              AND (p.transaction_timestamp, p.transaction_id, p.kafka_partition, p.kafka_offset)
                  < (t.transaction_timestamp, t.transaction_id, t.kafka_partition, t.kafka_offset)
         ) AS n60
  FROM silver t
),
history_features AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id,
         transaction_timestamp,
         CASE WHEN transaction_timestamp IS NOT NULL THEN prev_city END AS prev_city,
         CASE WHEN transaction_timestamp IS NOT NULL THEN prev_timestamp END AS prev_timestamp,
         CASE WHEN transaction_timestamp IS NOT NULL
              THEN (epoch_us(transaction_timestamp) - epoch_us(prev_timestamp)) / 60000000.0 END AS gap_minutes,
         transaction_timestamp IS NOT NULL AND n30 >= 5 AS velocity_burst,
         transaction_timestamp IS NOT NULL AND n60 >= 3 AS card_testing_burst
  FROM history
),
features AS (
  SELECT s.kafka_topic, s.kafka_partition, s.kafka_offset, s.transaction_id, s.customer_id,
         s.merchant_id, s.transaction_timestamp, s.amount, s.device_id, s.city, s.is_international,
         h.prev_city, h.gap_minutes, h.velocity_burst, h.card_testing_burst,
         c.customer_id IS NOT NULL AS customer_found, c.trusted_device_id,
         m.merchant_risk, m.is_blacklisted
  FROM silver s
  JOIN history_features h USING (kafka_topic, kafka_partition, kafka_offset)
  LEFT JOIN customers_silver c ON s.customer_id = c.customer_id
  LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
),
rule_flags AS (
  SELECT *,
    coalesce(NOT isnan(amount) AND amount > 100000, false) AS r_high_value,
    coalesce(prev_city = 'Delhi' AND city = 'London' AND gap_minutes <= 20, false) AS r_travel,
    coalesce(customer_found AND device_id IS DISTINCT FROM trusted_device_id, false) AS r_device,
    coalesce(merchant_risk = 'HIGH', false) AS r_risky_merchant,
    coalesce(is_blacklisted, false) AS r_blacklisted,
    coalesce(is_international, false) AS r_international,
    coalesce(velocity_burst, false) AS r_velocity,
    coalesce(NOT isnan(amount) AND amount >= 5 AND amount <= 20 AND card_testing_burst, false) AS r_testing
  FROM features
),
scores AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id, merchant_id,
         transaction_timestamp, amount,
         CAST(least(100, 40 * r_high_value::INT + 50 * r_travel::INT + 20 * r_device::INT
                         + 25 * r_risky_merchant::INT + 60 * r_blacklisted::INT
                         + 25 * r_international::INT + 45 * r_velocity::INT
                         + 30 * r_testing::INT) AS INTEGER) AS fraud_score,
         CASE WHEN r_high_value THEN 'HIGH_VALUE_TRANSACTION' WHEN r_travel THEN 'IMPOSSIBLE_TRAVEL'
              WHEN r_device THEN 'NEW_DEVICE' WHEN r_risky_merchant THEN 'HIGH_RISK_MERCHANT'
              WHEN r_blacklisted THEN 'BLACKLISTED_MERCHANT'
              WHEN r_international THEN 'INTERNATIONAL_TRANSACTION'
              WHEN r_velocity THEN 'VELOCITY_FRAUD' WHEN r_testing THEN 'CARD_TESTING'
              ELSE 'NORMAL' END AS fraud_reason,
         CASE WHEN r_blacklisted THEN 'BLACKLISTED_MERCHANT' WHEN r_travel THEN 'IMPOSSIBLE_TRAVEL'
              WHEN r_velocity THEN 'VELOCITY_FRAUD' WHEN r_high_value THEN 'HIGH_VALUE_TRANSACTION'
              WHEN r_testing THEN 'CARD_TESTING' WHEN r_risky_merchant THEN 'HIGH_RISK_MERCHANT'
              WHEN r_international THEN 'INTERNATIONAL_TRANSACTION' WHEN r_device THEN 'NEW_DEVICE'
              ELSE 'NORMAL' END AS top_reason,
         r_high_value, r_travel, r_device, r_risky_merchant, r_blacklisted, r_international,
         r_velocity, r_testing
  FROM rule_flags
)
"""

TRANSACTIONS_SILVER_SQL = """
SELECT * EXCLUDE (kafka_timestamp), kafka_timestamp,
       timezone('UTC', current_timestamp) AS bronze_ingestion_timestamp,
       timezone('UTC', current_timestamp) AS silver_ingestion_timestamp
FROM silver
"""

TRANSACTIONS_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'valid_transaction_id' AS expectation, 'drop' AS action, count(*) AS rows_checked,
         count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM parsed_txn
  UNION ALL
  SELECT 'valid_customer_id', 'drop', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM parsed_txn
  UNION ALL
  SELECT 'valid_card_number', 'drop', count(*), count(*) FILTER (WHERE card_number IS NULL) FROM parsed_txn
  UNION ALL
  SELECT 'valid_merchant_id', 'drop', count(*), count(*) FILTER (WHERE merchant_id IS NULL) FROM parsed_txn
  UNION ALL
  SELECT 'valid_amount', 'warn', count(*),
         count(*) FILTER (WHERE NOT coalesce(amount > 0 OR isnan(amount), false)) FROM parsed_txn
)
"""

REJECTED_TRANSACTIONS_SQL = """
SELECT kafka_topic AS topic, kafka_partition AS "partition", kafka_offset AS "offset",
       message_value AS value,
       list_filter([CASE WHEN transaction_id IS NULL THEN 'valid_transaction_id' END,
                    CASE WHEN customer_id IS NULL THEN 'valid_customer_id' END,
                    CASE WHEN card_number IS NULL THEN 'valid_card_number' END,
                    CASE WHEN merchant_id IS NULL THEN 'valid_merchant_id' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM parsed_txn
WHERE transaction_id IS NULL OR customer_id IS NULL OR card_number IS NULL OR merchant_id IS NULL
"""

CUSTOMERS_CURRENT_SQL = "SELECT * FROM customers_current"

CUSTOMERS_SILVER_SQL = """
SELECT *, timezone('UTC', current_timestamp) AS silver_ingestion_timestamp FROM customers_silver
"""

CUSTOMER_VERSIONS_SQL = """
SELECT *, valid_to IS NULL AS is_current FROM customer_versions
"""

CUSTOMER_CHANGES_SINCE_SQL = """
SELECT * FROM cardholder_updates_utc WHERE update_timestamp >= TIMESTAMP '2026-03-05 00:00:00'
"""

CUSTOMERS_QUALITY_REPORT_SQL = """
WITH all_rows AS (SELECT * FROM cardholders UNION ALL SELECT * FROM cardholder_updates)
SELECT 'valid_customer_id' AS expectation, 'drop' AS action, count(*) AS rows_checked,
       count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM all_rows
UNION ALL
SELECT 'valid_open_date', 'warn', count(*),
       count(*) FILTER (WHERE account_open_date IS NOT NULL AND NOT (
         regexp_full_match(account_open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(account_open_date, '%Y-%m-%d') IS NOT NULL)) FROM all_rows
"""

HIGH_VALUE_ALERTS_SQL = "SELECT * FROM high_value"

WATCHLIST_ALERTS_SQL = "SELECT * FROM watchlist_alert"

WATCHLIST_ACTIVE_ALERTS_SQL = """
SELECT concat_ws('-', 'FRAUD', t.transaction_id, w.watchlist_id) AS alert_id,
       'FRAUD_WATCHLIST_MATCH' AS alert_type, timezone('UTC', current_timestamp) AS alert_timestamp,
       t.transaction_id, t.customer_id, c.email AS customer_email,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name,
       t.amount AS transaction_amount, c.transaction_limit, t.currency, t.merchant_name,
       t.merchant_category, t.transaction_type, t.payment_channel,
       t.city AS transaction_city, t.country AS transaction_country, t.is_international,
       t.transaction_timestamp, t.status AS transaction_status,
       w.watchlist_id, w.watch_type, w.risk_level, w.action, w.reason_code, w.reason_description,
       w.effective_from AS watchlist_effective_from, w.reported_by, w.reported_source,
       w.city AS watchlist_city, w.country AS watchlist_country
FROM silver t JOIN watchlist_current w ON t.card_number = w.entity_id
LEFT JOIN customers_silver c ON t.customer_id = c.customer_id
WHERE upper(trim(w.status)) = 'ACTIVE' AND w.effective_from IS NOT NULL
  AND t.transaction_timestamp IS NOT NULL AND w.effective_from <= t.transaction_timestamp
"""

HIGH_VALUE_ALERTS_AS_OF_SQL = """
SELECT 'ALERT-' || t.transaction_id AS alert_id, 'HIGH_VALUE_TRANSACTION' AS alert_type,
       timezone('UTC', current_timestamp) AS alert_timestamp,
       t.transaction_id, t.customer_id, v.email AS customer_email,
       concat_ws(' ', v.first_name, v.last_name) AS customer_name,
       t.amount AS transaction_amount, v.transaction_limit, t.currency, t.merchant_name,
       t.merchant_category, t.transaction_type, t.payment_channel, t.city, t.country,
       t.is_international, t.transaction_timestamp, t.status
FROM silver t JOIN customer_versions v
  ON t.customer_id = v.customer_id AND v.valid_from <= t.transaction_timestamp
 AND (v.valid_to IS NULL OR v.valid_to > t.transaction_timestamp)
WHERE t.transaction_timestamp IS NOT NULL AND t.amount > CAST(v.transaction_limit AS DOUBLE)
"""

COUNTS_TUMBLING_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, transaction_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, transaction_timestamp) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS transaction_count
FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

COUNTS_SLIDING_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, transaction_timestamp) - INTERVAL (k) MINUTE AS window_start,
       time_bucket(INTERVAL 1 MINUTE, transaction_timestamp) - INTERVAL (k) MINUTE + INTERVAL 5 MINUTE AS window_end,
       count(*) AS transaction_count
FROM silver, range(5) AS r(k) WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

ALERTS_BY_HOUR_SQL = """
SELECT date_trunc('hour', transaction_timestamp) AS hour_start, alert_type,
       count(*) AS alert_count, count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT alert_type, customer_id, transaction_timestamp FROM high_value
      UNION ALL SELECT alert_type, customer_id, transaction_timestamp FROM watchlist_alert)
WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (customer_id, card_number, merchant_id, merchant_name, merchant_category,
                       amount, currency, transaction_type, payment_channel, device_id, city,
                       country, transaction_timestamp, is_international, status)) AS versions,
       CASE WHEN count(DISTINCT (customer_id, card_number, merchant_id, merchant_name,
                                 merchant_category, amount, currency, transaction_type,
                                 payment_channel, device_id, city, country,
                                 transaction_timestamp, is_international, status)) = 1
            THEN 'RETRY' ELSE 'REUSED' END AS kind,
       min(kafka_timestamp) AS first_broker_time, max(kafka_timestamp) AS last_broker_time
FROM silver GROUP BY transaction_id HAVING count(*) > 1
"""

LATE_TRANSACTIONS_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id,
       transaction_timestamp, kafka_timestamp,
       (epoch_us(kafka_timestamp) - epoch_us(transaction_timestamp)) / 1e6 AS lateness_seconds
FROM silver
WHERE transaction_timestamp IS NOT NULL
  AND (epoch_us(kafka_timestamp) - epoch_us(transaction_timestamp)) / 1e6 > 300
"""

UNKNOWN_CUSTOMER_TRANSACTIONS_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id, card_number,
       amount, currency, transaction_timestamp
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM customers_silver c WHERE c.customer_id = s.customer_id)
"""

UNKNOWN_MERCHANT_TRANSACTIONS_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, merchant_id, merchant_name,
       transaction_timestamp
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = s.merchant_id)
"""

TRANSACTIONS_BY_CHANNEL_HOUR_SQL = """
SELECT date_trunc('hour', transaction_timestamp) AS hour_start, payment_channel, currency,
       count(*) AS transactions,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total,
       max(amount) FILTER (WHERE NOT isnan(amount)) AS amount_max
FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(transaction_timestamp AS DATE) AS event_date, currency,
       count(*) AS transactions,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total,
       max(amount) FILTER (WHERE NOT isnan(amount)) AS amount_max
FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

CURRENCY_TOTALS_DAILY_SQL = """
SELECT CAST(transaction_timestamp AS DATE) AS event_date, currency, count(*) AS transactions,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total,
       count(DISTINCT customer_id) AS distinct_customers
FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_RISK_EXPOSURE_SQL = """
SELECT CAST(s.transaction_timestamp AS DATE) AS event_date, m.merchant_risk, m.is_blacklisted,
       count(*) AS transactions, count(DISTINCT s.customer_id) AS distinct_customers
FROM silver s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
WHERE s.transaction_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

WATCHLIST_MATCH_COVERAGE_SQL = """
SELECT w.watchlist_id, w.watch_type, w.entity_id, w.status,
       count(s.kafka_offset) AS matched_transactions,
       count(DISTINCT s.customer_id) AS distinct_customers,
       min(s.transaction_timestamp) AS first_match, max(s.transaction_timestamp) AS last_match
FROM watchlist_current w LEFT JOIN silver s ON s.card_number = w.entity_id
GROUP BY 1, 2, 3, 4
"""

HISTORY_FEATURES_SQL = "SELECT * FROM history_features"

FRAUD_SCORES_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id, merchant_id,
       transaction_timestamp, amount, fraud_score, fraud_reason, top_reason
FROM scores
"""

RULE_HIT_COUNTS_SQL = """
WITH totals AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE r_high_value) AS h1, count(*) FILTER (WHERE r_travel) AS h2,
         count(*) FILTER (WHERE r_device) AS h3, count(*) FILTER (WHERE r_risky_merchant) AS h4,
         count(*) FILTER (WHERE r_blacklisted) AS h5, count(*) FILTER (WHERE r_international) AS h6,
         count(*) FILTER (WHERE r_velocity) AS h7, count(*) FILTER (WHERE r_testing) AS h8
  FROM scores)
SELECT rule, CAST(weight AS INTEGER) AS weight, hits,
       CASE WHEN n > 0 THEN hits / n ELSE 0.0 END AS share
FROM totals, LATERAL (VALUES ('HIGH_VALUE_TRANSACTION', 40, h1), ('IMPOSSIBLE_TRAVEL', 50, h2),
                             ('NEW_DEVICE', 20, h3), ('HIGH_RISK_MERCHANT', 25, h4),
                             ('BLACKLISTED_MERCHANT', 60, h5), ('INTERNATIONAL_TRANSACTION', 25, h6),
                             ('VELOCITY_FRAUD', 45, h7), ('CARD_TESTING', 30, h8)) AS r(rule, weight, hits)
"""

CUSTOMER_SESSIONS_SQL = """
WITH ordered AS (
  SELECT customer_id, merchant_id, transaction_timestamp,
         lag(transaction_timestamp) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp) AS prev_ts
  FROM silver WHERE transaction_timestamp IS NOT NULL),
marked AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR transaction_timestamp - prev_ts > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered)
SELECT customer_id, min(transaction_timestamp) AS session_start,
       max(transaction_timestamp) AS session_last, count(*) AS transactions,
       count(DISTINCT merchant_id) AS distinct_merchants
FROM marked GROUP BY customer_id, session_no
"""

SHARED_CARDS_SQL = """
WITH per_card AS (
  SELECT card_number, count(DISTINCT customer_id) AS customer_count,
         list_sort(list(DISTINCT customer_id)) AS customer_ids, count(*) AS transactions
  FROM silver GROUP BY card_number HAVING count(DISTINCT customer_id) >= 2),
holders AS (
  SELECT card_number, list_sort(list(customer_id)) AS holder_ids
  FROM customers_silver WHERE card_number IS NOT NULL GROUP BY card_number)
SELECT p.card_number, p.customer_count, p.customer_ids, p.transactions,
       coalesce(h.holder_ids, []::VARCHAR[]) AS holder_ids
FROM per_card p LEFT JOIN holders h USING (card_number)
"""

TOP_ALERTING_MERCHANTS_SQL = """
WITH hv AS (SELECT merchant_name, count(*) AS n FROM high_value WHERE merchant_name IS NOT NULL GROUP BY 1),
     wl AS (SELECT merchant_name, count(*) AS n FROM watchlist_alert WHERE merchant_name IS NOT NULL GROUP BY 1),
     both_types AS (
       SELECT coalesce(hv.merchant_name, wl.merchant_name) AS merchant_name,
              coalesce(hv.n, 0) AS high_value_alerts, coalesce(wl.n, 0) AS watchlist_alerts
       FROM hv FULL JOIN wl USING (merchant_name))
SELECT CAST(row_number() OVER (ORDER BY high_value_alerts + watchlist_alerts DESC, merchant_name) AS INTEGER) AS rank,
       merchant_name, high_value_alerts, watchlist_alerts,
       high_value_alerts + watchlist_alerts AS alert_count
FROM both_types ORDER BY rank LIMIT 20
"""

NOTIFICATION_COUNTS_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, alert_type, count(*) AS total,
       count(*) FILTER (WHERE customer_email IS NOT NULL AND transaction_amount IS NOT NULL) AS ready,
       count(*) FILTER (WHERE customer_email IS NULL OR transaction_amount IS NULL) AS rejected
FROM (SELECT alert_type, customer_email, transaction_amount FROM high_value
      UNION ALL SELECT alert_type, customer_email, transaction_amount FROM watchlist_alert)
GROUP BY alert_type
"""

SPEND_OUTSIDE_PREFERRED_RANGE_SQL = """
SELECT s.kafka_topic, s.kafka_partition, s.kafka_offset, s.transaction_id, s.customer_id, s.amount,
       s.currency, c.preferred_spending_min, c.preferred_spending_max,
       CASE WHEN s.amount < CAST(c.preferred_spending_min AS DOUBLE) THEN 'BELOW' ELSE 'ABOVE' END AS direction
FROM silver s JOIN customers_silver c ON s.customer_id = c.customer_id
WHERE NOT isnan(s.amount)
  AND (s.amount < CAST(c.preferred_spending_min AS DOUBLE) OR s.amount > CAST(c.preferred_spending_max AS DOUBLE))
"""


TRANSACTIONS_BRONZE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType,
       timezone('UTC', current_timestamp) AS ingestion_timestamp
FROM txn_messages
"""

CUSTOMERS_BRONZE_LOAD_SQL = """
SELECT *, timezone('UTC', current_timestamp) AS ingestion_timestamp FROM cardholders_utc
"""

CUSTOMERS_DAILY_REFRESH_SQL = CUSTOMERS_SILVER_SQL

WATCHLIST_CURRENT_SQL = "SELECT * FROM watchlist_current"

WATCHLIST_HIGH_WATER_MARK_SQL = """
WITH ids AS (
  SELECT watchlist_id, TRY_CAST(substr(watchlist_id, 3) AS BIGINT) AS n
  FROM watchlist_bronze WHERE ok AND regexp_full_match(watchlist_id, 'WL[0-9]+'))
SELECT max(n) AS high_water_mark,
       min(watchlist_id) FILTER (WHERE n = (SELECT max(n) FROM ids WHERE n > 0)) AS latest_watchlist_id
FROM ids WHERE n > 0
"""

WATCHLIST_RESCUED_FIELDS_SQL = """
SELECT source_file_path, watchlist_id, NOT ok AS is_malformed,
       CASE WHEN ok THEN rescued_keys ELSE []::VARCHAR[] END AS rescued_keys
FROM watchlist_bronze WHERE rescued_marker IS NOT NULL
"""

WATCHLIST_QUALITY_REPORT_SQL = """
WITH w AS (
  SELECT b.*, s.effective_from AS silver_effective_from
  FROM watchlist_bronze b JOIN watchlist_silver s USING (source_file_path))
SELECT 'malformed_body' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT ok) AS violations FROM w
UNION ALL SELECT 'rescued_fields', count(*), count(*) FILTER (WHERE rescued_marker IS NOT NULL) FROM w
UNION ALL SELECT 'missing_watchlist_id', count(*), count(*) FILTER (WHERE watchlist_id IS NULL) FROM w
UNION ALL SELECT 'unreadable_effective_from', count(*),
       count(*) FILTER (WHERE effective_from IS NOT NULL AND silver_effective_from IS NULL) FROM w
"""

DEDUPLICATED_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn), timezone('UTC', current_timestamp) AS bronze_ingestion_timestamp,
       timezone('UTC', current_timestamp) AS silver_ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, customer_id, card_number, merchant_id, merchant_name,
                 merchant_category, amount, currency, transaction_type, payment_channel, device_id,
                 city, country, transaction_timestamp, is_international, status
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn
  FROM silver) WHERE rn = 1
"""

SCORING_CONTEXT_SQL = """
SELECT s.kafka_topic, s.kafka_partition, s.kafka_offset, s.transaction_id, s.customer_id,
       s.merchant_id, s.device_id, s.country, s.is_international,
       c.customer_id IS NOT NULL AS customer_found, c.trusted_device_id, c.preferred_country,
       m.merchant_id IS NOT NULL AS merchant_found, m.merchant_risk, m.is_blacklisted,
       s.country <> c.preferred_country AS derived_international
FROM silver s LEFT JOIN customers_silver c ON s.customer_id = c.customer_id
LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
"""

INTERNATIONAL_FLAG_CHECK_SQL = """
SELECT s.kafka_topic, s.kafka_partition, s.kafka_offset, s.transaction_id, s.customer_id,
       s.country, c.preferred_country, s.is_international,
       s.country <> c.preferred_country AS derived_international
FROM silver s LEFT JOIN customers_silver c ON s.customer_id = c.customer_id
WHERE s.is_international IS DISTINCT FROM (s.country <> c.preferred_country)
"""

FIRED_RULES_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, customer_id, rule,
       CAST(weight AS INTEGER) AS weight
FROM scores, LATERAL (VALUES ('HIGH_VALUE_TRANSACTION', 40, r_high_value),
                             ('IMPOSSIBLE_TRAVEL', 50, r_travel), ('NEW_DEVICE', 20, r_device),
                             ('HIGH_RISK_MERCHANT', 25, r_risky_merchant),
                             ('BLACKLISTED_MERCHANT', 60, r_blacklisted),
                             ('INTERNATIONAL_TRANSACTION', 25, r_international),
                             ('VELOCITY_FRAUD', 45, r_velocity), ('CARD_TESTING', 30, r_testing))
     AS r(rule, weight, fired)
WHERE fired
"""

RUN_SUMMARY_SQL = """
SELECT count(*) AS transactions, count(*) FILTER (WHERE fraud_score > 0) AS flagged,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE fraud_score > 0)) / count(*) END AS fraud_share,
       min(transaction_timestamp) AS first_event, max(transaction_timestamp) AS last_event,
       (epoch_us(max(transaction_timestamp)) - epoch_us(min(transaction_timestamp))) / 1e6 AS span_seconds,
       CASE WHEN epoch_us(max(transaction_timestamp)) - epoch_us(min(transaction_timestamp)) > 0
            THEN count(transaction_timestamp)
                 / ((epoch_us(max(transaction_timestamp)) - epoch_us(min(transaction_timestamp))) / 1e6)
       END AS mean_rate
FROM scores
"""

SCORE_DISTRIBUTION_DAILY_SQL = """
SELECT CAST(transaction_timestamp AS DATE) AS event_date,
       CASE WHEN fraud_score = 0 THEN '0' WHEN fraud_score < 25 THEN '1-24'
            WHEN fraud_score < 50 THEN '25-49' WHEN fraud_score < 75 THEN '50-74'
            ELSE '75-100' END AS score_band,
       count(*) AS transactions
FROM scores WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

TOP_RISKY_CUSTOMERS_SQL = """
WITH per_customer AS (
  SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE fraud_score > 0) AS flagged,
         CAST(sum(fraud_score) AS BIGINT) AS total_score, max(fraud_score) AS max_score
  FROM scores GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, total_score DESC, customer_id) AS INTEGER) AS rank,
       customer_id, transactions, flagged, total_score, max_score
FROM per_customer ORDER BY rank LIMIT 100
"""

CUSTOMER_RISK_PROFILE_SQL = """
WITH profile AS (
  SELECT customer_id, count(*) AS transactions, min(transaction_timestamp) AS first_seen,
         max(transaction_timestamp) AS last_seen, max(fraud_score) AS max_fraud_score,
         count(*) FILTER (WHERE fraud_score > 0) AS flagged
  FROM scores GROUP BY customer_id),
hv AS (SELECT customer_id, count(*) AS n FROM high_value GROUP BY customer_id),
wl AS (SELECT customer_id, count(*) AS n FROM watchlist_alert GROUP BY customer_id)
SELECT p.*, coalesce(hv.n, 0) AS high_value_alerts, coalesce(wl.n, 0) AS watchlist_alerts
FROM profile p LEFT JOIN hv USING (customer_id) LEFT JOIN wl USING (customer_id)
"""

MERCHANT_ACTIVITY_SUMMARY_SQL = """
SELECT s.merchant_id, count(*) AS transactions, count(DISTINCT s.customer_id) AS distinct_customers,
       count(DISTINCT t.card_number) AS distinct_cards,
       count(*) FILTER (WHERE s.fraud_score > 0) AS flagged, avg(s.fraud_score) AS mean_score,
       bool_or(m.merchant_id IS NOT NULL) AS listed
FROM scores s JOIN silver t USING (kafka_topic, kafka_partition, kafka_offset)
LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
GROUP BY s.merchant_id
"""

DIMENSION_BACKFILL_EXPORT_SQL = """
SELECT *, 'alerts@example.com' AS contact_email FROM merchants
"""

_STATEMENTS = {
    "transactions_silver": TRANSACTIONS_SILVER_SQL,
    "transactions_quality_report": TRANSACTIONS_QUALITY_REPORT_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "customers_current": CUSTOMERS_CURRENT_SQL,
    "customers_silver": CUSTOMERS_SILVER_SQL,
    "customer_versions": CUSTOMER_VERSIONS_SQL,
    "customer_changes_since": CUSTOMER_CHANGES_SINCE_SQL,
    "customers_quality_report": CUSTOMERS_QUALITY_REPORT_SQL,
    "high_value_alerts": HIGH_VALUE_ALERTS_SQL,
    "watchlist_alerts": WATCHLIST_ALERTS_SQL,
    "watchlist_active_alerts": WATCHLIST_ACTIVE_ALERTS_SQL,
    "high_value_alerts_as_of": HIGH_VALUE_ALERTS_AS_OF_SQL,
    "counts_tumbling": COUNTS_TUMBLING_SQL,
    "counts_sliding": COUNTS_SLIDING_SQL,
    "alerts_by_hour": ALERTS_BY_HOUR_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "unknown_customer_transactions": UNKNOWN_CUSTOMER_TRANSACTIONS_SQL,
    "unknown_merchant_transactions": UNKNOWN_MERCHANT_TRANSACTIONS_SQL,
    "transactions_by_channel_hour": TRANSACTIONS_BY_CHANNEL_HOUR_SQL,
    "daily_customer_spend": DAILY_CUSTOMER_SPEND_SQL,
    "currency_totals_daily": CURRENCY_TOTALS_DAILY_SQL,
    "merchant_risk_exposure": MERCHANT_RISK_EXPOSURE_SQL,
    "watchlist_match_coverage": WATCHLIST_MATCH_COVERAGE_SQL,
    "history_features": HISTORY_FEATURES_SQL,
    "fraud_scores": FRAUD_SCORES_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "customer_sessions": CUSTOMER_SESSIONS_SQL,
    "shared_cards": SHARED_CARDS_SQL,
    "top_alerting_merchants": TOP_ALERTING_MERCHANTS_SQL,
    "notification_counts": NOTIFICATION_COUNTS_SQL,
    "spend_outside_preferred_range": SPEND_OUTSIDE_PREFERRED_RANGE_SQL,
    "transactions_bronze": TRANSACTIONS_BRONZE_SQL,
    "customers_bronze_load": CUSTOMERS_BRONZE_LOAD_SQL,
    "customers_daily_refresh": CUSTOMERS_DAILY_REFRESH_SQL,
    "watchlist_current": WATCHLIST_CURRENT_SQL,
    "watchlist_high_water_mark": WATCHLIST_HIGH_WATER_MARK_SQL,
    "watchlist_rescued_fields": WATCHLIST_RESCUED_FIELDS_SQL,
    "watchlist_quality_report": WATCHLIST_QUALITY_REPORT_SQL,
    "deduplicated_transactions": DEDUPLICATED_TRANSACTIONS_SQL,
    "scoring_context": SCORING_CONTEXT_SQL,
    "international_flag_check": INTERNATIONAL_FLAG_CHECK_SQL,
    "fired_rules": FIRED_RULES_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "score_distribution_daily": SCORE_DISTRIBUTION_DAILY_SQL,
    "top_risky_customers": TOP_RISKY_CUSTOMERS_SQL,
    "customer_risk_profile": CUSTOMER_RISK_PROFILE_SQL,
    "merchant_activity_summary": MERCHANT_ACTIVITY_SUMMARY_SQL,
    "dimension_backfill_export": DIMENSION_BACKFILL_EXPORT_SQL,
}


def reference_names() -> list[str]:
    return sorted(_STATEMENTS)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for the job ``name``."""
    body = _STATEMENTS[name].strip()
    if body.upper().startswith("WITH "):
        return f"WITH {REFINED_TABLES_SQL.strip()},\n{body[5:]}"
    return f"WITH {REFINED_TABLES_SQL.strip()}\n{body}"
