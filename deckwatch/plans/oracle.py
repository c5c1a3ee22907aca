"""DuckDB SQL stating what some jobs return, used to check them in tests.

Each constant runs over the landed tables registered as views under their
names. The payload decoding is restated in SQL once (``DECODED``) and reused
by the others as a common table expression.
"""

# Readings decoded from the landed messages, one per msg_id (a CTE body).
DECODED = r"""
msgs AS (
  SELECT DISTINCT ON (msg_id) msg_id, broker_ts::TIMESTAMP AS broker_ts, value
  FROM sensor_messages
),
texts AS (
  SELECT msg_id, broker_ts,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty' END AS empty_reason,
         TRY(decode(value)) AS txt
  FROM msgs
),
parsed AS (
  SELECT msg_id, broker_ts, empty_reason, txt,
         CASE WHEN txt IS NOT NULL AND json_valid(txt)
              AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM texts
),
typed AS (
  SELECT *,
    coalesce(json_type(j, '$.sensor_id') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(j, '$.timestamp') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(j, '$.sensor_type') IN ('VARCHAR', 'NULL'), TRUE)
    AND coalesce(json_type(j, '$.value') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), TRUE)
    AND coalesce(json_type(j, '$.metadata') = 'NULL'
                 OR (json_type(j, '$.metadata') = 'OBJECT' AND coalesce(list_bool_and(
                     list_transform(json_extract(j, '$.metadata.*'),
                                    lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)), TRUE)
    AND coalesce(json_type(j, '$.location') = 'NULL'
                 OR (json_type(j, '$.location') = 'OBJECT' AND coalesce(list_bool_and(
                     list_transform(json_extract(j, '$.location.*'),
                                    lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)), TRUE)
    AS types_ok
  FROM parsed
),
readings AS (
  SELECT msg_id, broker_ts,
    CASE WHEN regexp_full_match(j ->> '$.timestamp',
                                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(j ->> '$.timestamp' AS TIMESTAMP) END AS ts,
    j ->> '$.sensor_id' AS sensor_id,
    j ->> '$.sensor_type' AS sensor_type,
    CAST(j -> '$.value' AS DOUBLE) AS value,
    j ->> '$.location.parking_lot' AS parking_lot,
    j ->> '$.location.floor' AS floor,
    j ->> '$.location.section' AS section,
    j ->> '$.metadata.unit' AS unit,
    j ->> '$.metadata.description' AS description
  FROM typed
  WHERE empty_reason IS NULL AND j IS NOT NULL AND types_ok
)
"""

# Every decoded reading.
DECODE_READINGS = "WITH " + DECODED + """
SELECT msg_id, broker_ts, ts, sensor_id, sensor_type, value, parking_lot, floor, section, unit,
       description
FROM readings
"""

# Average, least and greatest value per sensor type and UTC minute of event time.
MINUTE_WINDOW_STATS = "WITH " + DECODED + """
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       sensor_type,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS avg_value,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM readings
WHERE ts IS NOT NULL
GROUP BY ALL
"""

# One alarm per reading at or beyond its rule's thresholds (critical first).
THRESHOLD_ALARMS = "WITH " + DECODED + """,
rated AS (
  SELECT r.*, u.warning_message, u.critical_message,
    CASE WHEN r.value IS NULL OR isnan(r.value) THEN NULL
         WHEN r.value * u.direction >= u.critical * u.direction THEN 'critical'
         WHEN r.value * u.direction >= u.warning * u.direction THEN 'warning' END AS severity
  FROM readings r JOIN alarm_rules u ON r.sensor_type = u.sensor_type
)
SELECT msg_id AS alarm_id, ts, broker_ts, sensor_id, sensor_type, value, severity,
       CASE WHEN severity = 'critical' THEN critical_message ELSE warning_message END
         AS message,
       parking_lot, floor, section
FROM rated WHERE severity IS NOT NULL
"""

# Unacknowledged critical and warning alarm counts, always one row.
ACTIVE_ALARM_COUNTS = "WITH " + DECODED + """,
rated AS (
  SELECT r.msg_id,
    CASE WHEN r.value IS NULL OR isnan(r.value) THEN NULL
         WHEN r.value * u.direction >= u.critical * u.direction THEN 'critical'
         WHEN r.value * u.direction >= u.warning * u.direction THEN 'warning' END AS severity
  FROM readings r JOIN alarm_rules u ON r.sensor_type = u.sensor_type
),
open_alarms AS (
  SELECT severity FROM rated
  WHERE severity IS NOT NULL AND msg_id NOT IN (SELECT alarm_id FROM alarm_acks)
)
SELECT count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'warning') AS warning,
       count(*) AS active
FROM open_alarms
"""

# Readings per second of broker arrival.
EVENT_RATE = "WITH " + DECODED + """
SELECT date_trunc('second', broker_ts) AS window_start,
       date_trunc('second', broker_ts) + INTERVAL 1 SECOND AS window_end,
       count(*) AS events, count(*) / 1.0 AS rate
FROM readings GROUP BY ALL
"""

# Sensor type values outside the catalog, null included, with volumes.
UNKNOWN_SENSOR_TYPES = "WITH " + DECODED + """
SELECT sensor_type, count(*) AS readings, min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts
FROM readings
WHERE sensor_type IS NULL OR sensor_type NOT IN (SELECT sensor_type FROM sensor_catalog)
GROUP BY ALL
"""

# Latest candidate value per catalog type, the default when there is none.
LATEST_VALUES = "WITH " + DECODED + """,
cand AS (
  SELECT sensor_type, arg_max(struct_pack(value, ts, msg_id), (ts, msg_id)) AS r
  FROM readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY sensor_type
)
SELECT c.sensor_type, coalesce(cand.r.value, c.default_value) AS value, cand.r.ts AS ts,
       cand.r.msg_id AS msg_id, cand.r IS NULL AS is_default,
       format('{:.2f}', coalesce(cand.r.value, c.default_value)) || ' ' || c.unit
         AS value_label
FROM sensor_catalog c LEFT JOIN cand ON c.sensor_type = cand.sensor_type
"""

# Operators' overrides with parsed value and status.
OVERRIDE_AUDIT = r"""
WITH ov AS (
  SELECT override_id, any_value(received_ts)::TIMESTAMP AS received_ts,
         any_value(client_id) AS client_id, any_value(sensor_type) AS sensor_type,
         any_value(value_text) AS value_text, count(*) AS copies
  FROM manual_overrides GROUP BY override_id
),
p AS (
  SELECT ov.*, c.min_value, c.max_value,
    CASE WHEN regexp_full_match(trim(value_text),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS parsed_value
  FROM ov LEFT JOIN sensor_catalog c ON ov.sensor_type = c.sensor_type
)
SELECT override_id, received_ts, client_id, sensor_type, value_text, parsed_value,
  CASE WHEN min_value IS NULL THEN 'unknown_type'
       WHEN parsed_value IS NULL THEN 'unparseable'
       WHEN parsed_value < min_value OR parsed_value > max_value THEN 'out_of_range'
       ELSE 'applied' END AS status,
  copies
FROM p
"""

# Stored aggregates of temperature between 2026-03-01 18:00 and 2026-03-02 00:30.
AGGREGATE_HISTORY_RANGE = """
SELECT row_number() OVER (ORDER BY window_start)::INTEGER AS pos,
       window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
       sensor_type, avg_value, min_value, max_value
FROM aggregate_history
WHERE sensor_type = 'temperature'
  AND window_start >= TIMESTAMPTZ '2026-03-01 18:00:00+00'
  AND window_start < TIMESTAMPTZ '2026-03-02 00:30:00+00'
"""

# A critical text for each located distance reading below 50 cm.
PROXIMITY_ALERTS = "WITH " + DECODED + """
SELECT msg_id AS event_id, ts, broker_ts, sensor_id, value,
       'CRITICAL ALERT: Distance to next car is ' || format('{:.2f}', value) || 'cm at '
         || parking_lot || ', Floor ' || floor || ', Section ' || section AS message
FROM readings
WHERE sensor_type = 'distance' AND value IS NOT NULL AND NOT isnan(value) AND value < 50
  AND parking_lot IS NOT NULL AND floor IS NOT NULL AND section IS NOT NULL
"""

# Readings whose type is exactly a catalog type.
KNOWN_SENSOR_READINGS = "WITH " + DECODED + """
SELECT msg_id, broker_ts, ts, sensor_id, sensor_type, value, parking_lot, floor, section, unit,
       description
FROM readings WHERE sensor_type IN (SELECT sensor_type FROM sensor_catalog)
"""

# Known readings outside the inclusive catalog range, with how far outside.
OUT_OF_RANGE_READINGS = "WITH " + DECODED + """
SELECT r.msg_id, r.sensor_id, r.sensor_type, r.ts, r.value, c.min_value, c.max_value,
       CASE WHEN r.value < c.min_value THEN c.min_value - r.value
            ELSE r.value - c.max_value END AS excess
FROM readings r JOIN sensor_catalog c ON r.sensor_type = c.sensor_type
WHERE r.value IS NOT NULL AND NOT isnan(r.value)
  AND (r.value < c.min_value OR r.value > c.max_value)
"""

# Known readings clamped into the catalog range.
CLAMPED_READINGS = "WITH " + DECODED + """,
j AS (
  SELECT r.msg_id, r.sensor_type, r.value,
    CASE WHEN r.value IS NULL OR isnan(r.value) THEN r.value
         WHEN r.value < c.min_value THEN c.min_value
         WHEN r.value > c.max_value THEN c.max_value ELSE r.value END AS clamped_value
  FROM readings r JOIN sensor_catalog c ON r.sensor_type = c.sensor_type
)
SELECT msg_id, sensor_type, value, clamped_value,
       coalesce(NOT isnan(value) AND clamped_value <> value, FALSE) AS was_clamped
FROM j
"""

# Readings without event time, or with event time after broker arrival.
TIMESTAMP_ANOMALIES = "WITH " + DECODED + """
SELECT msg_id, broker_ts, ts, sensor_type,
       CASE WHEN ts IS NULL THEN 'missing' ELSE 'ahead' END AS problem,
       CASE WHEN ts IS NULL THEN NULL
            ELSE (epoch_us(ts) - epoch_us(broker_ts)) / 1e6 END AS ahead_s
FROM readings WHERE ts IS NULL OR ts > broker_ts
"""

# Fifteen-minute windows per sensor type, with reading counts.
WINDOW_STATS_BY_LENGTH = "WITH " + DECODED + """
SELECT make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS window_start,
       make_timestamp((epoch_us(ts) // 900000000) * 900000000 + 900000000) AS window_end,
       sensor_type, count(*) AS readings,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS avg_value,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

# Hourly aggregates per parking lot, floor and sensor type.
LOCATION_WINDOW_STATS = "WITH " + DECODED + """
SELECT parking_lot, floor, sensor_type, date_trunc('hour', ts) AS hour_start,
       count(*) AS readings,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS avg_value,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

# Devices silent for more than fifteen minutes before the last arrival.
STALE_SENSORS = "WITH " + DECODED + """,
dev AS (
  SELECT sensor_id, max(broker_ts) AS last_seen,
         arg_max(sensor_type, (broker_ts, msg_id)) AS sensor_type
  FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, sensor_type, last_seen,
       (epoch_us((SELECT max(broker_ts) FROM readings)) - epoch_us(last_seen)) / 1e6
         AS silent_s
FROM dev
WHERE (epoch_us((SELECT max(broker_ts) FROM readings)) - epoch_us(last_seen)) / 1e6 > 900
"""

# The ten devices with most readings and their share.
BUSIEST_SENSORS = "WITH " + DECODED + """,
c AS (SELECT sensor_id, count(*) AS readings FROM readings
      WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT row_number() OVER (ORDER BY readings DESC, sensor_id)::INTEGER AS rank, sensor_id,
       readings, readings / (SELECT sum(readings) FROM c) AS share
FROM c ORDER BY readings DESC, sensor_id LIMIT 10
"""
