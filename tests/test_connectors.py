"""Topic records and connector wiring (the connectors themselves are absent here)."""

import json
from datetime import datetime

import pytest

from deckwatch.sinks import connectors

SCHEMA = ("msg_id BIGINT, broker_ts TIMESTAMP, ts TIMESTAMP, sensor_id STRING, "
          "sensor_type STRING, value DOUBLE, parking_lot STRING, floor STRING, section STRING, "
          "unit STRING, description STRING")
T0 = datetime(2026, 3, 2, 10, 15, 0, 250000)


def test_topic_records_are_wire_json(spark):
    # A made-up reading.
    df = spark.createDataFrame([(1, T0, T0, None, "distance", 42.5, "A", "1", "B", "cm",
                                 "gap")], SCHEMA)
    rec = connectors.topic_records(df).first()
    body = json.loads(bytes(rec.value).decode("utf-8"))
    assert body == {"timestamp": "2026-03-02T10:15:00.250000", "sensor_type": "distance",
                    "value": 42.5, "metadata": {"unit": "cm", "description": "gap"},
                    "location": {"parking_lot": "A", "floor": "1", "section": "B"}}


def test_writers_reach_their_data_sources(spark):
    df = spark.createDataFrame([(1, T0, T0, None, "distance", 42.5, "A", "1", "B", "cm",
                                 "gap")], SCHEMA)
    # Without the connector jars, Spark stops at looking up the data source.
    with pytest.raises(Exception, match="(?i)data source.*kafka|kafka.*data source"):
        connectors.publish_readings(df, "localhost:9092", "readings")
    with pytest.raises(Exception, match="(?i)data source.*cassandra"):
        connectors.write_keyed_store(df.select("msg_id"), "telemetry", "aggregates")
