"""deckwatch: parking-deck sensor telemetry analytics on Spark.

Raw topic messages are decoded into typed readings, aggregated into event-time
windows, checked against alarm thresholds and summarised for monitoring, as
batch DataFrame plans and as Structured Streaming jobs.

Layout:
    sources/    reading landed tables and the message topic (batch and stream)
    functions/  column expressions: payload decoding, labels, number parsing
    operators/  DataFrame -> DataFrame building blocks
    sinks/      keyed tables: insert-new, upsert, quarantine, outbox
    streaming/  Structured Streaming jobs built from the same operators
    plans/      named jobs taking (spark, tables_dir) -> DataFrame
"""

__version__ = "0.1.0"
