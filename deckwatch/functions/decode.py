"""Decoding topic payloads into typed readings.

A payload is accepted when it is valid UTF-8 holding one JSON object in which
every known key that is present and non-null has its JSON type:

    sensor_id, timestamp, sensor_type   strings
    value                               a number (the token NaN included)
    metadata, location                  objects whose values are strings

Absent or null keys decode to null; unknown keys are ignored. Everything else
is rejected with a reason, checked in this order:

    empty       the payload is null or has zero bytes
    malformed   not one complete JSON object (truncated, broken, an array, text
                after the object, an infinite value...)
    bad_type    an object, but a known key holds a value of the wrong type

The JSON is parsed once with ``from_json`` where every known key is read as a
VARIANT. A variant keeps the value's own JSON type, so the type rules above
are checked exactly (a typed schema would quietly turn ``"12"`` or ``12`` into
whatever the column wants) while the ``NaN`` token still parses. Everything
runs as built-in expressions in the JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of the wire format and the JSON type each must have.
STRING_KEYS = ("sensor_id", "timestamp", "sensor_type")
NUMBER_KEY = "value"
OBJECT_KEYS = ("metadata", "location")

# Event time text: 'YYYY-MM-DDTHH:MM:SS' with an optional 1-6 digit fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Key of the element that follows a payload while it is parsed.
SEAL_KEY = "_seal"

# White space allowed around a JSON document.
JSON_SPACE = " \t\n\r"

# Variant type names that count as JSON numbers.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

_PARSE_FIELDS = ", ".join(
    [f"{k} VARIANT" for k in (*STRING_KEYS, NUMBER_KEY, *OBJECT_KEYS)])

# Columns of a decoded reading, in output order.
READING_COLUMNS = ["msg_id", "broker_ts", "ts", "sensor_id", "sensor_type", "value",
                   "parking_lot", "floor", "section", "unit", "description"]


def payload_text(payload: Column) -> Column:
    """Payload bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def _vtype(c: Column) -> Column:
    return F.schema_of_variant(c)


def _string_ok(c: Column) -> Column:
    return c.isNull() | _vtype(c).isin("STRING", "VOID")


def _number_ok(c: Column) -> Column:
    t = _vtype(c)
    return c.isNull() | t.isin("VOID", *NUMBER_TYPES) | t.startswith("DECIMAL(")


def _object_of_strings_ok(c: Column) -> Column:
    as_map = F.try_variant_get(c, "$", "map<string,variant>")
    all_strings = F.forall(F.map_values(as_map),
                           lambda v: F.schema_of_variant(v).isin("STRING", "VOID"))
    return c.isNull() | F.is_variant_null(c) | (as_map.isNotNull() & all_strings)


def _reason(payload: Column, text: Column, j: Column) -> Column:
    types_ok = (_string_ok(j["sensor_id"]) & _string_ok(j["timestamp"])
                & _string_ok(j["sensor_type"]) & _number_ok(j[NUMBER_KEY])
                & _object_of_strings_ok(j["metadata"]) & _object_of_strings_ok(j["location"]))
    raw = payload.cast("string")
    body = F.btrim(text, F.lit(JSON_SPACE))
    number = F.abs(F.try_variant_get(j[NUMBER_KEY], "$", "double"))
    infinite = _vtype(j[NUMBER_KEY]).isin("FLOAT", "DOUBLE") & (number == float("inf"))
    one_object = (F.is_valid_utf8(raw) & j.isNotNull() & ~F.coalesce(infinite, F.lit(False))
                  & body.startswith("{") & body.endswith("}"))
    return (F.when(payload.isNull() | (F.octet_length(payload) == 0), F.lit("empty"))
            .when(~one_object, F.lit("malformed"))
            .when(~types_ok, F.lit("bad_type")))


def _event_time(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_TEXT),
                  F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def parse_payload(payload: Column) -> Column:
    """Parse a payload once: struct of its UTF-8 ``text`` and variant fields ``j``.

    The parser would ignore anything after a lone object. The text is therefore
    read as the first of two array elements, and the second holds the text's own
    hash. ``j`` is null unless exactly both are found: a text that closes the
    array itself can't hold its hash.
    """
    text = payload_text(payload)
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{SEAL_KEY}":"'), seal, F.lit('"}]'))
    fields = _PARSE_FIELDS.replace(" VARIANT", ": VARIANT")
    parsed = F.from_json(sealed, f"array<struct<{fields}, {SEAL_KEY}: string>>", {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))[SEAL_KEY] == seal))
    return F.struct(text.alias("text"), F.get(F.transform(whole, lambda a: F.get(a, F.lit(0))), F.lit(0)).alias("j"))


def reject_reason(payload: Column, p: Column) -> Column:
    """Reject reason of a payload given its parse ``p``; null when accepted."""
    return _reason(payload, p["text"], p["j"])


def reading_fields(j: Column, accepted: Column) -> list[Column]:
    """Typed reading fields from the variant struct ``j``; null unless ``accepted``."""

    def s(c: Column, path: str = "$") -> Column:
        return F.when(accepted, F.variant_get(c, path, "string"))

    return [
        F.when(accepted, _event_time(F.variant_get(j["timestamp"], "$", "string"))).alias("ts"),
        s(j["sensor_id"]).alias("sensor_id"),
        s(j["sensor_type"]).alias("sensor_type"),
        F.when(accepted, F.variant_get(j[NUMBER_KEY], "$", "double")).alias("value"),
        s(j["location"], "$.parking_lot").alias("parking_lot"),
        s(j["location"], "$.floor").alias("floor"),
        s(j["location"], "$.section").alias("section"),
        s(j["metadata"], "$.unit").alias("unit"),
        s(j["metadata"], "$.description").alias("description"),
    ]
