"""Decoding and encoding the JSON location messages of the log.

A message is accepted only if its value is UTF-8 text of one JSON object
without repeated field names, where ``timestamp`` is a string holding a real
``yyyy-MM-dd HH:mm:ss`` time, ``longitude`` and ``latitude`` are finite JSON
numbers (not quoted) and ``taxi_id`` is a JSON string, kept exactly.  Other
fields and the message key are ignored.

Parsing goes through Spark's VARIANT type: ``try_parse_json`` rejects broken
text and repeated names, and ``schema_of_variant`` tells a JSON number from a
quoted one, which a struct schema in ``from_json`` would silently coerce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.time import format_ts, strict_timestamp

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_MAX_DOUBLE = 1.7976931348623157e308


def _field_type(j: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(j, f"$.{name}", "variant"))


def _finite_number(j: Column, name: str) -> Column:
    value = F.try_variant_get(j, f"$.{name}", "double")
    is_number = F.coalesce(_field_type(j, name).rlike(_NUMBER_TYPES), F.lit(False))
    return F.when(is_number & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def _string_field(j: Column, name: str) -> Column:
    return F.when(_field_type(j, name) == "STRING", F.try_variant_get(j, f"$.{name}", "string"))


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Evaluate ``value`` exactly once per row and expose it as column ``name``.

    A one-element ``explode`` is a generator, and Catalyst neither inlines a
    generator's output into later filters nor pushes filters below it, so an
    expensive expression (parsing a payload) is not repeated for every
    predicate that reads it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Bind every message to the location schema.

    Output: the log columns (``key, value, topic, partition, offset,
    log_time``) plus ``accepted, taxi_id, ts, longitude, latitude``; the
    payload columns are null unless the message is accepted.  Each payload
    is parsed once, and its fields are extracted once.
    """
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    # The parser stops after the first value.  As the first of two elements, the payload must end where it should:
    # whatever follows the object breaks the array or moves the checksum away from the second place.
    checksum = F.md5("value")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')))
    parsed = _once(messages, F.when(utf8, pair), "_p")
    whole = F.try_variant_get("_p", "$[1]", "string") == checksum
    parsed = _once(parsed, F.when(whole, F.try_variant_get("_p", "$[0]", "variant")), "_j")
    j = F.col("_j")
    typed = F.struct(
        _string_field(j, "taxi_id").alias("taxi_id"),
        strict_timestamp(_string_field(j, "timestamp")).alias("ts"),
        _finite_number(j, "longitude").alias("longitude"),
        _finite_number(j, "latitude").alias("latitude"),
    )
    fields = _once(parsed, typed, "_f")
    f = F.col("_f")
    ok = f["taxi_id"].isNotNull() & f["ts"].isNotNull() & f["longitude"].isNotNull() & f["latitude"].isNotNull()
    return fields.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        ok.alias("accepted"),
        *[F.when(ok, f[c]).alias(c) for c in ("taxi_id", "ts", "longitude", "latitude")],
    )


def accepted_locations(decoded: DataFrame) -> DataFrame:
    """Typed location rows of accepted messages, retries kept as separate rows."""
    return decoded.filter(F.col("accepted")).select(
        "partition", "offset", "log_time", "taxi_id", "ts", "longitude", "latitude"
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages that fail decoding, with their log position and raw bytes."""
    return decoded.filter(~F.col("accepted")).select("partition", "offset", "key", "value")


def messages_with_copies(messages: DataFrame) -> DataFrame:
    """Messages whose key and value share their hash with another message's.

    Counting by hash first leaves only these to be compared by their bytes.
    """
    hashed = messages.withColumn("_hash", F.xxhash64("key", "value"))
    repeated = hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    return hashed.join(repeated, "_hash", "left_semi").drop("_hash")


def retried_messages(messages: DataFrame) -> DataFrame:
    """Producer retries: groups of messages with identical key and value bytes.

    Null keys group together, as do null values.  ``first_partition`` and
    ``first_offset`` name the copy with the earliest log time, then lowest
    partition and offset.
    """
    order = F.struct("timestamp", "partition", "offset")
    groups = messages_with_copies(messages).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset"), order).alias("first"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "key",
        "value",
        "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def message_value(ts: Column, longitude: Column, latitude: Column, taxi_id: Column) -> Column:
    """The JSON payload the loader publishes, as UTF-8 bytes."""
    payload = F.to_json(
        F.struct(
            format_ts(ts).alias("timestamp"),
            longitude.alias("longitude"),
            latitude.alias("latitude"),
            taxi_id.alias("taxi_id"),
        )
    )
    return F.encode(payload, "UTF-8")


def encode_messages(pings: DataFrame, *kept: str) -> DataFrame:
    """``taxi_id, seq, key, value``: each ping as a keyed JSON message; columns ``kept`` stay beside it."""
    return pings.select(
        "taxi_id",
        "seq",
        F.encode(F.col("taxi_id"), "UTF-8").alias("key"),
        message_value(F.col("ts"), F.col("longitude"), F.col("latitude"), F.col("taxi_id")).alias("value"),
        *kept,
    )
