"""Click-event JSON: parsing message values and rendering them back.

A value is a valid event when it is a JSON object whose ``uid`` is a
non-empty JSON string and whose ``click_count`` is a JSON number, or a string
holding a number, equal to a whole 32-bit integer (6, 6.0 and "6" give 6).
Parsing goes through Spark's VARIANT type so the JSON type of each member is
known exactly and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# The last millisecond whose microseconds fit a timestamp.
MAX_MILLIS = (2**63 - 1) // 1000
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _member_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_json_value(value: Column) -> Column:
    """The JSON text ``value`` as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops behind the first value and ignores any text after it.
    Such text would have to close an array that ends in 1 and also an object
    that does, which no text can.
    """
    items = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",1]")))
    member = F.try_parse_json(F.concat(F.lit('{"m":'), value, F.lit(',"e":1}')))
    alone = (F.try_variant_get(items, "$[1]", "int") == 1) & F.try_variant_get(items, "$[2]", "variant").isNull() & (F.try_variant_get(member, "$.e", "int") == 1)
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def click_event_columns(v: Column) -> dict[str, Column]:
    """Typed event fields of a parsed JSON message ``v`` (a VARIANT) plus a ``valid`` flag."""
    uid_type = _member_type(v, "$.uid")
    uid = F.try_variant_get(v, "$.uid", "string")
    count_type = _member_type(v, "$.click_count")
    count_text = F.try_variant_get(v, "$.click_count", "string")
    count_num = (
        F.when(count_type == "STRING", count_text.try_cast("decimal(38,18)"))
        .when(count_type.rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$.click_count", "decimal(38,18)"))
    )
    whole = (count_num == F.floor(count_num)) & count_num.between(INT32_MIN, INT32_MAX)
    click_count = F.when(whole, count_num.cast("int"))
    event_text = F.try_variant_get(v, "$.event_time", "string")
    millis = F.when(event_text.rlike(r"^[0-9]+\z"), event_text.try_cast("bigint"))
    event_time = F.when(millis <= MAX_MILLIS, F.timestamp_millis(millis))
    valid = (uid_type == "STRING") & (F.length(uid) > 0) & click_count.isNotNull()
    return {
        "uid": uid,
        "event_time": event_time,
        "os_type": F.try_variant_get(v, "$.os_type", "string"),
        "click_count": click_count,
        "valid": F.coalesce(valid, F.lit(False)),
    }


def encode_click_event(uid: Column, event_time: Column, os_type: Column, click_count: Column) -> Column:
    """JSON text of an event; ``event_time`` as epoch milliseconds in a string, nulls omitted."""
    return F.to_json(
        F.struct(
            uid.alias("uid"),
            F.unix_millis(event_time).cast("string").alias("event_time"),
            os_type.alias("os_type"),
            click_count.alias("click_count"),
        )
    )
