"""Parse raw messages from the event topic into typed events, flagging invalid ones with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from haulbook import codes
from haulbook.functions.columns import with_columns_no_pushdown, is_true
from haulbook.sources import schemas

ORDER_CHANGE_TYPES = ["OrderStatusChanged", "OrderCancelled"]
STATUS_TYPES = ["OrderCreated", *ORDER_CHANGE_TYPES, "ShipmentStatusChanged"]
EVENT_TYPES = [*STATUS_TYPES, "ShipmentCompleted", "ShipmentFailed"]

EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "event_time",
    "published_at",
    "customer_id",
    "order_id",
    "shipment_id",
    "driver_id",
    "previous_status",
    "new_status",
    "pod_path",
    "actual_miles",
    "failure_reason",
    "order_requeued",
]

# Read every field as a string first, so that a type mismatch in one does not affect the others.
_PAYLOAD_SCHEMA = """struct<
    previousStatus: string, newStatus: string, timestamp: string,
    podPath: string, actualMiles: string,
    failureReason: string, orderRequeued: string,
    _seal: string>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+00:00)\z"
)

# Fast path for the producers' usual status change format. A matching payload is valid JSON with no
# escapes, so its fields can be extracted as substrings, which is several times faster than parsing.
_PLAIN_PAYLOAD_PATTERN = (
    r'\A\{"previousStatus":(?:null|"\w*"),"newStatus":"\w*","timestamp":"[-+.:\w]*"\}\z'
)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records read with `includeHeaders` to messages. All fields but the payload come from headers."""

    def get_header(name: str) -> Column:
        return try_element_at(
            F.filter("headers", lambda header: header["key"] == name), lit(-1)
        )["value"]

    columns = schemas.TABLES["bus_events"]
    raw_fields = {
        name: col("value") if name == "payload" else get_header(name)
        for name in columns
    }
    return kafka_df.select(
        *(
            raw_fields[name].cast("string").try_cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Add the typed payload fields and a rejection `reason`, which is null for valid events.

    Supports both batch and streaming DataFrames. Does not deduplicate redelivered messages.
    """
    payload = col("payload")
    event_type = col("event_type")
    parsed_df = (
        messages.withColumn("is_plain", payload.rlike(_PLAIN_PAYLOAD_PATTERN))
        .transform(_with_json_object, when(~col("is_plain"), payload))
        .withColumn("sent_status", _extract_text_field("newStatus"))
        .withColumn(
            "sent_time",
            regexp_extract(
                _extract_text_field("timestamp"), _UTC_TIMESTAMP_PATTERN, 1
            ).try_cast("timestamp_ntz"),
        )
    )
    has_status = event_type.isin(STATUS_TYPES)
    is_missing_id = isnull("order_id") | (
        event_type.startswith("Shipment") & isnull("shipment_id")
    )
    reason = (
        when(~is_true(col("is_plain")) & isnull("body"), "bad_json")
        .when(~is_true(event_type.isin(EVENT_TYPES)), "unknown_type")
        .when(is_missing_id, "missing_id")
        .when(has_status & isnull("sent_time"), "bad_timestamp")
        .when(
            has_status & ~is_true(col("sent_status").isin(codes.ORDER_STATUSES)),
            "bad_status",
        )
    )
    event_time = when(has_status, col("sent_time")).otherwise(col("published_at"))
    validated_df = with_columns_no_pushdown(
        parsed_df, event_time=event_time, new_status=col("sent_status"), reason=reason
    )
    return validated_df.select(
        *messages.columns,
        "event_time",
        _extract_text_field("previousStatus").alias("previous_status"),
        "new_status",
        col("body.podPath").alias("pod_path"),
        _extract_typed_field("actualMiles", "int").alias("actual_miles"),
        col("body.failureReason").alias("failure_reason"),
        _extract_typed_field("orderRequeued", "boolean").alias("order_requeued"),
        "reason",
    )


def valid_events(messages: DataFrame, *event_types: str) -> DataFrame:
    """Return the valid events of the given types, including redelivered duplicates."""
    filtered_df = messages.where(col("event_type").isin(*event_types))
    return parse_events(filtered_df).where(isnull("reason")).drop("reason")


def cascading_events(messages: DataFrame) -> DataFrame:
    """Return the valid shipment status changes that should cascade to the shipment's order."""
    return valid_events(messages, "ShipmentStatusChanged").where(
        col("new_status").isin(codes.CASCADING_STATUSES)
    )


def _with_json_object(messages: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into a `body` struct, which is null unless `text` is exactly one well-formed JSON object.

    `from_json` ignores trailing content after the first value. Wrapping the text in an array, followed
    by a sentinel element that the text cannot contain, forces it to validate the entire string.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = when(
        text.isNotNull(),
        concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]')),
    )
    parsed_df = messages.withColumn(
        "pair",
        from_json(wrapped_json, f"array<{_PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn(
        "body", when(get("pair", 1)["_seal"] == sentinel, get("pair", 0))
    )


def _extract_text_field(field: str) -> Column:
    prefix = f'"{field}":"'
    remainder = when(
        col("payload").contains(prefix), substring_index("payload", prefix, -1)
    )
    return when(col("is_plain"), substring_index(remainder, '"', 1)).otherwise(
        col("body")[field]
    )


def _extract_typed_field(field: str, dtype: str) -> Column:
    """Return the field if its JSON type matches `dtype`, else null. For example, 12 is a number but "12" is not."""
    return when(
        col("body")[field].isNotNull(), from_json("payload", f"{field} {dtype}")[field]
    )
