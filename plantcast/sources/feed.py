"""Parse the planning system's live feed, where each message contains one purchase record as JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import finite_or_null
from plantcast.functions.parsing import DATE, TIME, parse_as
from plantcast.schema import QUANTITY, RECORD_COLUMNS, RECORD_TYPES

MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"

_REQUIRED = ["org", "item_code", "collection_date", QUANTITY]
# Fields are read as variants, since Spark would otherwise coerce the number 17 to the plant code '17'.
_FIELDS = ", ".join(f"{name}: variant" for name in RECORD_COLUMNS)
_ENVELOPE_SCHEMA = f"entries array<struct<{_FIELDS}, seal: string>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the nine typed record columns and `is_valid` to each message. Supports batch and streaming DataFrames.

    A message is valid if its payload is one complete JSON object with a plant, an item, a valid timestamp and a finite
    quantity. Fields with the wrong JSON type become null.
    """
    # The JSON parser ignores trailing content after the first value. To detect it, wrap the payload in an array
    # followed by a checksum sentinel, which only round-trips if there is no trailing content.
    checksum = F.xxhash64("payload").cast("string")
    envelope_json = F.concat(
        F.lit('{"entries":['), "payload", F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    entries = F.col("envelope.entries")
    is_well_formed = (
        F.isnull("envelope.damaged")
        & (F.size(entries) == 2)
        & (F.get(entries, 1)["seal"] == checksum)
    )
    fields = [
        _cast_variant(F.get(entries, 0)[name], data_type).alias(name)
        for name, data_type in RECORD_TYPES.items()
    ]
    # Generators block predicate pushdown below the JSON parse, which would otherwise be repeated for every field.
    return (
        messages_df.withColumn(
            "envelope",
            F.explode(
                F.array(
                    F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
                )
            ),
        )
        .select(
            *messages_df.columns,
            F.inline_outer(F.when(is_well_formed, F.array(F.struct(*fields)))),
        )
        .withColumn(
            "is_valid",
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED)),
        )
    )


def feed_records(messages_df: DataFrame) -> DataFrame:
    """Return the record from each valid message, without deduplicating redeliveries."""
    return parse_messages(messages_df).filter("is_valid").select(RECORD_COLUMNS)


def _cast_variant(field: Column, data_type: str) -> Column:
    json_type = F.schema_of_variant(field)
    if data_type == "timestamp_ntz":
        return parse_as(_cast_variant(field, "string"), f"{DATE}T{TIME}", data_type)
    if data_type == "double":
        is_number = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
        return F.when(is_number, finite_or_null(field.try_cast(data_type)))
    return F.when(json_type == data_type.upper(), field.try_cast(data_type))
