"""Column names and types of purchase records and forecasts."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

QUANTITY = "recommended_total_qty"
SERIES_KEY = ["org", "item_code"]

# Placeholder for a missing item code, unit or category level.
MISSING = "NA"

RECORD_TYPES = {
    "org": "string",
    "item_code": "string",
    "collection_date": "timestamp_ntz",
    QUANTITY: "double",
    "category_name": "string",
    "description": "string",
    "uom": "string",
    "run_period": "bigint",
    "run_no": "bigint",
}
RECORD_COLUMNS = list(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())

CATEGORY_LEVELS = ["cn_1", "cn_2", "cn_3", "cn_4"]

FORECAST_COLUMNS = ["org", "item_code", "week_number", "start_week_date", QUANTITY]
FORECAST_SCHEMA = f"org string, item_code string, week_number bigint, start_week_date date, {QUANTITY} double"
PUBLISHED_COLUMNS = ["run_date", *FORECAST_COLUMNS]


class SchemaError(ValueError):
    """Raised when the input columns do not match the schema a job requires."""


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks, so that dots are not parsed as struct field access."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def conform_records(records: DataFrame) -> DataFrame:
    """Lowercase the column names, check that the nine record columns exist and cast them to their expected types.

    Extra columns keep their types and values.
    """
    columns = [name.lower() for name in records.columns]
    duplicate_columns = [name for name, count in Counter(columns).items() if count > 1]
    if duplicate_columns:
        raise SchemaError(
            f"columns that differ only in letter case: {', '.join(duplicate_columns)}"
        )
    require_columns(columns, RECORD_COLUMNS)
    records = records.toDF(*columns)
    columns_to_cast = [
        name for name, dtype in records.dtypes if RECORD_TYPES.get(name, dtype) != dtype
    ]
    return records.withColumns(
        {name: records[name].cast(RECORD_TYPES[name]) for name in columns_to_cast}
    )
