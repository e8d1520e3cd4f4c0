"""Data quality reports for incoming purchase records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import is_finite, is_positive, sum_where
from plantcast.functions.text import normalized_code_columns, path_depth
from plantcast.operators.weekly import PreparedDemand
from plantcast.schema import (
    CATEGORY_LEVELS,
    MISSING,
    QUANTITY,
    RECORD_COLUMNS,
    SERIES_KEY,
    quoted_column_names,
    conform_records,
)
from plantcast.storage.scratch import materialize


def count_duplicates(records_df: DataFrame) -> DataFrame:
    """Return each distinct raw record with its occurrence count in `copies`."""
    records_df = conform_records(records_df)
    return records_df.groupBy(quoted_column_names(records_df)).agg(
        F.count("*").alias("copies")
    )


def quality_profile(records_df: DataFrame) -> DataFrame:
    """Count incomplete, duplicate, non-positive, miscategorized and late records per plant and delivery month."""
    has_finite_quantity = is_finite(QUANTITY)
    category_depth = path_depth("category_name")
    defect_conditions = {
        "no_item": F.isnull("item_code"),
        "no_date": F.isnull("collection_date"),
        "no_uom": F.isnull("uom"),
        "no_quantity": F.isnull(QUANTITY) | ~has_finite_quantity,
        "non_positive": has_finite_quantity & (F.col(QUANTITY) <= 0),
        "short_path": category_depth < len(CATEGORY_LEVELS),
        "long_path": category_depth > len(CATEGORY_LEVELS),
        "late": F.year("collection_date") * 100 + F.month("collection_date")
        < F.col("run_period"),
    }
    return (
        count_duplicates(records_df)
        .groupBy("org", "run_period")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            *(
                sum_where(condition, "copies").alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )


def repeated_records(records_df: DataFrame) -> DataFrame:
    """Find duplicate records and the demand that is overcounted because another run redelivered them."""
    dedup_cols = [
        name for name in RECORD_COLUMNS if name not in ("run_period", "run_no")
    ]
    overcounted_qty = F.when(
        is_positive(QUANTITY), F.col(QUANTITY) * (F.col("runs") - 1)
    ).otherwise(0.0)
    return (
        count_duplicates(conform_records(records_df).select(RECORD_COLUMNS))
        .groupBy(dedup_cols)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("runs"),
            F.min("run_no").alias("first_run_no"),
            F.max("run_no").alias("last_run_no"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("recounted_qty", overcounted_qty)
    )


def mixed_unit_series(prepared: PreparedDemand) -> DataFrame:
    """Return one row per unit for series whose weekly totals mix units, flagging the unit used in the panel."""
    variant_totals_df = prepared.clean.groupBy(*SERIES_KEY, "uom").agg(
        F.count("*").alias("records"),
        F.sum(QUANTITY).alias("total_qty"),
        F.min("collection_date").alias("first_seen"),
        F.max("collection_date").alias("last_seen"),
    )
    unit_totals_df = (
        prepared.of_eligible(variant_totals_df)
        .withColumns(normalized_code_columns("uom"))
        .groupBy(*SERIES_KEY, "uom")
        .agg(
            F.sum("records").alias("records"),
            F.sum("total_qty").alias("total_qty"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    unit_totals_df = materialize(unit_totals_df)
    mixed_series_df = (
        unit_totals_df.filter(F.col("uom") != MISSING)
        .groupBy(*SERIES_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    panel_units_df = (
        prepared.series()
        .join(mixed_series_df, SERIES_KEY)
        .select(*SERIES_KEY, F.col("uom").alias("panel_unit"))
    )
    return (
        unit_totals_df.join(panel_units_df, SERIES_KEY)
        .withColumn("is_panel_unit", F.col("uom") == F.col("panel_unit"))
        .drop("panel_unit")
    )
