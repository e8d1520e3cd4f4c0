"""Approximate reports using mergeable sketches. Each task shuffles one small sketch per group at any input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_start
from plantcast.functions.numbers import is_positive
from plantcast.functions.text import normalize_code, normalized_code_columns
from plantcast.schema import QUANTITY, SERIES_KEY, conform_records
from plantcast.sources.feed import parse_messages

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.2% of the row count.
_MAX_ITEMS_TRACKED = 3000
_WEEK_SECONDS = 7 * 24 * 3600


def active_items(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct items ordered per plant and month. Totals merge the monthly sketches."""
    orders = (
        conform_records(records)
        .dropna(subset=[*SERIES_KEY, "collection_date"])
        .filter(is_positive(QUANTITY))
    )
    # The sketch ignores empty strings, so hash the codes first to count empty ones too.
    item_sketch = F.hll_sketch_agg(
        F.xxhash64(normalize_code("item_code")), _HLL_LG_CONFIG_K
    )
    scopes = F.lit(["plant_month", "plant", "month", "all"])
    return (
        orders.groupBy("org", month_start("collection_date").alias("month_start"))
        .agg(item_sketch.alias("items"))
        .cube("org", "month_start")
        .agg(
            F.grouping_id().alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("item_estimate"),
        )
        .select(
            scopes[F.col("level").cast("int")].alias("scope"),
            "org",
            "month_start",
            "item_estimate",
        )
    )


def quantity_quantiles(clean_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of order quantities per category and unit."""
    return (
        clean_df.withColumns(normalized_code_columns("cn_2", "uom"))
        .groupBy("cn_2", "uom")
        .agg(
            F.count("*").alias("records"),
            F.min(QUANTITY).alias("min_qty"),
            F.max(QUANTITY).alias("max_qty"),
            *_approx_quantiles(QUANTITY, p50=0.5, p90=0.9, p99=0.99),
        )
    )


def frequent_items(records: DataFrame) -> DataFrame:
    """Return the item codes that account for roughly 1% or more of a plant's records.

    The 0.75% threshold allows for sketch error: no item above 1% is missed and none below 0.5% is included.
    """
    # At most 200 items can each account for 0.5% of the records.
    top_items = F.expr(f"approx_top_k(item_code, 200, {_MAX_ITEMS_TRACKED})")
    return (
        conform_records(records)
        .dropna(subset=SERIES_KEY)
        .withColumns(normalized_code_columns("item_code"))
        .groupBy("org")
        .agg(F.count("*").alias("plant_records"), top_items.alias("top"))
        .select(
            "org",
            "plant_records",
            F.inline("top").alias("item_code", "record_estimate"),
        )
        .filter(F.col("record_estimate") >= 0.0075 * F.col("plant_records"))
        .select(*SERIES_KEY, "plant_records", "record_estimate")
    )


def feed_lateness(messages: DataFrame) -> DataFrame:
    """Summarize the delay in seconds between event time and arrival time for each plant."""
    delay_seconds = (F.col("received_at") - F.col("collection_date")).cast(
        "decimal(24,6)"
    )
    return (
        parse_messages(messages)
        .filter("is_valid")
        .withColumn("delay", F.floor(delay_seconds).cast("bigint"))
        .groupBy("org")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("delay") > _WEEK_SECONDS).alias("over_a_week"),
            F.max("delay").alias("max_delay"),
            *_approx_quantiles("delay", p50_delay=0.5, p95_delay=0.95, p99_delay=0.99),
        )
    )


def error_bands(outcomes: DataFrame) -> DataFrame:
    """Estimate actual-to-forecast ratio quantiles per plant and lead time, for forecasts of at least one unit."""
    return (
        outcomes.filter(F.col("forecast_qty") >= 1)
        .withColumn("ratio", F.col("actual_qty") / F.col("forecast_qty"))
        .groupBy("org", "lead_weeks")
        .agg(
            F.count("*").alias("cases"),
            *_approx_quantiles("ratio", p50_ratio=0.5, p80_ratio=0.8, p95_ratio=0.95),
        )
    )


def _approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    """Build one aggregate expression per quantile. All share one sketch, which prevents quantile crossing."""
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), _PERCENTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
