"""Aggregate clean records into weekly series for forecasting.

Records go through three shuffles: deduplication, per-series summaries and weekly totals. All three use map-side
partial aggregation. Downstream stages have at most one row per series and week, so a large series cannot cause
task skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import timestamp_literal, week_number, week_start_date
from plantcast.functions.text import (
    normalize_code,
    normalized_code_columns,
    fill_missing_code,
)
from plantcast.operators.cleaning import series_records
from plantcast.operators.eligibility import get_as_of_timestamp
from plantcast.operators.roster import (
    build_eligible_series,
    combine_summaries,
    partial_summaries,
    time_span_aggs,
)
from plantcast.operators.skew import auto_partitioned_join
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import HORIZON, EligibilityRule
from plantcast.storage.scratch import materialize_lookup_table, materialize

# Converts `weeks`, a sorted array of weeks with demand, to zero-filled quantities for every week after `skipped_weeks`.
_FILL_GAPS_SQL = """
    concat(
        flatten(transform(weeks, (week, i) -> array_append(
            array_repeat(0D, int(week.number - coalesce(get(weeks, i - 1).number, skipped_weeks) - 1)),
            week.quantity))),
        array_repeat(0D, int(last_week - coalesce(try_element_at(weeks, -1).number, skipped_weeks))))
"""


@dataclass(frozen=True)
class PreparedDemand:
    """Demand for the eligible series, available at record, week or series grain.

    Attributes:
        clean: Clean records of all series, including ineligible ones.
        roster: Materialized table with one row per eligible series (by raw item code), holding its `records` count,
            `earliest` record, `last_ordered` timestamp and reconciled `cn_2`.
        anchors: Start of week 1 for each plant. Defaults to the plant's earliest eligible record.
        known_plants: Precomputed `plants`, for when `roster` holds only a subset of their series.
    """

    clean: DataFrame
    roster: DataFrame
    anchors: DataFrame | None = None
    known_plants: DataFrame | None = None

    @cached_property
    def plants(self) -> DataFrame:
        """Lookup table of each plant's `anchor_ts` (start of week 1) and `last_week` (last week with a record)."""
        if self.known_plants is not None:
            return self.known_plants
        return materialize_lookup_table(plant_spans(self.roster, self.anchors))

    def anchored_at(self, anchors: DataFrame) -> "PreparedDemand":
        """Return a copy with weeks numbered from `anchors`, dropping earlier records and plants without an anchor."""
        anchors = materialize_lookup_table(anchors.select("org", "anchor_ts"))
        clean_df = (
            self.clean.join(anchors, "org")
            .filter(F.col("collection_date") >= F.col("anchor_ts"))
            .drop("anchor_ts")
        )
        unit_stats = clean_df.groupBy(*SERIES_KEY, "uom").agg(
            F.count("*").alias("records"), *time_span_aggs()
        )
        series_stats = unit_stats.groupBy(*SERIES_KEY).agg(
            F.sum("records").alias("records"),
            F.min("earliest").alias("earliest"),
            F.max("last_ordered").alias("last_ordered"),
        )
        eligible = series_stats.join(
            self.roster.select(*SERIES_KEY, "cn_2"), SERIES_KEY
        )
        return PreparedDemand(clean_df, materialize(eligible), anchors)

    def records(self) -> DataFrame:
        """Return the records of eligible series, with reconciled categories and normalized codes."""
        eligible = self.roster.select(*SERIES_KEY, "records", "cn_2")
        return (
            auto_partitioned_join(self.clean.drop("cn_2"), eligible, SERIES_KEY)
            .withColumns(normalized_code_columns("item_code", "uom"))
            .select(*SERIES_KEY, "collection_date", QUANTITY, "cn_2", "uom")
        )

    def of_eligible(self, totals: DataFrame) -> DataFrame:
        """Filter totals keyed by raw item code to the eligible series, and normalize the item code.

        Joining on the normalized code keeps each series in one partition when `roster` is too large to broadcast.
        """
        normalized_code = fill_missing_code(normalize_code("item_code"))
        by_series = self.roster.groupBy(
            F.col("org").alias("_org"), normalized_code.alias("_item")
        )
        eligible = by_series.agg(F.collect_list("item_code").alias("_spellings"))
        # With a nullable join key, Spark would push down a null check that normalizes the code for every record.
        totals = totals.withColumns(
            {"_spelling": F.col("item_code"), "item_code": normalized_code}
        )
        join_condition = F.expr(
            "org = _org AND item_code = _item AND array_contains(_spellings, _spelling)"
        )
        return totals.join(eligible, join_condition, "left_semi").drop("_spelling")

    def series(self) -> DataFrame:
        """Return one row per normalized series key, with its first and last order time and first category and unit."""
        first_order = F.struct(
            F.col("earliest.collection_date").alias("first_ordered"),
            "cn_2",
            "earliest.uom",
        )
        return (
            self.roster.withColumns(normalized_code_columns("item_code"))
            .groupBy(*SERIES_KEY)
            .agg(
                F.min(first_order).alias("first"),
                F.max("last_ordered").alias("last_ordered"),
            )
            .select(*SERIES_KEY, "first.*", "last_ordered")
        )

    def weekly(self) -> DataFrame:
        """Return the total quantity and record count per series for each week with demand. Units are not converted."""
        return (
            self._weekly_sums()
            .join(self.series(), SERIES_KEY)
            .select(*SERIES_KEY, "week_number", QUANTITY, "uom", "cn_2", "records")
        )

    def histories(
        self,
        recent_weeks: int | None = None,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Materialize one history row per series, the input for panels, features and forecasts.

        `demand` is a zero-filled array of weekly quantities up to the plant's `last_week`, and `first_week` is the
        first week with demand. If `recent_weeks` is set, only that many trailing weeks are aggregated and included.
        """
        week_struct = F.struct(
            F.col("week_number").alias("number"), F.col(QUANTITY).alias("quantity")
        )
        weeks_by_series = (
            self._weekly_sums(recent_weeks)
            .groupBy(*SERIES_KEY)
            .agg(F.collect_list(week_struct).alias("weeks"))
        )
        skipped_weeks = (
            F.lit(0)
            if recent_weeks is None
            else F.greatest(F.col("last_week") - recent_weeks, F.lit(0))
        )
        return store(
            self.series()
            .join(weeks_by_series, SERIES_KEY, "left")
            .join(self.plants, "org")
            .withColumns(
                {
                    "weeks": F.sort_array(F.coalesce("weeks", F.array())),
                    "skipped_weeks": skipped_weeks,
                }
            )
            .withColumns(
                {
                    "first_week": week_number("first_ordered"),
                    "demand": F.expr(_FILL_GAPS_SQL),
                }
            )
            .select(
                *SERIES_KEY,
                "uom",
                "cn_2",
                "anchor_ts",
                "first_week",
                "last_week",
                "demand"
            )
        )

    def calendar(self, horizon: int = HORIZON) -> DataFrame:
        """Return each plant's week start dates, from week 1 to the end of the horizon."""
        weeks = self.plants.withColumn(
            "week_number", F.explode(F.sequence(F.lit(1), F.col("last_week") + horizon))
        )
        return weeks.select(
            "org",
            "week_number",
            week_start_date().alias("start_week_date"),
            "anchor_ts",
            "last_week",
            (F.col("week_number") > F.col("last_week")).alias("is_future"),
        )

    def _weekly_sums(self, recent_weeks: int | None = None) -> DataFrame:
        records = self.clean.join(self.plants, "org").withColumn(
            "week_number", week_number("collection_date")
        )
        if recent_weeks is not None:
            first_week = F.col("last_week") - recent_weeks + 1
            # A literal lower bound shared by all plants is pushed down to the scan, so older records are not read.
            start_weeks = self.plants.withColumn("week_number", first_week)
            cutoff = timestamp_literal(
                start_weeks.agg(F.min(week_start_date()).cast("string")).first()[0]
            )
            records = records.filter(
                (F.col("collection_date") >= cutoff)
                & (F.col("week_number") >= first_week)
            )
        week_key = [*SERIES_KEY, "week_number"]
        total = F.sum(QUANTITY).alias(QUANTITY)
        raw_code_totals = self.of_eligible(
            records.groupBy(week_key).agg(total, F.count("*").alias("records"))
        )
        # One shuffle by series key covers the eligibility filter, merging code variants and later per-series steps.
        return (
            raw_code_totals.repartition(*SERIES_KEY)
            .groupBy(week_key)
            .agg(total, F.sum("records").alias("records"))
        )


def plant_spans(eligible: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Compute each plant's `anchor_ts` and `last_week` from the summaries of its eligible series."""
    spans = eligible.groupBy("org").agg(
        F.min("earliest.collection_date").alias("anchor_ts"),
        F.max("last_ordered").alias("last_ordered"),
    )
    if anchors is not None:
        spans = spans.drop("anchor_ts").join(anchors, "org")
    return spans.select(
        "org", "anchor_ts", week_number("last_ordered").alias("last_week")
    )


def prepare_demand(
    records: DataFrame,
    rule: EligibilityRule = EligibilityRule(),
    whole_history: bool = True,
) -> PreparedDemand:
    """Clean raw purchase records, select the eligible series and reconcile their attributes.

    `whole_history` affects performance only: it materializes the clean records so that deduplication runs once.
    Disable it if no records or only recent weeks will be read again, since recomputing those is cheaper.
    """
    clean_df = series_records(records).select(
        *SERIES_KEY, "collection_date", QUANTITY, "category_name", "uom"
    )
    if whole_history:
        clean_df = materialize(clean_df)
    summaries = combine_summaries(
        partial_summaries(clean_df, get_as_of_timestamp(records), rule)
    )
    return PreparedDemand(clean_df, build_eligible_series(summaries, rule))
