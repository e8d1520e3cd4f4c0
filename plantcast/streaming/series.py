"""Incrementally maintain eligible series and their forecasts without rescanning the full history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index_from_iso, timestamp_literal
from plantcast.functions.text import normalized_code_columns
from plantcast.models.bundle import ModelBundle
from plantcast.models.forecasting import forecast
from plantcast.operators.cleaning import demand_records, is_demand
from plantcast.operators.eligibility import (
    apply_eligibility_rule,
    in_lookback,
    get_as_of_iso,
)
from plantcast.operators.roster import (
    build_eligible_series,
    combine_summaries,
    partial_summaries,
)
from plantcast.operators.weekly import PreparedDemand, plant_spans
from plantcast.schema import QUANTITY, RECORD_SCHEMA, SERIES_KEY, conform_records
from plantcast.settings import HORIZON, EligibilityRule
from plantcast.sources.feed import feed_records
from plantcast.storage.folders import Folder, empty_table
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.keyed import KeyedTable
from plantcast.storage.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)
from plantcast.streaming.job import StreamJob
from plantcast.streaming.ledger import RecordLedger


class SeriesTracker:
    """Maintain persisted per-series summaries, with lookback counts relative to the as-of date (the latest date seen).

    Each update reads only its own records and the few stored months that the start of a lookback window has crossed.
    """

    def __init__(self, folder: Folder, rule: EligibilityRule) -> None:
        self._rule = rule
        self._records = RecordLedger(folder / "records")
        schema = self._summarize(empty_table(folder.spark, RECORD_SCHEMA), None).schema
        self.summaries = KeyedTable(folder / "series", schema, SERIES_KEY)

    def add(self, change_id: str, records: DataFrame) -> None:
        """Merge raw records into the summaries. Even non-demand records can advance the as-of date and expire series."""
        if self.summaries.has(change_id):
            return
        new_records = self._records.admit(
            change_id, records.filter(is_demand() & F.col("org").isNotNull())
        )
        old_as_of = self.summaries.notes.get("as_of")
        new_as_of = max(filter(None, [old_as_of, get_as_of_iso(records)]), default=None)
        updates = self._summarize(new_records, new_as_of)
        if old_as_of not in (None, new_as_of):
            updates = updates.unionByName(
                self._recount(change_id, old_as_of, new_as_of), allowMissingColumns=True
            )
        updates = materialize(combine_summaries(updates))
        existing = self.summaries.read(keys=broadcast_if_small(updates))
        self.summaries.upsert(
            change_id, combine_summaries(existing.unionByName(updates)), as_of=new_as_of
        )

    def plants(self) -> DataFrame:
        """Return each plant's current anchor timestamp and last week."""
        return materialize_lookup_table(
            plant_spans(
                apply_eligibility_rule(self.summaries.read(), self._rule).filter(
                    "is_eligible"
                )
            )
        )

    def histories(
        self, series_keys: DataFrame, plants: DataFrame, recent_weeks: int
    ) -> DataFrame:
        """Return recent weekly demand for the eligible series in `series_keys`, which must list every key variant."""
        # An eligible series was ordered within the active lookback, so its plant's last week cannot be any older.
        months_back = self._rule.active_months + math.ceil(recent_weeks / 4)
        as_of = self.summaries.notes.get("as_of")
        months = (
            {month_index_from_iso(as_of) - offset for offset in range(months_back + 1)}
            if as_of
            else set()
        )
        # An item's category is resolved across all plants.
        item_summaries = self.summaries.read().join(
            series_keys, "item_code", "left_semi"
        )
        eligible_series = build_eligible_series(item_summaries, self._rule).join(
            series_keys, SERIES_KEY, "left_semi"
        )
        records = demand_records(self._records.read(months)).join(
            series_keys, SERIES_KEY, "left_semi"
        )
        return PreparedDemand(records, eligible_series, known_plants=plants).histories(
            recent_weeks
        )

    def _summarize(self, records: DataFrame, as_of: str | None) -> DataFrame:
        return partial_summaries(
            demand_records(records), timestamp_literal(as_of), self._rule
        )

    def _recount(self, change_id: str, old_as_of: str, new_as_of: str) -> DataFrame:
        """Return the lookback count deltas for previously stored records when the as-of date advances."""
        lookbacks = {
            "recent_records": self._rule.active_months,
            "order_frequency": self._rule.frequency_months,
        }
        elapsed_months = range(
            month_index_from_iso(old_as_of), month_index_from_iso(new_as_of) + 1
        )
        boundary_records = self._records.read(
            {
                month - offset
                for month in elapsed_months
                for offset in lookbacks.values()
            },
            without=change_id,
        )

        def lookback_flag(as_of: str, months: int) -> Column:
            return in_lookback(timestamp_literal(as_of), months).cast("bigint")

        deltas = [
            (lookback_flag(new_as_of, months) - lookback_flag(old_as_of, months)).alias(
                name
            )
            for name, months in lookbacks.items()
        ]
        has_delta = " OR ".join(f"{name} != 0" for name in lookbacks)
        return (
            demand_records(boundary_records)
            .select(*SERIES_KEY, *deltas)
            .filter(has_delta)
        )


class EligibilityUpdates(StreamJob):
    """Maintain the table of forecast-eligible series through inserts, updates and deletes."""

    def __init__(
        self, folder: Folder, rule: EligibilityRule = EligibilityRule()
    ) -> None:
        super().__init__(folder)
        schema = """
            org string, item_code string, last_ordered timestamp_ntz, recent_records bigint, order_frequency bigint
        """
        self._rule = rule
        self._tracker = SeriesTracker(folder, rule)
        self._eligible = KeyedTable(folder / "eligible_series", schema, SERIES_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return conform_records(stream)

    def apply(self, batch: DataFrame, change_id: str) -> None:
        self._tracker.add(change_id, batch)
        updates = apply_eligibility_rule(
            self._tracker.summaries.changed_by(change_id), self._rule
        )
        self._eligible.upsert(change_id, updates, removed=~F.col("is_eligible"))

    def result(self) -> DataFrame:
        return self._eligible.read()


class ForecastRefresh(StreamJob):
    """Recompute forecasts for the series affected by each feed micro-batch. `history` is loaded with the first batch.

    A series is affected if its item's records or counts changed, if its plant's week range changed, or if its plant
    is still in the warm-up period, during which features carry over between series.
    """

    def __init__(
        self,
        folder: Folder,
        history: DataFrame,
        bundle: ModelBundle,
        rule: EligibilityRule = EligibilityRule(),
        horizon: int = HORIZON,
    ) -> None:
        super().__init__(folder)
        weeks_type = f"array<struct<week_number: bigint, start_week_date: date, {QUANTITY}: double>>"
        self._history = conform_records(history)
        self._bundle = bundle
        self._horizon = horizon
        self._tracker = SeriesTracker(folder, rule)
        self._plants = IncrementalTable(
            folder / "plants", "org string, anchor_ts timestamp_ntz, last_week bigint"
        )
        self.forecasts = KeyedTable(
            folder / "forecast",
            f"org string, item_code string, weeks {weeks_type}",
            SERIES_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return feed_records(stream)

    def apply(self, batch: DataFrame, change_id: str) -> None:
        self._tracker.add("history", self._history)
        self._tracker.add(change_id, batch)
        plants = self._tracker.plants()
        if not self.forecasts.has(change_id):
            series_keys = self._affected_series(change_id, plants)
            histories = self._tracker.histories(
                series_keys, plants, self._bundle.features.lookback
            )
            weeks = F.collect_list(
                F.struct("week_number", "start_week_date", QUANTITY)
            ).alias("weeks")
            new_forecasts = (
                forecast(histories, self._bundle, self._horizon)
                .groupBy(SERIES_KEY)
                .agg(weeks)
            )
            updates = series_keys.withColumns(
                normalized_code_columns("item_code")
            ).unionByName(new_forecasts, allowMissingColumns=True)
            updates = updates.groupBy(SERIES_KEY).agg(F.max("weeks").alias("weeks"))
            self.forecasts.upsert(change_id, updates, removed=F.isnull("weeks"))
        self._plants.replace(change_id, plants)

    def result(self) -> DataFrame:
        return self.forecasts.read().select(*SERIES_KEY, F.inline("weeks"))

    def _affected_series(self, change_id: str, plants: DataFrame) -> DataFrame:
        features = self._bundle.features
        summaries = self._tracker.summaries
        warmed_up_plants = self._plants.read().filter(
            F.col("last_week") >= (max(features.windows) - 1) * features.carry_warmup
        )
        normalized_item = normalized_code_columns("item_code")["item_code"].alias(
            "item"
        )
        series = summaries.read().select(*SERIES_KEY, normalized_item)
        affected_by_plant = series.join(
            plants.exceptAll(warmed_up_plants), "org", "left_semi"
        )
        affected_by_item = series.join(
            summaries.changed_by(change_id).select(normalized_item), "item", "left_semi"
        )
        return materialize_lookup_table(
            affected_by_plant.unionByName(affected_by_item)
            .select(SERIES_KEY)
            .distinct()
        )
