"""A weekly demand table that is updated incrementally with late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index, week_number, week_start_date
from plantcast.functions.text import normalized_code_columns
from plantcast.operators.cleaning import clean_records, demand_records
from plantcast.schema import QUANTITY, SERIES_KEY, conform_records
from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable, MetadataValue
from plantcast.storage.scratch import materialize_lookup_table, materialize

_WEEK_KEY = [*SERIES_KEY, "week_number", "start_week_date"]
_SUM_COLUMNS = [QUANTITY, "records", "base_qty"]
_SCHEMA = f"""
    org string, item_code string, week_number bigint, start_week_date date,
    {QUANTITY} double, records bigint, base_qty double
"""


class WeeklyDemandTable(IncrementalTable):
    """Total quantity and record count per series and week. `base_qty` is the quantity from the initial load.

    Weeks are numbered from fixed `anchors`, so a late-arriving record with an earlier date cannot renumber them.
    Records dated before their plant's anchor, or from plants without an anchor, are excluded.
    """

    def __init__(self, root: Folder, anchors: DataFrame) -> None:
        super().__init__(root, _SCHEMA, month_index("start_week_date"))
        self._anchors = materialize_lookup_table(anchors.select("org", "anchor_ts"))

    def counted(self, clean_df: DataFrame) -> DataFrame:
        """Join cleaned records to their plant's anchor and keep those dated on or after it."""
        return clean_df.join(self._anchors, "org").filter(
            F.col("collection_date") >= F.col("anchor_ts")
        )

    def add(
        self,
        change_id: str,
        clean_df: DataFrame,
        is_base: bool = False,
        **metadata: MetadataValue,
    ) -> None:
        """Merge new cleaned records, rewriting only the affected months. An already applied `change_id` is skipped."""
        records = (
            self.counted(clean_df)
            .withColumns(
                {
                    **normalized_code_columns("item_code"),
                    "week_number": week_number("collection_date"),
                }
            )
            .withColumns(
                {
                    "start_week_date": week_start_date(),
                    "records": F.lit(1),
                    "base_qty": F.when(F.lit(is_base), F.col(QUANTITY)),
                }
            )
        )
        self.merge(
            change_id,
            _sum_by_week(records),
            lambda existing_df, new_df: _sum_by_week(existing_df.unionByName(new_df)),
            **metadata,
        )


def merge_deliveries(
    records: DataFrame, table: WeeklyDemandTable, num_incremental_periods: int = 2
) -> DataFrame:
    """Merge unprocessed run periods one at a time, oldest first, and return the table.

    A new table is first bulk loaded with all but the latest `num_incremental_periods` periods as its base.
    """
    records = conform_records(records)
    period_col = F.col("run_period")
    periods = materialize(
        table.counted(demand_records(records)).select(period_col).dropna().distinct()
    )
    if not table.has("base"):
        (start_period,) = (
            periods.orderBy(period_col.desc())
            .limit(num_incremental_periods)
            .agg(F.min(period_col))
            .first()
        )
        is_incremental = F.coalesce(period_col >= start_period, F.lit(False))
        table.add(
            "base",
            clean_records(records.filter(~is_incremental)),
            is_base=True,
            first_delivery=start_period,
        )
    if (start_period := table.notes["first_delivery"]) is not None:
        periods = periods.filter(period_col >= start_period)
    for (period,) in sorted(periods.collect()):
        table.add(
            f"period-{period}", clean_records(records.filter(period_col == period))
        )
    return table.read()


def _sum_by_week(df: DataFrame) -> DataFrame:
    return df.groupBy(_WEEK_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
