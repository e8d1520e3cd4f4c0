"""Running totals, row numbers, lag and lead over groups that may be too large for one task.

A standard window processes an entire group, such as a plant or a catch-all item, in one task. Here, rows are first
range-partitioned into evenly sized blocks. Window functions run within each block, and a summary with one row per
group and block carries values across block boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.operators.sizing import repartition_for_grouping
from plantcast.storage.scratch import materialize

BLOCK_COLUMN = "_block"
_BEYOND_BLOCK_COLUMN = "_beyond_block"


@dataclass(frozen=True)
class GroupOrder:
    """Window operations over rows grouped by non-null `keys` and sorted by `order`, which must be unique per group.

    `tasks` sets the number of blocks and of the tasks that sort them. It defaults to the session's setting.
    """

    keys: list[str]
    order: str
    tasks: int | None = None

    def split(self, df: DataFrame) -> DataFrame:
        """Add the block column the other methods require, materializing the result to pin the sampled range bounds."""
        columns = [*self.keys, self.order]
        partitioned_df = (
            df.repartitionByRange(self.tasks, *columns)
            if self.tasks
            else df.repartitionByRange(*columns)
        )
        return materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )

    def running_total(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum of `value` within each group, including the current row."""
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = self._with_summary(
            blocks, F.sum(value), F.sum(_BEYOND_BLOCK_COLUMN).over(preceding_blocks)
        )
        running_window = self._within_block().rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(
            name,
            F.sum(value).over(running_window)
            + F.coalesce(_BEYOND_BLOCK_COLUMN, F.lit(0)),
        ).drop(_BEYOND_BLOCK_COLUMN)

    def number(self, blocks: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(blocks, name, F.lit(1))

    def previous(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value` (lag), or null for a group's first row."""
        return self._neighbour(blocks, name, value, F.max_by(value, self.order), 1)

    def following(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value` (lead), or null for a group's last row."""
        return self._neighbour(blocks, name, value, F.min_by(value, self.order), -1)

    def _neighbour(
        self,
        blocks: DataFrame,
        name: str,
        value: Column,
        boundary_agg: Column,
        offset: int,
    ) -> DataFrame:
        cross_block_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        df = self._with_summary(
            blocks,
            boundary_agg,
            F.lag(_BEYOND_BLOCK_COLUMN, offset).over(cross_block_window),
        )
        in_block_value = F.lag(F.struct(value.alias("value")), offset).over(
            self._within_block()
        )
        return df.withColumn(
            name,
            F.coalesce(
                in_block_value, F.struct(F.col(_BEYOND_BLOCK_COLUMN).alias("value"))
            )["value"],
        ).drop(_BEYOND_BLOCK_COLUMN)

    def _within_block(self):
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.order)

    def _with_summary(
        self, blocks: DataFrame, block_agg: Column, cross_block_expr: Column
    ) -> DataFrame:
        blocks = repartition_for_grouping(
            blocks, [*self.keys, BLOCK_COLUMN], self.tasks
        )
        summary = (
            blocks.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(block_agg.alias(_BEYOND_BLOCK_COLUMN))
            .withColumn(_BEYOND_BLOCK_COLUMN, cross_block_expr)
        )
        # Only one group can span a given block boundary, so the broadcast has at most one row per block.
        boundary_df = summary.filter(F.col(_BEYOND_BLOCK_COLUMN).isNotNull())
        return blocks.join(F.broadcast(boundary_df), [*self.keys, BLOCK_COLUMN], "left")
