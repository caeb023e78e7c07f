"""Window functions over groups that may be too large for one task.

Each group is split into blocks that are contiguous in its sort order. Windows run within each block, and only the
rows at block boundaries go through a window over the whole group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``, which must have no ties and keep each ``block`` contiguous."""

    key: str
    order: Sequence[str]
    block: Column
    descending: bool = False

    def with_previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the previous row's ``value`` (lag), or null for a group's first row."""
        is_boundary = (
            F.lag(F.lit(0)).over(self._in_block).isNull()
            | F.lead(F.lit(0)).over(self._in_block).isNull()
        )
        block_lag = F.lag(F.struct(value.alias("value"))).over(self._in_block)
        flagged = df.withColumns({"_edge": is_boundary, "_before": block_lag})
        previous = F.when(
            F.isnull("_before"), F.lag(value).over(self._among_edges)
        ).otherwise(F.col("_before.value"))
        return flagged.select(*df.columns, previous.alias(name))

    def with_next(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the next row's ``value`` (lead), or null for a group's last row."""
        return replace(self, descending=not self.descending).with_previous(
            df, value, name
        )

    def with_running_count(
        self, df: DataFrame, condition: Column, name: str
    ) -> DataFrame:
        """Add column ``name`` with the group's running count of rows matching ``condition``, current row included."""
        is_block_end = F.lead(F.lit(0)).over(self._in_block).isNull()
        counted = df.withColumns(
            {"_edge": is_block_end, "_own": F.count_if(condition).over(self._in_block)}
        )
        block_offset = F.when(
            F.col("_edge"), F.sum("_own").over(self._among_edges) - F.col("_own")
        )
        running_count = F.col("_own") + F.max("_earlier").over(
            Window.partitionBy(self.key, self.block)
        )
        return counted.withColumn("_earlier", block_offset).select(
            *df.columns, running_count.alias(name)
        )

    @property
    def _in_block(self) -> WindowSpec:
        return self._window(self.block)

    @property
    def _among_edges(self) -> WindowSpec:
        return self._window(F.when(~F.col("_edge"), F.struct(self.block)))

    def _window(self, subkey: Column) -> WindowSpec:
        return Window.partitionBy(self.key, subkey).orderBy(
            *map(F.desc if self.descending else F.asc, self.order)
        )
