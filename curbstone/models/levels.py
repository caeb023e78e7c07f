"""String indexing for categorical columns. Mappings are kept in DataFrames to support any cardinality."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators.lookup import lookup_join
from curbstone.operators.ranking import frequency_ranks
from curbstone.sources import files

_LEVELS_SCHEMA = "level string, number int, n bigint"


@dataclass(frozen=True)
class Levels:
    """Category values indexed from 0 by descending frequency, with ties broken lexicographically.

    Attributes:
        table: each ``level``, its index (``number``) and its row count (``n``).
        count: the number of levels.
        size: the size of the levels in bytes.
    """

    table: DataFrame
    count: int
    size: int

    def with_number(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the index of each value in ``column`` as ``output_col``. Unseen values get the index ``count``."""
        joined = lookup_join(
            df.withColumn("level", F.col(column)),
            self.table.drop("n"),
            ["level"],
            self.table,
            self.size,
        )
        return joined.select(
            *df.columns, F.coalesce("number", F.lit(self.count)).alias(output_col)
        )

    def with_level(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the category value for each index in ``column`` as ``output_col``."""
        keyed = df.withColumn("number", F.col(column))
        joined = lookup_join(
            keyed, self.table.drop("n"), ["number"], self.table, self.size
        )
        return joined.select(*df.columns, F.col("level").alias(output_col))

    def one_against_rest(self, index: int) -> "Levels":
        """Return one-vs-rest levels: the level at ``index`` becomes 1, and the rest become 0 (``other``)."""
        is_match = F.col("number") == index
        keys = F.when(is_match, F.col("level")).otherwise("other").alias(
            "level"
        ), is_match.cast("int").alias("number")
        return Levels(
            self.table.groupBy(*keys).agg(F.sum("n").alias("n")), 2, self.size
        )

    def fetch(self, indexes: Collection[int]) -> dict[int, str]:
        """Collect the index-to-value mapping for ``indexes`` to the driver."""
        filtered = self.table.where(F.col("number").isin(list(indexes)))
        return dict(filtered.select("number", "level").collect()) if indexes else {}

    def save(self, path: str) -> dict[str, int]:
        """Write the table as Parquet to a new directory and return the metadata required by ``load``."""
        self.table.write.parquet(path)
        return {"count": self.count, "size": self.size}

    @classmethod
    def load(cls, spark: SparkSession, path: str, count: int, size: int) -> "Levels":
        """Load the levels saved at ``path``."""
        return cls(
            spark.read.schema(_LEVELS_SCHEMA).parquet(files.escape_glob(path)),
            count,
            size,
        )


def fit_levels(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Levels]:
    """Fit the levels of several string columns in one scan, optionally weighting rows by the ``weight`` column."""
    ranks = frequency_ranks(df, columns, weight)
    projection = (
        F.col("value").alias("level"),
        F.col("rank").cast("int").alias("number"),
        "n",
    )
    tables = {
        name: ranks.table.where(F.col("column_name") == name).select(*projection)
        for name in columns
    }
    return {
        name: Levels(table, ranks.counts[name], ranks.sizes[name])
        for name, table in tables.items()
    }
