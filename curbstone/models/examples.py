"""Training and test data for the county classifiers."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.functions.counties import clean_county
from curbstone.models.features import CATEGORICAL, PREDICTORS, Encoding, nominal
from curbstone.models.levels import Levels, fit_levels
from curbstone.operators.counting import count_by
from curbstone.sources.scratch import checkpoint, materialize

COUNTY = "violation_county"
SEED = 42
TEST_SHARE = 0.2

CELLS_PER_PARTITION = 50_000
TICKETS_PER_PARTITION = 1_000_000
TICKETS_PER_CHUNK = 10_000


def select_usable_tickets(
    prepared_df: DataFrame,
    *extra_columns: str | Column,
    clean: Callable[[Column], Column] = clean_county,
) -> DataFrame:
    """Select the summons number, predictors and cleaned county of tickets with a county and all five predictors.

    To train on different classes, pass another county cleaning function as ``clean``, such as ``legacy_county``.
    """
    complete_df = with_county(prepared_df, clean).dropna(subset=["county", *PREDICTORS])
    return complete_df.select(
        "summons_number", *PREDICTORS, F.col("county").alias(COUNTY), *extra_columns
    )


def with_target(usable_df: DataFrame) -> DataFrame:
    """Add ``target``, a zero-based county index ordered by descending frequency."""
    return fit_levels(usable_df, [COUNTY])[COUNTY].with_number(
        usable_df, COUNTY, "target"
    )


def with_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, sampled independently per row, so duplicates of a ticket can end up in both sets.

    The split depends on how ``df`` is partitioned. Materialize the result if more than one job reads it.
    """
    return df.withColumn("is_test", F.rand(seed) < test_share)


def materialize_split(
    usable_df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``target`` and ``is_test``, materializing the split so that it is consistent across downstream jobs."""
    split_df = materialize(with_split(usable_df, test_share, seed))
    return with_target(split_df).select(*usable_df.columns, "target", "is_test")


def with_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, randomly assigned per row as in ``with_split``."""
    return df.withColumn("fold", F.floor(F.rand(seed) * num_folds))


@dataclass(frozen=True)
class TrainingSet:
    """Training examples encoded for MLlib.

    Attributes:
        cells: the predictor columns plus ``features``, ``label`` and ``weight``.
        encoding: the feature encoding, fitted on these cells only.
        counties: the target-to-county mapping, including targets absent from these cells.
        targets: the targets present in these cells, in ascending order. These are the model's classes.
    """

    cells: DataFrame
    encoding: Encoding
    counties: Levels
    targets: Sequence[int]

    def encoded_as(self, encoding: Encoding) -> "TrainingSet":
        """Return a copy with the features recomputed using ``encoding``."""
        return replace(
            self,
            cells=encoding.with_vector(self.cells.drop("features")),
            encoding=encoding,
        )

    def ticket_by_ticket(self) -> "TrainingSet":
        """Explode the cells into one row of weight 1 per ticket, for models that sample rows.

        High-weight cells are split into chunks and distributed across tasks to avoid skew.
        """
        weight = F.col("weight").cast("bigint")
        num_partitions = math.ceil(
            (self.cells.agg(F.sum(weight)).first()[0] or 1) / TICKETS_PER_PARTITION
        )
        chunks = self.cells.withColumn(
            "first", F.explode(F.sequence(F.lit(1), weight, F.lit(TICKETS_PER_CHUNK)))
        )
        keys = [*PREDICTORS, "label", "first"]
        partitioned_df = chunks.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys
        )
        copy_index = F.explode(
            F.sequence("first", F.least(weight, F.col("first") + TICKETS_PER_CHUNK - 1))
        )
        tickets = partitioned_df.withColumn("copy", copy_index).withColumn(
            "weight", F.lit(1.0)
        )
        return replace(self, cells=tickets.drop("first", "copy"))


@dataclass(frozen=True)
class Examples:
    """Usable tickets aggregated into cells: one weighted row per combination of predictors and county.

    The cell count is bounded by both the ticket count and the number of possible value combinations. The
    tickets are scanned once; the hundreds of training passes read only the cells.

    Attributes:
        cells: the predictors, the county, its ``target``, any extra grouping keys, and the ticket count ``n``.
        counties: the target-to-county mapping.
    """

    cells: DataFrame
    counties: Levels

    @classmethod
    def of(cls, usable_df: DataFrame, *extra_keys: str) -> "Examples":
        """Count tickets by predictors, county and ``extra_keys`` (e.g. ``is_test``) and materialize the result."""
        cells = materialize(count_by(usable_df, [*PREDICTORS, COUNTY, *extra_keys]))
        counties = fit_levels(cells, [COUNTY], weight="n")[COUNTY]
        return cls(counties.with_number(cells, COUNTY, "target"), counties)

    def where(self, condition: Column) -> "Examples":
        """Filter the cells, preserving the target indexes."""
        return replace(self, cells=self.cells.where(condition))

    def for_training(self) -> TrainingSet:
        """Fit and apply the feature encoding.

        The cells are sorted deterministically so that a given seed reproduces the model. They are also
        checkpointed so that the many small training jobs do not each serialize the full lineage.
        """
        encoding = Encoding(fit_levels(self.cells, CATEGORICAL, weight="n"))
        num_cells, targets = self.cells.agg(
            F.count("*"), F.sort_array(F.collect_set("target"))
        ).first()
        num_partitions = max(math.ceil(num_cells / CELLS_PER_PARTITION), 1)
        partitioned_df = encoding.with_vector(self.cells).repartition(
            num_partitions, *PREDICTORS
        )
        encoded_df = partitioned_df.sortWithinPartitions(*self.cells.columns).select(
            *PREDICTORS,
            "features",
            F.col("target")
            .cast("double")
            .alias("label", metadata=nominal(max(self.counties.count, 2))),
            F.col("n").cast("double").alias("weight"),
        )
        return TrainingSet(checkpoint(encoded_df), encoding, self.counties, targets)
