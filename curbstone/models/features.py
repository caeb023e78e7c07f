"""Feature encoding for the five predictors of the county classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.models.levels import Levels

CATEGORICAL = ("day_of_week", "issuing_agency")
NUMERIC = ("violation_hour", "issuer_precinct", "violation_code")
PREDICTORS = (
    "day_of_week",
    "violation_hour",
    "issuer_precinct",
    "issuing_agency",
    "violation_code",
)


class FeatureSlot(NamedTuple):
    """One position in the feature vector. ``level`` is the category index, or None for a numeric predictor."""

    predictor: str
    level: int | None


@dataclass(frozen=True)
class Encoding:
    """A one-hot block for each categorical predictor, followed by the numeric ones. Null is encoded as zeros.

    Attributes:
        levels: each categorical predictor's known values. Unseen values are encoded as all zeros.
        numeric: the predictors passed through without encoding.
        as_counts: whether to clip negative values to 0.
    """

    levels: Mapping[str, Levels]
    numeric: Sequence[str] = NUMERIC
    as_counts: bool = False

    @property
    def widths(self) -> dict[str, int]:
        """The number of slots per predictor, in feature vector order."""
        return {
            name: levels.count for name, levels in self.levels.items()
        } | dict.fromkeys(self.numeric, 1)

    def slot(self, position: int) -> FeatureSlot:
        """Return the predictor and level at ``position`` in the feature vector."""
        for name, width in self.widths.items():
            if position < width:
                return FeatureSlot(name, position if name in self.levels else None)
            position -= width
        raise IndexError("The feature vector has no such position")

    def with_array(self, df: DataFrame) -> DataFrame:
        """Add ``<predictor>_index`` for each categorical predictor, and ``features`` as ``array<double>``."""
        blocks = [
            _one_hot(F.col(f"{name}_index"), levels.count)
            for name, levels in self.levels.items()
        ]
        return self._with_indexes(df).withColumn(
            "features", F.concat(*blocks, F.array(*self._numbers().values()))
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse MLlib vector to a batch or streaming DataFrame."""
        widths = {
            name: levels.count for name, levels in self.levels.items() if levels.count
        }
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in widths] for suffix in ("index", "block")
        )
        numeric_cols = self._numbers()
        encoded = self._with_indexes(df).withColumns(numeric_cols)
        for index_col, width in zip(index_cols, widths.values()):
            encoded = encoded.withMetadata(index_col, nominal(width + 1))
        if widths:
            # Category sizes come from metadata, so fitting reads no rows. The dropped slot is for unseen values.
            encoded = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembled = VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"
        ).transform(encoded)
        size_metadata = {"ml_attr": {"num_attrs": sum(self.widths.values())}}
        return assembled.select(
            *df.columns, F.col("features").alias("features", metadata=size_metadata)
        )

    def without(self, predictor: str) -> "Encoding":
        """Return a copy of this encoding that excludes ``predictor``."""
        levels = {
            name: values for name, values in self.levels.items() if name != predictor
        }
        return replace(
            self,
            levels=levels,
            numeric=[name for name in self.numeric if name != predictor],
        )

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        for name, levels in self.levels.items():
            df = levels.with_number(df, name, f"{name}_index")
        return df

    def _numbers(self) -> dict[str, Column]:
        clip_or_fill = F.greatest if self.as_counts else F.coalesce
        return {
            f"{name}_number": clip_or_fill(F.col(name).cast("double"), F.lit(0.0))
            for name in self.numeric
        }


def nominal(num_values: int) -> dict:
    """Build MLlib metadata for a zero-based index column with ``num_values`` categories."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def has_all_predictors() -> Column:
    """Return a condition that is true when all five predictors are non-null."""
    return F.least(*[F.isnotnull(name) for name in PREDICTORS])


def _one_hot(index: Column, width: int) -> Column:
    leading_zeros, trailing_zeros = (
        F.array_repeat(F.lit(0.0), count) for count in (index, width - index)
    )
    return F.slice(
        F.concat(leading_zeros, F.array(F.lit(1.0)), trailing_zeros), 1, width
    )
