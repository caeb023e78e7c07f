"""Feature encoding and correlation matrices for raw tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import with_issue_month
from curbstone.operators.correlation import pearson_matrix
from curbstone.operators.ranking import frequency_ranks, mean_ranks
from curbstone.schema import INTEGER_TYPES, SOURCE_COLUMNS

_SOURCE_FEATURES = tuple(
    name
    for name in SOURCE_COLUMNS
    if name not in ("issue_date", "violation_description")
)

# The 24 ticket features. law_section is stored as an integer but is categorical.
FEATURES = (*_SOURCE_FEATURES, "month", "year")
CATEGORICAL_FEATURES = tuple(
    name
    for name in _SOURCE_FEATURES
    if name not in INTEGER_TYPES or name == "law_section"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def category_index(
    raw_df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return each column's non-null ``category`` values with their row count ``n`` and zero-based frequency rank."""
    ranks_df = frequency_ranks(raw_df, columns).table
    return ranks_df.withColumnsRenamed({"value": "category", "rank": "category_index"})


def feature_vectors(raw_df: DataFrame) -> DataFrame:
    """Return ``summons_number``, ``fiscal_year`` and the ``FEATURES`` array for tickets with no null features."""
    features = F.array(*[F.col(name).cast("double") for name in FEATURES])
    return _encode_features(raw_df).select(
        "summons_number", "fiscal_year", features.alias("features")
    )


def feature_correlations(raw_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of ``FEATURES`` over tickets with no null features.

    Categorical features are encoded by frequency rank, so their correlations show whether frequent values
    co-occur. For the strength of association between categorical columns, see ``operators.association``.
    """
    return pearson_matrix(_encode_features(raw_df), FEATURES)


def rank_correlations(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute pairwise Spearman correlations of integer features, robust to sentinel values such as 88888888."""
    complete_df = with_issue_month(raw_df).select(*columns).dropna()
    return pearson_matrix(mean_ranks(complete_df, columns).encode(complete_df), columns)


def _encode_features(raw_df: DataFrame) -> DataFrame:
    complete_df = (
        with_issue_month(raw_df)
        .select("fiscal_year", *FEATURES)
        .dropna(subset=FEATURES)
    )
    return frequency_ranks(complete_df, CATEGORICAL_FEATURES).encode(complete_df)
