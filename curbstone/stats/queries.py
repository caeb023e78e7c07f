"""Statistical queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.cleaning.prepare import read_prepared
from curbstone.operators.association import cramers_v
from curbstone.sources.tables import read_tickets
from curbstone.stats import features, patterns

ASSOCIATED_COLUMNS = (
    "issuing_agency",
    "plate_type",
    "registration_state",
    "street_name",
    "vehicle_body_type",
    "vehicle_make",
    "violation_code",
    "violation_county",
)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of eleven categorical columns, including plates and streets, by frequency."""
    return features.category_index(read_tickets(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete raw ticket as the 24-element feature vector used for the correlation matrix."""
    return features.feature_vectors(read_tickets(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for 24 encoded raw ticket columns, with one row per heat map cell."""
    return features.feature_correlations(read_tickets(spark, data_dir))


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations for the 13 numeric columns of the raw tickets."""
    return features.rank_correlations(read_tickets(spark, data_dir))


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise chi-square and Cramér's V for eight categorical columns of the prepared tickets."""
    return cramers_v(read_prepared(spark, data_dir), ASSOCIATED_COLUMNS)


def violation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of vehicle, agency, street and time that frequently co-occur with a violation code."""
    return patterns.code_patterns(read_prepared(spark, data_dir))
