"""Apply encodings and classifiers fitted on historical tickets to new feed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.cleaning.prepare import parse_tickets
from curbstone.models.classifiers import Classifier
from curbstone.models.features import PREDICTORS, Encoding
from curbstone.sources.feed import deduplicate_deliveries


def extract_delivery_predictors(deliveries: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming deliveries and return their IDs, reported ``county`` and predictors."""
    return deduplicate_deliveries(
        with_county(parse_tickets(deliveries)), "summons_number", "county", *PREDICTORS
    )


def encode_deliveries(deliveries: DataFrame, encoding: Encoding) -> DataFrame:
    """Return the category indexes and ``features`` of each delivery that has all predictors."""
    complete_df = extract_delivery_predictors(deliveries).dropna(subset=PREDICTORS)
    index_cols = F.col("day_of_week_index").alias("weekday_index"), F.col(
        "issuing_agency_index"
    ).alias("agency_index")
    return encoding.with_array(complete_df).select(
        "delivery_id", *index_cols, "features"
    )


def predict_counties(predictors_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace the predictor columns with ``predicted_county``, which is null if any predictor is missing."""
    return classifier.predict_county(predictors_df).drop(*PREDICTORS)
