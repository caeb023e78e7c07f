"""Modelling jobs over the tables in a data directory. Models are trained on tickets issued in 2020-2022."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import YEARS, read_prepared
from curbstone.functions.counties import legacy_county
from curbstone.models import (
    classifiers,
    clusters,
    evaluation,
    forecast,
    inspection,
    scoring,
    tuning,
)
from curbstone.models.examples import (
    Examples,
    materialize_split,
    select_usable_tickets,
    with_target,
)
from curbstone.models.features import CATEGORICAL, Encoding
from curbstone.models.levels import fit_levels
from curbstone.reports.series import daily_county_series
from curbstone.sources.calendars import holiday_calendar
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.tables import read_holidays, read_ticket_feed

BUSIEST_COUNTY = 0


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier input: complete rows with the five predictors, the cleaned county and its index."""
    return with_target(_read_usable_tickets(spark, data_dir))


def model_input_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier input using legacy county cleaning, where unmapped values become separate classes."""
    return with_target(
        select_usable_tickets(read_prepared(spark, data_dir), clean=legacy_county)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input with a random 20% test split, materialized so that all readers see the same split."""
    return materialize_split(_read_usable_tickets(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the four county classifiers on one holdout split."""
    return evaluation.compare_classifiers(_read_usable_tickets(spark, data_dir))


def combined_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input with the four classifiers' predictions alongside each test ticket's true label."""
    return evaluation.predict_holdout(train_test_split(spark, data_dir))


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrices of the four classifiers, with recall and precision."""
    return evaluation.compute_confusion_matrices(_read_usable_tickets(spark, data_dir))


def next_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four classifiers by training on 2020-2021 and testing on 2022."""
    return evaluation.backtest(read_prepared(spark, data_dir), test_year=max(YEARS))


def predictor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's contribution to the decision tree, to check the precinct for target leakage."""
    return evaluation.run_ablation(_read_usable_tickets(spark, data_dir))


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth of the county decision tree with three-fold cross-validation."""
    return tuning.cross_validate_depth(_read_usable_tickets(spark, data_dir))


def random_forest_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest prediction and per-county probabilities for each test ticket."""
    scored_df = evaluation.score_holdout(
        train_test_split(spark, data_dir), classifiers.random_forest
    )
    return scored_df.withColumnRenamed("scores", "probabilities")


def one_vs_rest_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test ticket with one boosted-tree model per county and predict the highest-scoring county."""
    return evaluation.score_holdout(
        train_test_split(spark, data_dir), classifiers.one_vs_rest
    )


def boosted_trees_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use boosted trees to estimate the probability that each test ticket is from the busiest county."""
    split_df = train_test_split(spark, data_dir)
    scored_df = evaluation.score_holdout(
        split_df, partial(classifiers.boosted_trees, target=BUSIEST_COUNTY)
    )
    return scored_df.select(
        *split_df.drop("is_test").columns,
        (F.col("target") == BUSIEST_COUNTY).cast("int").alias("label"),
        "is_test",
        F.col("scores")[1].alias("score"),
        "prediction",
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision tree leaf as an SQL predicate, with counts of matched and correctly classified tickets."""
    return inspection.extract_tree_rules(
        Examples.of(_read_usable_tickets(spark, data_dir))
    )


def naive_bayes_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priors and weights of the naive Bayes county model."""
    return inspection.extract_bayes_weights(
        Examples.of(_read_usable_tickets(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest feature importance of each of the five predictors."""
    return inspection.compute_forest_importance(
        Examples.of(_read_usable_tickets(spark, data_dir))
    )


def encode_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's tickets with the encoding fitted on the model input; unseen categories are all zeros."""
    encoding = Encoding(fit_levels(_read_usable_tickets(spark, data_dir), CATEGORICAL))
    return scoring.encode_deliveries(read_ticket_feed(spark, data_dir), encoding)


def score_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the decision tree, then reload it to predict the county of the feed's tickets."""
    model_dir = scratch_folder(spark, "county-tree")
    classifiers.decision_tree(
        Examples.of(_read_usable_tickets(spark, data_dir)).for_training()
    ).save(spark, model_dir)
    predictors_df = scoring.extract_delivery_predictors(
        read_ticket_feed(spark, data_dir)
    )
    return scoring.predict_counties(
        predictors_df, classifiers.Classifier.load(spark, model_dir)
    )


def street_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets into four clusters by their hourly ticket distribution."""
    return clusters.cluster_profiles(
        clusters.build_hourly_profiles(read_prepared(spark, data_dir))
    )


def forecast_daily_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's daily ticket counts for 2022 from the previous two years, alongside the actuals."""
    daily_counts = daily_county_series(read_prepared(spark, data_dir))
    return forecast.forecast_year(
        daily_counts, holiday_calendar(read_holidays(spark, data_dir)), max(YEARS)
    )


def _read_usable_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_usable_tickets(read_prepared(spark, data_dir))
