"""Extract the county classifiers' rules, weights and feature importances as readable tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import text_array
from curbstone.models.classifiers import decision_tree, random_forest
from curbstone.models.examples import COUNTY, Examples
from curbstone.models.features import CATEGORICAL, NUMERIC, PREDICTORS
from curbstone.models.trees import leaf_rules, with_leaf
from curbstone.operators.counting import most_frequent_value
from curbstone.operators.lookup import lookup_join
from curbstone.operators.stacking import create_small_table
from curbstone.sources.scratch import materialize


def extract_tree_rules(examples: Examples) -> DataFrame:
    """Fit the county decision tree and return one row per leaf.

    ``leaf_rule`` is an SQL predicate that matches ``n`` tickets. ``county`` is their majority class,
    and ``correct`` is the number of tickets in that class.
    """
    tree = decision_tree(examples.for_training())
    return (
        with_leaf(tree, examples.cells)
        .groupBy(F.get(text_array(leaf_rules(tree)), "leaf").alias("leaf_rule"), COUNTY)
        .agg(F.sum("n").alias("n"))
        .groupBy("leaf_rule")
        .agg(
            most_frequent_value(COUNTY).alias("county"),
            F.sum("n").alias("n"),
            F.max("n").alias("correct"),
        )
    )


def extract_bayes_weights(examples: Examples, smoothing: float = 1.0) -> DataFrame:
    """Return the naive Bayes ``log_prior`` of each ``county`` and its ``log_weight`` for each ``feature``.

    A ticket's score for a county is the log prior plus the dot product of its features and the weights.
    The model only needs grouped sums, so it is computed with aggregations that scale to any number of features.
    """
    counties = examples.counties
    one_hot_features = [
        (F.concat(F.lit(f"{name}="), name), F.lit(1)) for name in CATEGORICAL
    ]
    numeric_features = [(F.lit(name), F.greatest(name, F.lit(0))) for name in NUMERIC]
    weighted_features = [
        F.struct(
            feature.alias("feature"),
            (value * F.col("n").cast("double")).alias("amount"),
        )
        for feature, value in one_hot_features + numeric_features
    ]
    exploded_df = examples.cells.select("target", F.inline(F.array(*weighted_features)))
    feature_sums = materialize(
        exploded_df.groupBy("target", "feature").agg(F.sum("amount").alias("amount"))
    )

    features = feature_sums.select("feature").distinct()
    smoothed_total = counties.table.agg(F.sum(F.col("n") + smoothing)).scalar()
    per_county = materialize(
        counties.table.withColumnRenamed("number", "target")
        .join(
            feature_sums.groupBy("target").agg(F.sum("amount").alias("total")), "target"
        )
        .select(
            "target",
            "level",
            F.log((F.col("n") + smoothing) / smoothed_total).alias("log_prior"),
            "total",
        )
    )
    pairs = features.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(counties.count - 1)))
    )
    likelihood = (F.coalesce("amount", F.lit(0.0)) + smoothing) / (
        F.col("total") + smoothing * features.count()
    )
    return lookup_join(
        pairs.join(feature_sums, ["target", "feature"], "left"), per_county, ["target"]
    ).select(
        F.col("level").alias("county"),
        "feature",
        "log_prior",
        F.log(likelihood).alias("log_weight"),
    )


def compute_forest_importance(examples: Examples) -> DataFrame:
    """Fit a random forest and return each ``predictor``'s impurity-based importance, summed over its ``slots``."""
    forest = random_forest(examples.for_training())
    slot_importances = (
        []
        if forest.model is None
        else forest.model.featureImportances.toArray().tolist()
    )
    predictor_importances = dict.fromkeys(PREDICTORS, 0.0)
    for position, importance in enumerate(slot_importances):
        predictor_importances[forest.encoding.slot(position).predictor] += importance
    rows = [
        (name, forest.encoding.widths[name], total)
        for name, total in predictor_importances.items()
    ]
    return create_small_table(
        examples.cells.sparkSession,
        rows,
        "predictor string, slots int, importance double",
    )
