"""Evaluate the county classifiers on held-out tickets."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.arrays import text_array
from curbstone.models.classifiers import (
    CANDIDATES,
    Classifier,
    FitFunction,
    decision_tree,
    fit_all,
    predict_all,
)
from curbstone.models.examples import (
    Examples,
    TrainingSet,
    select_usable_tickets,
    with_split,
)
from curbstone.models.features import PREDICTORS
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize


def score_holdout(split_df: DataFrame, fit: FitFunction) -> DataFrame:
    """Fit on the training rows of a materialized split and add ``prediction`` and ``scores`` to its test rows."""
    examples = Examples.of(split_df, "is_test")
    return _apply_to_test_rows(
        split_df, examples, fit(_get_training_set(examples)).score
    )


def predict_holdout(
    split_df: DataFrame, candidates: Mapping[str, FitFunction] = CANDIDATES
) -> DataFrame:
    """Fit on the training rows of a materialized split and add each candidate's prediction to its test rows."""
    examples = Examples.of(split_df, "is_test")
    classifiers = fit_all(_get_training_set(examples), candidates)
    return _apply_to_test_rows(split_df, examples, partial(predict_all, classifiers))


def accuracy_table(
    predictions: DataFrame, model_columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``input_rows``, ``test_rows``, ``accuracy`` and ``baseline`` for each ``model`` prediction column.

    The baseline is the accuracy of always predicting the majority class of the test set.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    per_target = predictions.groupBy("target").agg(
        F.sum(row_weight).alias("rows"),
        F.sum(F.when(F.col("is_test"), row_weight)).alias("tested"),
        *[
            F.sum((F.col(model) == F.col("target")).cast("int") * row_weight).alias(
                model
            )
            for model in model_columns
        ],
    )
    overall = per_target.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum("tested"), F.lit(0)).alias("test_rows"),
        (F.max("tested") / F.sum("tested")).alias("baseline"),
        *[(F.sum(model) / F.sum("tested")).alias(model) for model in model_columns],
    )
    per_model = overall.unpivot(
        ["input_rows", "test_rows", "baseline"],
        list(model_columns),
        "model",
        "accuracy",
    )
    return per_model.select("model", "input_rows", "test_rows", "accuracy", "baseline")


def compare_classifiers(
    usable_df: DataFrame, candidates: Mapping[str, FitFunction] = CANDIDATES
) -> DataFrame:
    """Return the candidates' ``accuracy_table`` for one random train/test split of the usable tickets."""
    return _compare(Examples.of(with_split(usable_df), "is_test"), candidates)


def backtest(
    prepared_df: DataFrame,
    test_year: int,
    candidates: Mapping[str, FitFunction] = CANDIDATES,
) -> DataFrame:
    """Train on earlier years and test on ``test_year``. Accuracy and baseline are null if either set is empty."""
    history_df = prepared_df.where(F.col("year") <= test_year)
    examples = Examples.of(
        select_usable_tickets(
            history_df, (F.col("year") == test_year).alias("is_test")
        ),
        "is_test",
    )
    train_rows = F.col("input_rows") - F.col("test_rows")
    baseline = F.when(train_rows > 0, F.col("baseline"))
    return _compare(examples, candidates).select(
        "model",
        train_rows.alias("train_rows"),
        "test_rows",
        baseline.alias("baseline"),
        "accuracy",
    )


def compute_confusion_matrices(
    usable_df: DataFrame, candidates: Mapping[str, FitFunction] = CANDIDATES
) -> DataFrame:
    """Compute each candidate's full confusion matrix on one random train/test split.

    On the diagonal, ``share_of_true`` is a county's recall and ``share_of_predicted`` its precision.
    """
    examples = Examples.of(with_split(usable_df), "is_test")
    join_keys = ["model", "target", "prediction"]
    counts = (
        _predict_test_cells(examples, candidates)
        .unpivot(["target", "n"], list(candidates), "model", "prediction")
        .groupBy(*join_keys)
        .agg(F.sum("n").alias("n"))
    )
    counties = examples.counties
    label_pairs = (
        counties.table.select(
            F.explode(text_array(list(candidates))), "number", "level"
        )
        .toDF("model", "target", "county")
        .withColumn(
            "prediction", F.explode(F.sequence(F.lit(0), F.lit(counties.count - 1)))
        )
    )
    matrices = counties.with_level(label_pairs, "prediction", "predicted_county")

    def normalize_by(column: str) -> Column:
        return F.try_divide("n", F.sum("n").over(Window.partitionBy("model", column)))

    return (
        matrices.join(counts, join_keys, "left")
        .fillna(0, "n")
        .withColumns(
            {
                "share_of_true": normalize_by("target"),
                "share_of_predicted": normalize_by("prediction"),
            }
        )
        .drop("target", "prediction")
    )


def run_ablation(usable_df: DataFrame) -> DataFrame:
    """Return decision tree accuracy with each predictor ``left_out``, and the drop from the full model (``none``)."""

    def fit_tree_without(predictor: str, training_set: TrainingSet) -> Classifier:
        return decision_tree(
            training_set.encoded_as(training_set.encoding.without(predictor))
        )

    candidates = {
        "none": decision_tree,
        **{f"without_{name}": partial(fit_tree_without, name) for name in PREDICTORS},
    }
    split_window = Window.partitionBy("input_rows", "test_rows")
    full_model_accuracy = F.max(
        F.when(F.col("model") == "none", F.col("accuracy"))
    ).over(split_window)
    return compare_classifiers(usable_df, candidates).select(
        F.replace("model", F.lit("without_")).alias("left_out"),
        "input_rows",
        "test_rows",
        "accuracy",
        (full_model_accuracy - F.col("accuracy")).alias("accuracy_drop"),
    )


def _get_training_set(examples: Examples) -> TrainingSet:
    return examples.where(~F.col("is_test")).for_training()


def _predict_test_cells(
    examples: Examples, candidates: Mapping[str, FitFunction]
) -> DataFrame:
    return predict_all(
        fit_all(_get_training_set(examples), candidates),
        examples.cells.where("is_test"),
    )


def _compare(examples: Examples, candidates: Mapping[str, FitFunction]) -> DataFrame:
    training_cells = examples.cells.where(~F.col("is_test"))
    cells = _predict_test_cells(examples, candidates).unionByName(
        training_cells, allowMissingColumns=True
    )
    return accuracy_table(cells, list(candidates), weight="n")


def _apply_to_test_rows(
    split_df: DataFrame, examples: Examples, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run inference once per distinct predictor combination, which is much cheaper than once per ticket.

    The results are joined back to the test rows; training rows get nulls.
    """
    combinations = (
        examples.cells.where("is_test").groupBy(*PREDICTORS).agg(F.sum("n").alias("n"))
    )
    predictions = materialize(predict(combinations))
    test_df = lookup_join(
        split_df.where("is_test"), predictions.drop("n"), PREDICTORS, usage=predictions
    )
    return test_df.unionByName(
        split_df.where(~F.col("is_test")), allowMissingColumns=True
    )
