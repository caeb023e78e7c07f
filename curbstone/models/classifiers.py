"""Train, apply, save and load the four MLlib county classifiers."""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    NaiveBayes,
    NaiveBayesModel,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.models.examples import SEED, TrainingSet
from curbstone.models.features import Encoding, has_all_predictors
from curbstone.models.levels import Levels
from curbstone.session import CONCURRENT_JOBS, run_concurrently
from curbstone.sources import files

MAX_DEPTH = 5
BOOSTING_STEPS = 10

# Allows one bin per precinct and code. MLlib finds candidate splits from a row sample. With fewer bins it would
# also use that sample to select among them, and the sample is not representative of unevenly weighted rows.
MAX_BINS = 128

# Scores within this tolerance are treated as tied, since they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-12

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        DecisionTreeClassificationModel,
        GBTClassificationModel,
        NaiveBayesModel,
        OneVsRestModel,
        RandomForestClassificationModel,
    )
}


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the metadata needed to score a batch or streaming DataFrame of predictors.

    Attributes:
        model: None if the training set was empty, in which case all scores and predictions are null.
        encoding: converts predictors to the model's feature vector.
        counties: maps target indices to counties.
        targets: the targets seen in training. Only these can be predicted.
    """

    model: Model | None
    encoding: Encoding
    counties: Levels
    targets: Sequence[int]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``scores``, indexed by target, and ``prediction``, the top-scoring target (lowest index on ties).

        Scores are probabilities for decision trees, random forests and boosted trees, log-likelihoods for naive
        Bayes, and the binary models' margins for one-vs-rest.
        """
        return self.score_features(self.encoding.with_vector(rows)).select(
            *rows.columns, "prediction", "scores"
        )

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Like ``score``, but for rows that already have ``features`` built with this classifier's encoding."""
        if self.model is None:
            null_col = F.lit(None)
            return features_df.withColumns(
                {
                    "prediction": null_col.cast("int"),
                    "scores": null_col.cast("array<double>"),
                }
            )
        return self._with_prediction(self._with_scores(features_df)).select(
            *features_df.columns, "prediction", "scores"
        )

    def predict_county(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_county``, which is null if any predictor is null."""
        scored_df = self.score(rows).select(
            *rows.columns,
            F.when(has_all_predictors(), F.col("prediction")).alias("best"),
        )
        return self.counties.with_level(scored_df, "best", "predicted_county").drop(
            "best"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Metadata is written last, so an interrupted save cannot be loaded."""
        if self.model is not None:
            self.model.save(f"{path}/model")
        metadata = {
            "model": None if self.model is None else type(self.model).__name__,
            "levels": {
                name: column_levels.save(f"{path}/levels/{name}")
                for name, column_levels in self.encoding.levels.items()
            },
            "numeric": self.encoding.numeric,
            "as_counts": self.encoding.as_counts,
            "counties": self.counties.save(f"{path}/counties"),
            "targets": self.targets,
        }
        files.publish_text(
            spark, f"{path}/classifier.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved classifier from ``path``."""
        metadata = json.loads(files.read_text(spark, f"{path}/classifier.json"))
        model = (
            _MODEL_TYPES[metadata["model"]].load(f"{path}/model")
            if metadata["model"]
            else None
        )
        levels = {
            name: Levels.load(spark, f"{path}/levels/{name}", **params)
            for name, params in metadata["levels"].items()
        }
        counties = Levels.load(spark, f"{path}/counties", **metadata["counties"])
        return cls(
            model,
            Encoding(levels, metadata["numeric"], metadata["as_counts"]),
            counties,
            metadata["targets"],
        )

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        if isinstance(self.model, OneVsRestModel):
            # OneVsRestModel.transform runs a Python UDF per class; applying the binary models directly stays in the JVM.
            margin_cols = [
                f"_margins_{target}" for target in range(max(self.targets) + 1)
            ]
            for binary_model, name in zip(self.model.models, margin_cols):
                rows = _with_output(binary_model, rows, "rawPrediction", name)
            return rows.withColumn(
                "scores", F.array(*[F.col(name)[1] for name in margin_cols])
            )

        if isinstance(self.model, NaiveBayesModel):
            # Naive Bayes reindexes the classes seen in training, so map the scores back to the original target indices.
            def align_scores(scores_by_target: Column) -> Column:
                all_targets = F.sequence(F.lit(0), F.lit(self.counties.count - 1))
                return F.transform(
                    all_targets,
                    lambda target: F.coalesce(
                        scores_by_target[target], F.lit(float("-inf"))
                    ),
                )

            scored_df = _with_output(self.model, rows, "rawPrediction", "_seen")
            return scored_df.withColumn(
                "scores",
                let(F.map_from_arrays(self._target_array(), "_seen"), align_scores),
            )

        scored_df = _with_output(self.model, rows, "probability", "scores")
        return scored_df.withColumn("scores", F.slice("scores", 1, self.counties.count))

    def _with_prediction(self, scored_df: DataFrame) -> DataFrame:
        targets = self._target_array()
        scores = F.col("scores")
        tie_threshold = (
            F.array_max(F.transform(targets, lambda target: scores[target]))
            - _TIE_TOLERANCE
        )
        top_targets = let(
            tie_threshold,
            lambda threshold: F.filter(
                targets, lambda target: scores[target] >= threshold
            ),
        )
        return scored_df.withColumn("prediction", F.get(top_targets, 0))

    def _target_array(self) -> Column:
        return F.expr(f"array({', '.join(map(str, self.targets))})")


def random_forest(
    training: TrainingSet, trees: int = 10, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> Classifier:
    """Fit a random forest using Gini impurity, training each tree on a bootstrap sample of the tickets."""
    return _fit(
        RandomForestClassifier(numTrees=trees, **_tree_settings(max_depth, seed)),
        training.ticket_by_ticket(),
    )


def decision_tree(
    training: TrainingSet, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> Classifier:
    """Fit a single decision tree using Gini impurity."""
    return _fit(DecisionTreeClassifier(**_tree_settings(max_depth, seed)), training)


def naive_bayes(training: TrainingSet, smoothing: float = 1.0) -> Classifier:
    """Fit multinomial naive Bayes. Numeric predictors are treated as counts, with negative values clipped to 0."""
    count_encoded = training.encoded_as(replace(training.encoding, as_counts=True))
    return _fit(NaiveBayes(smoothing=smoothing, weightCol="weight"), count_encoded)


def boosted_trees(
    training: TrainingSet,
    target: int,
    steps: int = BOOSTING_STEPS,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Classifier:
    """Fit gradient-boosted trees that classify ``target`` as 1 and all other targets as 0."""
    binary_training = replace(
        training,
        cells=training.cells.withColumn(
            "label", (F.col("label") == target).cast("double")
        ),
        counties=training.counties.one_against_rest(target),
        targets=[0, 1] if training.targets else [],
    )
    return _fit(
        GBTClassifier(maxIter=steps, **_tree_settings(max_depth, seed)), binary_training
    )


def one_vs_rest(
    training: TrainingSet,
    steps: int = BOOSTING_STEPS,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Classifier:
    """Fit a one-vs-rest gradient-boosted tree model for each county, in parallel."""
    base_classifier = GBTClassifier(maxIter=steps, **_tree_settings(max_depth, seed))
    return _fit(
        OneVsRest(
            classifier=base_classifier, weightCol="weight", parallelism=CONCURRENT_JOBS
        ),
        training,
    )


FitFunction = Callable[[TrainingSet], Classifier]

# Classifiers to compare, keyed by the name used in reports.
CANDIDATES: Mapping[str, FitFunction] = {
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "naive_bayes": naive_bayes,
    "one_vs_rest": one_vs_rest,
}


def fit_all(
    training: TrainingSet, candidates: Mapping[str, FitFunction]
) -> dict[str, Classifier]:
    """Fit the candidate classifiers concurrently on the same training set."""
    return run_concurrently(
        training.cells.sparkSession, lambda name: candidates[name](training), candidates
    )


def predict_all(classifiers: Mapping[str, Classifier], rows: DataFrame) -> DataFrame:
    """Add one prediction column per classifier, named after that classifier.

    The classifiers are chained on one DataFrame to avoid a join, and those sharing an encoding reuse its features.
    """
    input_columns = rows.columns
    names_by_encoding = defaultdict(list)
    for name, classifier in classifiers.items():
        names_by_encoding[id(classifier.encoding)].append(name)
    for names in names_by_encoding.values():
        rows = classifiers[names[0]].encoding.with_vector(rows)
        for name in names:
            rows = (
                classifiers[name]
                .score_features(rows)
                .withColumnRenamed("prediction", name)
                .drop("scores")
            )
        rows = rows.drop("features")
    return rows.select(*input_columns, *classifiers)


def _fit(estimator: Estimator, training: TrainingSet) -> Classifier:
    model = estimator.fit(training.cells) if training.targets else None
    return Classifier(model, training.encoding, training.counties, training.targets)


def _tree_settings(max_depth: int, seed: int) -> dict:
    return {
        "maxDepth": max_depth,
        "maxBins": MAX_BINS,
        "seed": seed,
        "weightCol": "weight",
    }


def _with_output(
    model: Model, rows: DataFrame, vector_col: str, output_col: str
) -> DataFrame:
    """Add one model output as an array column. The other outputs are dropped, so Spark never computes them."""
    scored_df = model.transform(rows).withColumn(
        output_col, vector_to_array(F.col(vector_col))
    )
    return scored_df.drop("rawPrediction", "probability", "prediction")
