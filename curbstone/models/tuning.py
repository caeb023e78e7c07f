"""Tune the maximum depth of the county decision tree."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import text_array
from curbstone.models.classifiers import decision_tree
from curbstone.models.examples import Examples, with_folds
from curbstone.models.trees import leaf_paths, with_leaf
from curbstone.operators.stacking import create_small_table, union_with_label
from curbstone.session import run_concurrently

DEPTHS = (1, 3, 5, 7, 9)


def cross_validate_depth(
    usable_df: DataFrame, depths: Sequence[int] = DEPTHS, folds: int = 3
) -> DataFrame:
    """Return the decision tree's per-fold and mean accuracy for each ``max_depth``, using the same folds.

    The ``chosen`` depth has the highest mean accuracy, with ties going to the smallest. A fold with an empty
    training or test set has a null accuracy and is excluded from the mean.

    Trees are grown greedily, level by level, so a shallow tree equals the top levels of a deeper one. Each
    fold therefore fits only the deepest tree and prunes it to evaluate the other depths.
    """
    spark = usable_df.sparkSession
    examples = Examples.of(with_folds(usable_df, folds), "fold")
    leaf_counts = run_concurrently(
        spark, partial(_count_by_leaf, examples, max(depths)), range(folds)
    )
    results = _pruned_accuracy(union_with_label(leaf_counts, "fold"), depths).collect()

    accuracies = {(row.max_depth, row.fold): row.accuracy for row in results}
    input_rows = results[0].input_rows if results else 0
    fold_accuracies = {
        depth: [accuracies.get((depth, fold)) for fold in range(folds)]
        for depth in sorted(depths)
    }
    means = {
        depth: _mean_ignoring_nulls(scores) for depth, scores in fold_accuracies.items()
    }
    best_depth = max(means, key=lambda depth: means[depth] or 0)
    return create_small_table(
        spark,
        [
            (
                depth,
                input_rows,
                fold_accuracies[depth],
                means[depth],
                depth == best_depth,
            )
            for depth in fold_accuracies
        ],
        "max_depth int, input_rows bigint, fold_accuracy array<double>, accuracy double, chosen boolean",
    )


def _count_by_leaf(examples: Examples, depth: int, fold: int) -> DataFrame:
    """Fit a tree with ``fold`` held out and count the training and test tickets per leaf and target."""
    is_held_out = F.col("fold") == fold
    tree = decision_tree(examples.where(~is_held_out).for_training(), max_depth=depth)
    paths = [
        "".join("L" if split.left else "R" for split in path)
        for path in leaf_paths(tree)
    ]
    return (
        with_leaf(tree, examples.cells)
        .groupBy(F.get(text_array(paths), "leaf").alias("path"), "target")
        .agg(
            F.sum(F.when(is_held_out, 0).otherwise(F.col("n"))).alias("trained"),
            F.sum(F.when(is_held_out, F.col("n")).otherwise(0)).alias("tested"),
        )
    )


def _pruned_accuracy(leaf_counts: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Compute per-fold accuracy after pruning to each depth. A merged leaf predicts its majority training class."""
    totals = [F.sum("trained").alias("trained"), F.sum("tested").alias("tested")]
    num_correct = F.max_by("tested", F.struct("trained", -F.col("target")))
    accuracy = F.when(
        F.sum("trained") > 0, F.try_divide(F.sum("right"), F.sum("tested"))
    )
    return (
        leaf_counts.withColumn("max_depth", F.explode(F.lit(sorted(set(depths)))))
        .groupBy(
            "max_depth", "fold", F.left("path", "max_depth").alias("leaf"), "target"
        )
        .agg(*totals)
        .groupBy("max_depth", "fold", "leaf")
        .agg(*totals, num_correct.alias("right"))
        .groupBy("max_depth", "fold")
        .agg(
            accuracy.alias("accuracy"),
            F.sum(F.col("trained") + F.col("tested")).alias("input_rows"),
        )
    )


def _mean_ignoring_nulls(values: Sequence[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
