"""Leaf paths, rules and assignments for a fitted decision tree. A tree with no training data is a single leaf."""

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.models.classifiers import Classifier
from curbstone.models.features import FeatureSlot

# Matches one line of MLlib's toDebugString output: a branch or a leaf, indented by its depth.
_TREE_LINE = re.compile(
    r"^  ( *)(?:(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: .*)$", re.MULTILINE
)


class SplitCondition(NamedTuple):
    """One split on a root-to-leaf path. ``left`` is true if the feature in ``slot`` is at most ``threshold``."""

    slot: FeatureSlot
    threshold: float
    left: bool


def leaf_paths(tree: Classifier) -> list[tuple[SplitCondition, ...]]:
    """Return the root-to-leaf paths, ordered by leaf index.

    Parses ``toDebugString`` because PySpark does not otherwise expose a tree's nodes.
    """
    if tree.model is None:
        return [()]
    paths, path = [], []
    for indent, branch, feature, threshold in _TREE_LINE.findall(
        tree.model.toDebugString
    ):
        del path[len(indent) :]
        if branch:
            path.append(
                SplitCondition(
                    tree.encoding.slot(int(feature)), float(threshold), branch == "If"
                )
            )
        else:
            paths.append(tuple(path))
    return paths


def leaf_rules(tree: Classifier) -> list[str]:
    """Return each root-to-leaf path as an SQL predicate, ordered by leaf index."""
    paths = leaf_paths(tree)
    used_slots = {split.slot for path in paths for split in path}
    level_values = {
        name: levels.fetch(
            [slot.level for slot in used_slots if slot.predictor == name]
        )
        for name, levels in tree.encoding.levels.items()
    }

    def to_predicate(split: SplitCondition) -> str:
        predictor, level = split.slot
        if level is None:
            return f"{predictor} {'<=' if split.left else '>'} {math.floor(split.threshold)}"
        return f"{predictor} {'<>' if split.left else '='} {_sql_string_literal(level_values[predictor][level])}"

    return [" AND ".join(map(to_predicate, path)) or "TRUE" for path in paths]


def with_leaf(tree: Classifier, df: DataFrame) -> DataFrame:
    """Add ``leaf``, the index of the leaf that each row is assigned to."""
    if tree.model is None:
        return df.withColumn("leaf", F.lit(0))
    predictions = tree.model.transform(
        tree.encoding.with_vector(df), {tree.model.leafCol: "leaf"}
    )
    return predictions.select(*df.columns, F.col("leaf").cast("int"))


def _sql_string_literal(value: str) -> str:
    """Quote a string for SQL. Backslashes become ``chr(92)`` because Spark and standard SQL treat them differently."""
    return " || chr(92) || ".join(
        "'" + part.replace("'", "''") + "'" for part in value.split("\\")
    )
