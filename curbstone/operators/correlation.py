"""Pearson correlation of many columns in one pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.operators.stacking import create_small_table

_PAIR_KEYS = ("i", "j")
_MOMENTS = (
    "origin_i",
    "origin_j",
    "mean_i",
    "mean_j",
    "squares_i",
    "squares_j",
    "products",
)


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``corr`` and ``n`` for every ordered pair of non-null numeric columns.

    ``corr`` is null if either column is constant, which is always the case with fewer than two rows.
    """
    moments = _moments_per_task(
        df.select(*[F.col(name).cast("double") for name in columns])
    )
    n = F.col("n")
    delta_i = F.col("gap_i")
    delta_j = F.col("gap_j")
    squares_i = F.sum(F.col("squares_i") + n * delta_i * delta_i)
    squares_j = F.sum(F.col("squares_j") + n * delta_j * delta_j)
    corr = F.try_divide(
        F.sum(F.col("products") + n * delta_i * delta_j), F.sqrt(squares_i * squares_j)
    )
    upper_triangle = (
        moments.withColumns(
            {f"gap_{side}": _deviation_from_global_mean(side) for side in _PAIR_KEYS}
        )
        .groupBy(*_PAIR_KEYS)
        .agg(corr.alias("corr"), F.sum("n").alias("n"))
    )

    indexed_columns = list(enumerate(columns))
    column_pairs = create_small_table(
        df.sparkSession,
        [
            (a, b, min(i, j), max(i, j))
            for i, a in indexed_columns
            for j, b in indexed_columns
        ],
        "feature_a string, feature_b string, i int, j int",
    )
    return column_pairs.join(
        F.broadcast(upper_triangle), list(_PAIR_KEYS), "left"
    ).select(
        "feature_a",
        "feature_b",
        F.when(F.abs("corr") > 1, F.signum("corr"))
        .otherwise(F.col("corr"))
        .alias("corr"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def _moments_per_task(numeric_df: DataFrame) -> DataFrame:
    """Aggregate each partition to one row per column pair, holding the means and sums of centred products.

    One matrix product per Arrow batch replaces hundreds of SQL aggregates. Means are stored relative
    to the partition's first row (the origin), so eleven-digit numbers lose no precision and a constant
    column has a variance of exactly 0.
    """
    n_columns = len(numeric_df.columns)
    output_columns = [*_PAIR_KEYS, "n", *_MOMENTS]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        origin = None
        mean = np.zeros(n_columns)
        products = np.zeros((n_columns, n_columns))
        for batch in filter(len, batches):
            values = np.stack([column.to_numpy() for column in batch.columns])
            if origin is None:
                origin = values[:, 0].copy()
            values -= origin[:, None]
            batch_mean = values.mean(axis=1)
            values -= batch_mean[:, None]
            delta = batch_mean - mean
            batch_weight = len(batch) / (n + len(batch))
            products += values @ values.T + np.outer(delta, delta) * n * batch_weight
            mean += delta * batch_weight
            n += len(batch)
        if n:
            i, j = (index.astype(np.int32) for index in np.triu_indices(n_columns))
            moments = [
                origin[i],
                origin[j],
                mean[i],
                mean[j],
                products[i, i],
                products[j, j],
                products[i, j],
            ]
            yield pa.record_batch(
                [i, j, np.full(len(i), n), *moments], names=output_columns
            )

    schema = "i int, j int, n bigint, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    return numeric_df.mapInArrow(compute_moments, schema)


def _deviation_from_global_mean(side: str) -> Column:
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    origin = F.col(f"origin_{side}")
    mean = origin - F.min(origin).over(pair_window) + F.col(f"mean_{side}")
    return mean - F.sum(mean * F.col("n")).over(pair_window) / F.sum("n").over(
        pair_window
    )
