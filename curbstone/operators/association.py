"""Chi-square and Cramér's V between categorical columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.operators.counting import count_by
from curbstone.operators.lookup import lookup_join, measure_size_bytes
from curbstone.operators.stacking import create_small_table, union_with_label
from curbstone.sources.scratch import materialize

_SIDES = ("a", "b")


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the association between each pair of columns, over the rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``n``, ``levels_a``, ``levels_b``, ``chi_square`` and
    ``cramers_v``; the last two are null unless both columns have at least two levels.

    The contingency table is sparse: only observed combinations are built. Each unobserved one contributes
    its expected count to chi-square, and these sum to ``n`` minus the expected counts of the observed ones.
    """
    pairs = list(enumerate(combinations(sorted(columns), 2)))
    cells = materialize(_observed_cells(df, columns, pairs))
    marginals = materialize(
        union_with_label(
            {side: _marginal_counts(cells, side) for side in _SIDES}, "side"
        )
    )
    totals = marginals.groupBy("pair").agg(
        F.sum(F.when(F.col("side") == "a", F.col("rows"))).alias("total"),
        *[F.count_if(F.col("side") == side).alias(f"levels_{side}") for side in _SIDES],
    )

    size_bytes = measure_size_bytes(marginals)
    for side in _SIDES:
        marginal = marginals.where(F.col("side") == side).withColumnRenamed(
            "value", side
        )
        lookup_df = marginal.select("pair", side, F.col("rows").alias(f"rows_{side}"))
        cells = lookup_join(
            cells, lookup_df, ["pair", side], usage=marginal, size=size_bytes
        )

    # The unobserved term is a small difference of large products, so use decimals to avoid losing precision.
    total = F.col("total")
    decimal_type = "decimal(18, 0)"
    expected = F.col("rows_a") / total * F.col("rows_b")
    observed_products = F.sum(
        F.col("rows_a").cast(decimal_type) * F.col("rows_b").cast(decimal_type)
    )
    unobserved_term = (
        total.cast(decimal_type) * total.cast(decimal_type) - observed_products
    ).cast("double") / total
    min_dof = F.least("levels_a", "levels_b") - 1
    chi_square = F.when(
        min_dof > 0, F.sum((F.col("n") - expected) ** 2 / expected) + unobserved_term
    )
    metrics = (
        cells.join(F.broadcast(totals), "pair")
        .groupBy(*totals.columns)
        .agg(chi_square.alias("chi_square"))
        .withColumn(
            "cramers_v", F.sqrt(F.try_divide(F.col("chi_square") / total, min_dof))
        )
        .withColumnRenamed("total", "n")
    )

    pairs_df = create_small_table(
        df.sparkSession,
        [(pair_id, a, b) for pair_id, (a, b) in pairs],
        "pair int, column_a string, column_b string",
    )
    result_df = pairs_df.join(F.broadcast(metrics), "pair", "left").drop("pair")
    return result_df.fillna(0, ["n", "levels_a", "levels_b"])


def _observed_cells(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, tuple[str, str]]]
) -> DataFrame:
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    stack_args = [
        value
        for pair_id, (a, b) in pairs
        for value in (F.lit(pair_id), F.col(a), F.col(b))
    ]
    stacked_df = string_df.select(
        F.stack(F.lit(len(pairs)), *stack_args).alias("pair", *_SIDES)
    )
    return count_by(stacked_df.dropna(), ["pair", *_SIDES])


def _marginal_counts(cells: DataFrame, side: str) -> DataFrame:
    """Return the marginal count (``rows``) and number of matching cells (``n``) per pair and value of ``side``."""
    grouped = cells.groupBy("pair", F.col(side).alias("value"))
    return grouped.agg(F.sum("n").alias("rows"), F.count("*").alias("n"))
