"""Association rules between ticket attributes and violation codes."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.operators.frequent import frequent_combinations
from curbstone.sources.scratch import materialize

CODE = "violation_code"
PATTERN_COLUMNS = (
    "plate_type",
    "registration_state",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "street_name",
    "day_of_week",
    "violation_hour",
)


def code_patterns(
    prepared_df: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Mine pattern -> violation code rules that meet ``min_support`` among tickets with a non-null code.

    A pattern sets ``pattern_size`` of the ``columns`` and is null in the rest. ``pattern_n`` tickets match it,
    and ``n`` of those have the code. ``confidence`` is ``n / pattern_n``, and ``lift`` is the confidence divided
    by the code's overall support. Regardless of input size, each column subset has at most
    ``1 / min_support`` frequent itemsets, which bounds the size of the window partitions below.
    """
    tickets_df = materialize(prepared_df.dropna(subset=CODE).select(*columns, CODE))
    total = tickets_df.count()
    frequent_df = frequent_combinations(tickets_df, ceil(total * min_support))

    # Every subset of a frequent itemset is frequent, so each window includes the pattern-only or code-only row.
    pattern_size = sum((F.isnotnull(name).cast("int") for name in columns), F.lit(0))
    itemsets = frequent_df.select(
        *tickets_df.columns, pattern_size.alias("pattern_size"), "n"
    )
    pattern_n, code_n = (
        F.max("n").over(Window.partitionBy(*keys)) for keys in (columns, [CODE])
    )
    confidence = F.col("n") / pattern_n
    df = itemsets.withColumns(
        {
            "pattern_n": pattern_n,
            "confidence": confidence,
            "lift": confidence * total / code_n,
        }
    )
    return df.where(F.isnotnull(CODE) & (F.col("pattern_size") > 0))
