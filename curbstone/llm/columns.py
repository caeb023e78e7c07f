"""Column expressions and joins shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.operators.lookup import lookup_join
from curbstone.operators.ranking import with_prefix_sum

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, using a generator so that downstream filters don't recompute it."""
    return F.inline(F.array(struct))


def prefix_sums(
    numbers: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan; appending would take quadratic time."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda n, i: F.when(i >= stride, combine(totals[i - stride], n)).otherwise(
                n
            ),
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key, so that nulls match each other."""
    return F.struct((F.col(value) if isinstance(value, str) else value).alias("value"))


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        F.xxhash64(or_empty("text")).alias("text_hash"),
    )


def pack_and_join(
    df: DataFrame, key: Column, lookup: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Pack each row of ``df`` into a ``row`` struct and join it to the materialized ``lookup`` table on ``key``.

    Packing prevents name collisions with the caller's columns. Hot keys are identified from the ``n`` column
    of ``key_counts``, which defaults to ``lookup``, avoiding an extra scan of ``df``.
    """
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    return lookup_join(
        packed, lookup.drop("n"), ["key"], lookup if key_counts is None else key_counts
    )


def unpack(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns packed by ``pack_and_join``, optionally replacing ``text``."""
    row = F.col("row") if text is None else F.col("row").withField("text", text)
    return df.select(row.alias("row")).select("row.*")


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``output_col``, the total ``weight`` of all preceding rows. Rows are sorted and summed range by range."""
    single_group = df.withColumn("everything", F.lit(0))
    return with_prefix_sum(
        single_group, output_col, weight, "everything", order_by
    ).drop("everything")
