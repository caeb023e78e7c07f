"""Weighted source mixing: sample each source in random order until its exact word budget is reached."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.llm.columns import (
    SPACE,
    WORD,
    pack_and_join,
    document_key,
    null_safe_key,
    or_empty,
    with_exclusive_prefix_sum,
    unpack,
    split_words,
)
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets how many words to take from each document. Create one with ``plan_mixture``.

    Attributes:
        sizes: one row per document, with ``key`` (its source), ``lot`` (its random sort key) and ``size``.
        sources: one row per ``key``, with ``source_size``, ``target``, ``epochs`` (full passes) and ``cut``, the
            cutoff of the partial epoch: the last document's ``lot`` and the number of ``words`` taken from it.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def amounts(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (in words) and ``source`` per row."""
        sort_key, size = F.col("lot"), F.col("size")
        remainder = (
            F.when(sort_key < F.col("cut.lot"), size)
            .when(sort_key == F.col("cut.lot"), F.col("cut.words"))
            .otherwise(0)
        )
        return lookup_join(self.sizes, self.sources, ["key"]).select(
            "lot.document.doc_id",
            size,
            "source_size",
            "target",
            (F.col("epochs") * size + remainder).alias("taken"),
            F.col("key.value").alias("source"),
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample the ``docs`` this plan was built from, returning one row per sampled copy with all columns.

        The document that exhausts a source's budget is truncated after its last sampled word, and documents with
        no words are dropped. Only one row per source is joined, so the texts are not shuffled.
        """
        rows = pack_and_join(
            docs,
            null_safe_key("source"),
            self.sources.withColumn("n", F.col("source_size")),
        )
        rows = rows.select("*", "row.doc_id", "row.text").where(
            F.col("text").rlike(WORD)
        )
        rows = rows.withColumn("lot", _lot(self.seed))
        n_passes = F.col("epochs") + F.when(
            F.col("lot") <= F.col("cut.lot"), 1
        ).otherwise(0)
        sampled = rows.where(n_passes > 0).withColumn(
            "pass", F.explode(F.sequence(F.lit(1), n_passes))
        )
        is_truncated = (
            (F.col("pass") > F.col("epochs"))
            & (F.col("lot") == F.col("cut.lot"))
            & F.col("cut.inside")
        )
        prefix_pattern = F.format_string(
            f"^(?:{SPACE}*+{WORD}+){{%d}}+", F.col("cut.words")
        )
        return unpack(
            sampled,
            F.when(is_truncated, F.regexp_substr("text", prefix_pattern)).otherwise(
                F.col("text")
            ),
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> Mixture:
    """Allocate ``total_share`` times the total word count across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources by weight. Each source contributes its target, rounded to a whole word. The sample depends on ``seed``,
    IDs and texts, but not on partitioning.

    Null text has size 0, and long texts are counted in full. A null source is treated as its own source. Sources
    without a positive weight contribute nothing, and multiple weights for a source are summed. IDs may be null or
    duplicated. Rows with the same ID, source and text are all counted; if the cutoff falls among them, they
    contribute equally, rounded down. Other columns are ignored, and empty input produces an empty mixture.
    """
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be positive"
        )
    size = F.size(split_words(or_empty("text"))).cast("long")
    sizes = materialize(
        docs.select(
            null_safe_key("source").alias("key"),
            _lot(seed).alias("lot"),
            size.alias("size"),
        )
    )
    unique_docs = sizes.groupBy("key", "lot", "size").agg(F.count("*").alias("copies"))
    n_words = F.col("size") * F.col("copies")
    doc_offsets = with_exclusive_prefix_sum(
        unique_docs, "before", n_words, [F.col("key"), F.col("lot")]
    )

    source_weights = weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = doc_offsets.groupBy("key").agg(
        F.sum(n_words).alias("source_size"), F.min("before").alias("source_start")
    )
    sources = materialize(
        totals.join(source_weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    max_words = F.col("source_size") * float(max_epochs)
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources, total_share, max_words),
    )
    budget = F.least(F.round(target).cast("long"), F.floor(max_words))
    divisor = F.greatest("source_size", F.lit(1))
    sources = sources.select(
        "key",
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, divisor).alias("epochs"),
        (F.col("source_start") + budget % divisor).alias("end"),
    )

    remaining = F.col("end") - F.col("before")
    cutoff = F.struct(
        "lot",
        F.call_function("div", remaining, F.col("copies")).alias("words"),
        (remaining < n_words).alias("inside"),
    )
    cutoff_docs = lookup_join(doc_offsets, sources.select("key", "end"), ["key"]).where(
        (remaining > 0) & (remaining <= n_words)
    )
    cutoffs = cutoff_docs.select("key", cutoff.alias("cut"))
    return Mixture(
        sizes, materialize(sources.drop("end").join(cutoffs, "key", "left")), seed
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, "rank", F.lit(1), [F.col("source").asc_nulls_last()]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


def _lot(seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), document_key()).alias("draw"),
        document_key().alias("document"),
    )


def _solve_words_per_weight(
    sources: DataFrame, total_share: float, max_words: Column
) -> float:
    """Solve for words per unit of weight by water-filling, excluding already capped sources at each iteration."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        remaining_words, remaining_weight, n_capped = sources.agg(
            total_share * F.sum("source_size")
            - F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not remaining_weight or n_capped == prev_n_capped:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped
