"""Pipeline stages that turn raw documents into training shards, using default settings.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve the
input columns. See each underlying operator for how it handles nulls, empty or long texts, duplicate rows, extra
columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm.decontamination import drop_contaminated
from curbstone.llm.mixing import Mixture, cyclic_weights, plan_mixture
from curbstone.llm.quality import filter_by_quality
from curbstone.llm.simhash import SimHashConfig, drop_near_duplicates
from curbstone.llm.tables import read_table
from curbstone.llm.token_shards import write_token_shards
from curbstone.llm.tokenizer import Vocabulary
from curbstone.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or have too little content left."""
    return _refresh_char_counts(filter_by_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target share of words."""
    return _refresh_char_counts(plan_standard_mixture(docs).draw(docs))


def write_shards(
    spark: SparkSession, docs: DataFrame, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write token shards to ``path`` (by default a new folder in shared scratch storage) and return their index."""
    return write_token_shards(
        docs, path or scratch_folder(spark, "token-shards"), Vocabulary.load()
    )


def plan_standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with cyclic source weights 3, 1, 2, a budget of 150% of all words, and at most two epochs."""
    return plan_mixture(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
