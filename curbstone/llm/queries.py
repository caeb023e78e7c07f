"""Named queries, each applying one text operator with its default settings to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm import chat, pii, stages
from curbstone.llm.chat_layouts import turns_to_records
from curbstone.llm.decontamination import find_leaks
from curbstone.llm.licenses import scan_licenses
from curbstone.llm.quality import assess_quality
from curbstone.llm.repeats import remove_duplicate_substrings
from curbstone.llm.simhash import group_near_duplicates
from curbstone.llm.tables import read_table
from curbstone.llm.warc import read_warc, write_warc
from curbstone.llm.web_archive import (
    ContentArchive,
    build_page_index,
    build_page_records,
)
from curbstone.sources.scratch import scratch_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: email and IP addresses, card and phone numbers, and identifiers found by context."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["step"] == 0)
    detections = pii.detect_pii(read_table(spark, data_dir, "documents")).spans()
    return detections.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in pii.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("long").alias("n_discovered"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 50 bytes that occur in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled, fixed-length token sequences and return the location of each sequence."""
    return stages.write_shards(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard source mixture samples from each document."""
    return stages.plan_standard_mixture(
        read_table(spark, data_dir, "documents")
    ).amounts()


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training and return digests of its round-tripped turns and masked text."""
    return chat.compute_round_trip_digests(
        chat.format_conversations(
            turns_to_records(read_table(spark, data_dir, "conversations"))
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed store, rebuild WARC files from it, and return their page index."""
    folder = scratch_folder(spark, "web-archive")
    archive = ContentArchive(spark, f"{folder}/store")
    archive.write(
        build_page_records(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    )
    write_warc(archive.records(), f"{folder}/warc")
    return build_page_index(read_warc(spark, f"{folder}/warc"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 20% of its words edited, and list the matches."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    match_strings = F.transform(
        "matches",
        lambda m: F.concat_ws(":", m["item_id"], m["start"], m["end"], m["edits"]),
    )
    return leaks.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(match_strings, ",").alias("matches"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and license texts detected in each document."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and boilerplate metrics, and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("clean_text")
