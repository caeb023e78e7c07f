"""Incremental ingestion of CSV extracts from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbstone.functions.dates import parse_issue_date
from curbstone.schema import TICKETS
from curbstone.sources import files
from curbstone.sources.extracts import read_extracts
from curbstone.sources.feed import UNLIMITED_FILE_AGE
from curbstone.sources.store import StoredTable
from curbstone.streaming.jobs import StreamJob, for_each_batch, with_batch_id

MAX_FILES_PER_BATCH = 5000

_LOADED_SCHEMA = StructType([*TICKETS, StructField("file_name", StringType())])


def extract_loader(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamJob:
    """Append every file that lands in ``landing_dir`` to the table ``folder/tickets``, exactly once.

    A CSV stream would apply one schema to all files, so the stream carries only new file paths and each batch
    parses its files using their own headers. Files must be fully written before they are moved into the directory.
    """
    table = StoredTable(spark, f"{folder}/tickets", partition_by="batch_id")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [files.escape_glob(row.path) for row in batch_df.collect()]
        if paths:
            table.replace_partitions(
                with_batch_id(read_extracts(spark, paths), batch_id)
            )

    files.make_folder(spark, landing_dir)
    paths_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(landing_dir)
        .select("path")
    )
    writer = for_each_batch(paths_df, folder, load_batch)
    return StreamJob(
        spark, [writer], lambda: table.read(or_empty=_LOADED_SCHEMA).drop("batch_id")
    )


def describe_files(loaded_df: DataFrame) -> DataFrame:
    """Summarize each loaded file with its row count ``n``, distinct ``summonses`` and issue date range."""
    return (
        loaded_df.withColumn("issue_day", parse_issue_date(F.col("issue_date")))
        .groupBy("file_name", "fiscal_year")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("summons_number").alias("summonses"),
            F.min("issue_day").alias("first_day"),
            F.max("issue_day").alias("last_day"),
        )
    )
