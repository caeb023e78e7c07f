"""Read and write ticket extracts as CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.csv_text import fiscal_year_in, split_fields
from curbstone.operators.lookup import lookup_join, row_bytes
from curbstone.session import clone_session
from curbstone.sources.layouts import resolve_layout, to_tickets
from curbstone.sources.scratch import materialize

# Quotes inside quoted fields are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader skips lines that contain only spaces and control characters.
VISIBLE_CHARACTER = r"[^\x00-\x20]"

# Setting the file open cost equal to the maximum partition size forces one task per file.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def read_extracts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV extracts using each file's header, returning the source columns, ``fiscal_year`` and ``file_name``.

    ``paths`` may be files, glob patterns or folders, which are searched recursively. An extract is a single
    file or a ``file_name=<name>`` folder of part files that each start with the header. Large files are split
    across tasks, and a single scan parses all files regardless of layout.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers_df = _read_headers(spark, paths)
    layouts_df = headers_df.select(
        "path",
        "file_name",
        fiscal_year_in(F.col("file_name")).alias("fiscal_year"),
        resolve_layout(F.col("header")).alias("layout"),
    )
    max_index, size_bytes = layouts_df.agg(
        F.max(F.array_max("layout")), F.sum(row_bytes(layouts_df))
    ).first()

    # An unused column triggers column pruning, so the reader selects fields by position regardless of field count.
    # Otherwise every line with too few or too many fields would take the slow path for malformed records.
    field_names = [f"field_{index}" for index in range(max(max_index or 0, 0) + 1)]
    schema = ", ".join(f"{name} string" for name in [*field_names, "unread"])
    df = (
        spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True)
        .csv(paths, schema)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.array(*field_names).alias("fields"),
        )
    )
    df = lookup_join(
        df,
        layouts_df,
        ["path"],
        usage=headers_df.withColumnRenamed("bytes", "n"),
        size=size_bytes or 0,
    )

    # Files that arrived after the headers were read have no layout and are left for the next load.
    return to_tickets(df.where(F.col("layout").isNotNull()), "fiscal_year", "file_name")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_extracts(tickets_df: DataFrame, path: str, prefix: str = "tickets") -> None:
    """Write raw tickets to a new folder as one CSV extract per fiscal year, readable by ``read_extracts``."""
    file_name = F.concat_ws("_fy", F.lit(prefix), F.col("fiscal_year").cast("string"))
    tickets_df.withColumn("file_name", file_name).write.options(
        **CSV_OPTIONS
    ).partitionBy("file_name").csv(path)


def _read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file with its ``header`` fields, reading only the start of each file."""
    lines_df = (
        clone_session(spark, _TASK_PER_FILE_SETTINGS)
        .read.text(paths, recursiveFileLookup=True)
        .where(F.col("value").rlike(VISIBLE_CHARACTER))
        .select("_metadata.file_path", "_metadata.file_size", "value")
    )
    first_lines_df = _first_row_per_partition(lines_df).toDF("path", "bytes", "line")
    header = split_fields(F.col("line")).alias("header")
    file_name = _extract_name(F.col("path")).alias("file_name")
    return materialize(
        first_lines_df.select("path", "bytes", header, file_name).hint("rebalance"),
        read_in=spark,
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply only the ``LocalLimit`` of ``limit(1)``, so each task stops early. PySpark has no public API for this."""
    spark = df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    local_limit_plan = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def _extract_name(uri: Column) -> Column:
    """Derive the extract name from a file URI. Partition values are decoded twice because Spark also escapes them."""
    folder = F.regexp_extract(uri, "/file_name=([^/]+)/", 1)
    return F.when(folder != "", _unescape(_unescape(folder))).otherwise(
        _unescape(F.substring_index(uri, "/", -1))
    )


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
