"""Read and write WARC 1.1 files (ISO 28500) as DataFrames of records.

Each record has two binary columns. ``header`` holds all bytes before the payload: the WARC header and, for HTTP
records, the HTTP header. ``payload`` holds the rest of the content block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm.batches import SLICE_BYTES
from curbstone.llm.shared_files import create_folder, open_input_file, published
from curbstone.sources import files

RECORD_SCHEMA = "header binary, payload binary"
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def write_warc(records: DataFrame, path: str, compression_level: int = 4) -> int:
    """Write one ``.warc.gz`` file per non-empty partition to a new directory and return the record count.

    Each record is a separate gzip member, so readers can seek to it. Null headers and payloads are treated as empty.
    """
    uri = create_folder(records.sparkSession, path)
    record_bytes = F.concat(
        *(F.coalesce(col_name, F.lit(b"")) for col_name in ("header", "payload")),
        F.lit(BLANK_LINE),
    )
    write_fn = partial(_write_partition, uri=uri, level=compression_level)
    return (
        records.select(record_bytes.alias("record"))
        .mapInArrow(write_fn, "n long")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all ``.warc`` and ``.warc.gz`` files in a directory, preserving their exact bytes.

    Files are streamed, so they do not need to fit in memory. A truncated or invalid WARC file fails the job.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(files.escape_glob(path))
    )
    uris_df = files_df.select(
        F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
    )
    return uris_df.mapInArrow(_read_files, RECORD_SCHEMA)


def header_field(header: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing."""
    warc_header = F.substring_index(header.cast("string"), BLANK_LINE.decode(), 1)
    return F.get(
        F.regexp_extract_all(
            warc_header, F.lit(rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)")
        ),
        0,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record cannot start with {line[:40]!r}")
        lines = [line]
        while line not in (b"\r\n", b""):
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"A record does not end where its header says: {header[:200]!r}"
            )
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, blank_line, block = block.partition(BLANK_LINE)
            header += http_header + blank_line
        yield header, block


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    record, count = next(records, None), 0
    if record is None:
        return
    with published(
        f"{uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as stream:
        while record is not None:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            stream.write(compressor.compress(record) + compressor.flush())
            record, count = next(records, None), count + 1
    yield pa.record_batch({"n": [count]})


def _read_files(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers, payloads, buffered_bytes = [], [], 0
    for uri in (uri for listing in listings for uri in listing["uri"].to_pylist()):
        with open_input_file(uri) as file:
            reader = io.BufferedReader(file, SLICE_BYTES)
            for header, payload in parse_records(
                gzip.open(reader) if reader.peek(2).startswith(_GZIP_MAGIC) else reader
            ):
                headers.append(header)
                payloads.append(payload)
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.record_batch({"header": headers, "payload": payloads})
                    headers, payloads, buffered_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "payload": payloads})
