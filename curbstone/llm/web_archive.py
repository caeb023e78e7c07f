"""Content-addressed storage for WARC records, and conversion of web pages to WARC records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.llm.columns import pack_and_join, expand_struct_once, or_empty
from curbstone.llm.warc import header_field
from curbstone.operators.counting import count_by
from curbstone.operators.lookup import broadcast_if_small, lookup_join
from curbstone.sources import files
from curbstone.sources.scratch import materialize

PAGE_ID_FIELD = "Curbstone-Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Target number of records per salted join key, to limit skew from heavily duplicated payloads.
RECORDS_PER_JOIN_KEY = 1000

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class ContentArchive:
    """Records stored as two Parquet tables: ``payloads``, deduplicated by SHA-256, and unmodified ``headers``."""

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Write ``records`` (``header``, ``payload``) to a new directory. The input is evaluated more than once.

        The job fails if a payload does not match the base32 SHA-1 digest in its header. Nulls are treated as empty,
        duplicate records are preserved, other columns are ignored, and empty input produces an empty archive.
        """
        header, payload = (
            F.coalesce(col_name, F.lit(b"")) for col_name in ("header", "payload")
        )
        records = records.select(header.alias("header"), payload.alias("payload"))
        address = F.when(F.length("payload") > 0, _content_hash(F.col("payload")))
        self._write(
            "headers",
            records.select(
                _validate_header().alias("header"), address.alias("address")
            ),
        )

        # Most payloads are unique and are written without a shuffle.
        duplicate_addresses_df = self._shared_addresses()
        payload_columns = expand_struct_once(
            F.struct(address.alias("address"), "payload")
        )
        payloads_df = records.where(F.length("payload") > 0).select(payload_columns)
        if not duplicate_addresses_df.isEmpty():
            with_counts_df = lookup_join(
                payloads_df,
                duplicate_addresses_df,
                ["address"],
                usage=duplicate_addresses_df,
            )
            deduplicated_df = with_counts_df.where(
                F.col("n").isNotNull()
            ).dropDuplicates(["address"])
            payloads_df = (
                with_counts_df.where(F.col("n").isNull())
                .union(deduplicated_df)
                .drop("n")
            )
        self._write("payloads", payloads_df)

    def headers(self) -> DataFrame:
        """Return each record's ``header`` and payload ``address`` (null for an empty payload)."""
        return self._read("headers", "header binary, address binary")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its content ``address``."""
        return self._read("payloads", "address binary, payload binary")

    def records(self) -> DataFrame:
        """Reconstruct the records byte for byte. The job fails on a missing payload or a content hash mismatch."""
        hot_keys_df = self._shared_addresses().where(F.col("n") > RECORDS_PER_JOIN_KEY)
        n_salts = F.coalesce(F.ceil(F.col("n") / RECORDS_PER_JOIN_KEY), F.lit(1))
        headers_df = self.headers()
        payload_headers_df = headers_df.where(F.col("address").isNotNull())
        if (
            not payload_headers_df.select("address")
            .distinct()
            .join(self.payloads(), "address", "anti")
            .isEmpty()
        ):
            raise ValueError(f"A payload of {self.path} is missing")
        salted_df = lookup_join(payload_headers_df, hot_keys_df, ["address"])
        salted_df = salted_df.select(
            "header", "address", F.pmod(F.xxhash64("header"), n_salts).alias("salt")
        )
        payloads_df = lookup_join(self.payloads(), hot_keys_df, ["address"])
        payloads_df = payloads_df.select(
            "address",
            "payload",
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
        )

        error_message = F.format_string("The payload %s is damaged", F.hex("address"))
        hash_matches = _content_hash(F.col("payload")) == F.col("address")
        verified_payload = (
            F.when(hash_matches, F.col("payload"))
            .otherwise(F.raise_error(error_message))
            .alias("payload")
        )
        records_df = (
            broadcast_if_small(salted_df)
            .join(payloads_df, ["address", "salt"])
            .select("header", verified_payload)
        )
        return records_df.union(
            headers_df.where(F.col("address").isNull()).select("header", F.lit(b""))
        )

    def _shared_addresses(self) -> DataFrame:
        counts_df = count_by(
            self.headers().where(F.col("address").isNotNull()), ["address"]
        )
        return materialize(counts_df.where(F.col("n") > 1))

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{table}", compression="zstd")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(f"{self.path}/{table}")
        )


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``), with a UTF-8 HTML payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    ``response``, and the others become ``revisit`` records that refer to it and have no payload.

    Null HTML is treated as empty, and long pages are not truncated. A null URL becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. Null ids sort last and ties are broken by URL; exact duplicates of the first
    row are all responses. Other columns are ignored, and empty input produces no records.
    """
    page_id = F.col("page_id")
    payload = or_empty("html").cast("binary")
    url = F.coalesce("url", F.lit(UNKNOWN_URL))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    capture = F.struct(page_id.isNull().alias("no_id"), page_id, url.alias("url"))
    captures_df = pages.select(capture.alias("capture"), payload.alias("payload"))

    address = _content_hash(F.col("payload"))
    payload_groups = captures_df.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy(address.alias("key"))
    first_captures_df = payload_groups.agg(
        F.min("capture").alias("first"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    joined_df = pack_and_join(
        captures_df, address, materialize(first_captures_df)
    ).select("key", "first", "row.*")
    is_revisit = F.coalesce(F.col("capture") != F.col("first"), F.lit(False))
    return joined_df.select(
        _page_header(is_revisit, date).cast("binary").alias("header"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page id, URL, payload size and digest, record type and ``refers_to`` of each response or revisit.

    Size and digest are computed from the payload bytes. A revisit inherits them from the referenced response,
    whose page id is ``refers_to``; they are null if that response is not in ``records``.
    """
    header = F.col("header")
    metadata_df = materialize(
        records.select(
            header_field(header, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            header_field(header, "WARC-Type").alias("record_type"),
            header_field(header, "WARC-Target-URI").alias("url"),
            F.coalesce(
                header_field(header, "WARC-Refers-To"),
                header_field(header, "WARC-Record-ID"),
            ).alias("holder"),
        )
    )
    responses_df, revisits_df = (
        metadata_df.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_df = responses_df.join(
        revisits_df.select("holder").distinct(), "holder", "left_semi"
    ).dropDuplicates(["holder"])
    referenced_df = referenced_df.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    resolved_df = lookup_join(
        revisits_df.drop("payload_bytes", "payload_digest"),
        materialize(referenced_df),
        ["holder"],
    )
    index_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest of ``data`` in uppercase base32 (RFC 4648), the format used by web archives."""

    def hex_to_base32(hex_digits: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digits, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(data), hex_to_base32)


def _content_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _validate_header() -> Column:
    header = F.col("header")
    payload = F.col("payload")

    def is_digest_mismatch(declared_digest: Column) -> Column:
        return declared_digest.rlike("^sha1:[A-Z2-7]{32}$") & (
            declared_digest != F.concat(F.lit("sha1:"), sha1_base32(payload))
        )

    error_message = F.format_string(
        "The payload of %s does not have its digest",
        header_field(header, "WARC-Record-ID"),
    )
    is_invalid = (F.length(payload) > 0) & let(
        header_field(header, "WARC-Payload-Digest"), is_digest_mismatch
    )
    return F.when(is_invalid, F.raise_error(error_message)).otherwise(header)


def _page_header(is_revisit: Column, date: str) -> Column:
    def build_record_id(capture_col: str) -> Column:
        digest = F.sha2(F.concat(F.to_json(capture_col), F.hex("key")), 256)
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        )

    payload_size = F.length("payload")
    http_header = F.format_string(_HTTP_HEADER, payload_size)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("capture"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("capture.url"),
        PAGE_ID_FIELD: F.col("capture.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("first")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
