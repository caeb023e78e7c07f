"""Compare the named queries on the supplied tables with SQL or Python reference implementations."""

import hashlib
from collections import Counter, defaultdict
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest

from curbstone.llm import queries
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_web_archive import digest
from tests.support import assert_same_rows, tuples


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def docs(small_dir):
    return table(small_dir, "documents", "doc_id", "text", "source")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, "quality_measures"),
        (queries.license_labels, "license_phrases"),
    ],
)
def test_sql_expressible_columns_match_duckdb(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{medium_dir}/documents.parquet"))
    expected = connection.sql(
        (files("curbstone.llm") / "sql" / f"{statement}.sql").read_text()
    )
    assert_same_rows(
        tuples(query(spark, medium_dir).select(expected.columns)), expected.fetchall()
    )


def test_fingerprints_are_sixteen_hex_digits(spark, small_dir, docs):
    actual = queries.simhash_groups(spark, small_dir).select("doc_id", "fingerprint")
    assert_same_rows(
        tuples(actual),
        [(doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text, _ in docs],
    )


def test_reports_pii_without_false_positives(spark, medium_dir):
    expected = []
    for doc_id, text in table(medium_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        kind_counts, serialized = Counter(span[0] for span in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        expected.append(
            (
                doc_id,
                *(kind_counts[kind] for kind in REFERENCE_RULES),
                sha256(serialized),
                serialized,
                0,
            )
        )
    assert_same_rows(tuples(queries.personal_data(spark, medium_dir)), expected)


def test_duplicate_substring_summary_matches_reference(spark, small_dir, docs):
    reference_rows = reference_remove_repeats(docs, 50)
    expected = [
        (doc_id, n, n - len(retained), len(spans), sha256(retained))
        for doc_id, n, retained, spans in reference_rows
    ]
    assert_same_rows(tuples(queries.repeated_passages(spark, small_dir)), expected)


def test_conversations_round_trip(spark, small_dir):
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in sorted(
        table(small_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        turns_by_conv_id[conv_id].append((role, text))
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(serialized),
                len(assistant_text),
                sha256(assistant_text),
                0,
            )
        )
    assert_same_rows(
        tuples(queries.chat_digests(spark, small_dir).drop("formatted_chars")), expected
    )


def test_archived_pages_round_trip(spark, small_dir):
    payloads = [
        (page_id, html.encode())
        for page_id, html in table(small_dir, "pages", "page_id", "html")
    ]
    actual = [row[:3] for row in queries.archived_pages(spark, small_dir).collect()]
    assert_same_rows(
        actual,
        [(page_id, len(payload), digest(payload)) for page_id, payload in payloads],
    )


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = table(medium_dir, "benchmark", "text")
    texts = table(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text for (item,) in items)) for doc_id, text in texts
    ]
    assert_same_rows(
        [row[:2] for row in queries.benchmark_leaks(spark, medium_dir).collect()],
        expected,
    )
