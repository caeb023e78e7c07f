from collections import Counter

import corpus_pipeline
from curbstone.llm.tables import SCHEMAS
from curbstone.llm.token_shards import read_sequences
from curbstone.operators.stacking import create_small_table
from curbstone.sources.scratch import materialize
from tests.llm.support import (
    ascii_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

BENCHMARK_ITEM = random_text("item", 25)


def write_data_folder(spark, data_dir, rows):
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["documents"])
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(
        spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid_rows = [
        (i, random_text(i, 60) + "\nHome | About", "ab"[i % 2]) for i in range(20)
    ]
    invalid_rows = [
        (30, "spam " * 50, "a"),
        (31, valid_rows[0][1].upper(), "a"),
        (32, f"{random_text(32, 50)} {BENCHMARK_ITEM}", "b"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, valid_rows + invalid_rows + edge_case_rows(3000)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(check_and_drop_conflicting_columns(docs))

    filtered, deduplicated, decontaminated, mixed = (
        Counter(row[0] for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([*range(20), 31, 32, 903, 904, 904, 905, 905, None, -7])
    assert (filtered - deduplicated, deduplicated - decontaminated) == (
        Counter([31, 904]),
        Counter([32]),
    )
    assert all(
        "Home" not in text and n_chars == len(text)
        for rows in stage_outputs
        for _, text, _, _, n_chars in rows
    )
    words_before, words_after = (
        sum(len(ascii_words(row[1])) for row in rows) for rows in stage_outputs[-2:]
    )
    assert abs(words_after - 1.5 * words_before) < 3

    index = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(mixed)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, []), str(tmp_path / "shards")
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path / "shards"))) == []
