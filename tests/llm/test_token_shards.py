import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstone.llm import token_shards
from curbstone.llm.batches import slices
from curbstone.llm.feistel import FeistelPermutation
from curbstone.llm.token_shards import (
    RANGE_BYTES,
    ShardLayout,
    read_sequences,
    write_token_shards,
)
from curbstone.llm.tokenizer import SPLIT_PATTERN, Vocabulary
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

ROWS = (
    [(i, random_text(i, 7 * i), "s") for i in range(30)]
    + edge_case_rows(5000)
    + [(40, "again and again", "s")] * 150
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def plain(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    index = write_token_shards(
        with_conflicting_columns(documents(spark, ROWS)),
        str(output_dir),
        vocabulary,
        64,
        50,
    )
    return output_dir, index.orderBy("slot").collect()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, key=7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert (permutation.inverse(permutation.forward(indices)) == indices).all()


def test_permutations_with_different_keys_are_uncorrelated():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (1, 2)
    )
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab's1. \n\t  é😀", max_size=30), max_size=5))
def test_batch_encoding_matches_per_text_encoding(encode, plain, texts):
    ids, offsets = encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        plain.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("length", [4095, 4096, 4097, 4098, 8192, 8193])
def test_whitespace_run_token_ids_match_reference(encode, plain, length):
    texts = [
        f"a{space * length}{suffix}"
        for space in " \n\u3000"
        for suffix in ("", "b", " b")
    ]
    ids, offsets = encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        plain.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("character", [" ", "\n", "a", "7", "(", "漢"])
def test_very_long_character_runs_round_trip(encode, plain, character):
    text = character * 1_100_000 + "x"
    assert plain.decode(encode(pa.array([text]))[0].tolist()) == text


def test_documents_round_trip_through_shards(written, plain):
    output_dir, index = written
    layout = ShardLayout.read(str(output_dir))
    sequences = list(read_sequences(str(output_dir)))
    stream = np.concatenate(
        [
            sequences[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda r: r.sequence)
        ]
    )
    tokenized_docs = np.split(stream, np.flatnonzero(stream == layout.end_of_text) + 1)[
        :-1
    ]
    assert Counter(
        plain.decode(ids[:-1].tolist()) for ids in tokenized_docs
    ) == Counter(text or "" for _, text, _ in ROWS)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _, _ in ROWS
    }


def test_slots_have_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    assert (
        [row.slot for row in index]
        == list(range(len(index)))
        != [row.sequence for row in index]
    )
    for row in index:
        data = (output_dir / f"shard-{row.shard:06d}.bin").read_bytes()[
            row.byte_offset :
        ][:128]
        assert (
            row.shard * 50 + row.byte_offset / 128,
            hashlib.sha256(data).hexdigest(),
        ) == (row.slot, row.sha256)
    for slot in (49, 50, 123, len(index), len(index) + 500):
        checksums = [
            hashlib.sha256(ids).hexdigest()
            for ids in read_sequences(str(output_dir), slot)
        ]
        assert checksums == [row.sha256 for row in index[slot:]]


def test_output_is_independent_of_partitioning(
    spark, vocabulary, written, tmp_path, nothing_fits
):
    index = write_token_shards(
        documents(spark, ROWS[::-1], 5), str(tmp_path / "again"), vocabulary, 64, 50
    )
    assert index.orderBy("slot").collect() == written[1]


@pytest.mark.parametrize("n_tokens", [0, 10**6, 10**10, 3 * 10**13])
def test_bytes_per_write_task_are_bounded(n_tokens):
    layout = ShardLayout(n_tokens, 2048, 4096, "<u2", 0, 0)
    n_ranges = layout.n_ranges(parallelism=8)
    assert 1 <= n_ranges <= max(layout.n_shards, 1)
    assert (
        -(-layout.n_shards // n_ranges) * layout.shard_sequences * layout.stride
        <= RANGE_BYTES
    )


def test_handles_empty_input_and_rejects_overwrite(spark, vocabulary, tmp_path):
    output_dir = str(tmp_path / "empty")
    assert write_token_shards(documents(spark, []), output_dir, vocabulary).count() == 0
    assert list(read_sequences(output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), output_dir, vocabulary)


def test_arrow_batch_size_is_bounded(spark, vocabulary, plain, tmp_path, monkeypatch):
    def slice_with_size_check(batches, limit):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from slices([batch], limit=limit)

    monkeypatch.setattr(token_shards, "slices", slice_with_size_check)
    text = random_text("page", 2000)
    docs = documents(spark, [(i, text, "s") for i in range(600)], partitions=1)
    index = write_token_shards(docs, str(tmp_path / "shards"), vocabulary)
    assert sum(row.n_tokens for row in index.collect()) == 600 * (
        len(plain.encode_ordinary(text)) + 1
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
