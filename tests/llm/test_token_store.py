"""Tests that token stores return exactly the tokenizer's IDs for sequential reads and key lookups."""

import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.errors import OutputError
from tallyhouse.llm import queries, token_store
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_files import TokenReader, create_file
from tallyhouse.llm.token_store import read_token_store, write_token_store
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_edge_case_texts,
)
from tests.test_retries import fail_first_task_attempt

BYTE_BPE = "byte_bpe_50k.json"


def make_encoder(name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "token store")


@pytest.mark.parametrize("n_keys", [1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = mix64(np.arange(n_keys))
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized)(keys)) == list(range(n_keys))
    assert len(serialized) < 200 + n_keys / 2


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_store_round_trip(spark, store, name):
    encode = make_encoder(name)
    rows = [*enumerate(generate_edge_case_texts(Random(7), 500)), *EDGE_CASE_ROWS]
    write_token_store(
        create_documents_df(spark, rows),
        store,
        queries.tokenizer_path(name),
        end_id=0,
        bucket_keys=100,
    )
    actual = collect_sorted_rows(
        read_token_store(spark, store).select("start", "doc_id", "copy_no", "ids")
    )
    assert normalize_rows(
        (doc_id, ids) for _, doc_id, _, ids in actual
    ) == normalize_rows((key, encode(text)) for key, text in rows)
    assert [row[1:3] for row in actual] == normalize_rows(row[1:3] for row in actual)
    assert [start for start, *_ in actual] == [
        0,
        *accumulate(len(ids) for *_, ids in actual[:-1]),
    ]
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(Path(store).glob("shards/*.bin"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for *_, ids in actual for token in ids
    ]

    reader = TokenReader(store)
    assert all(
        tuple(reader.get(doc_id, copy_no)) == ids for _, doc_id, copy_no, ids in actual
    )
    assert all(reader.get(doc_id) is None for doc_id in range(500, 900))
    keys_df = spark.range(499, 502).selectExpr("id AS doc_id", "1 AS copy_no")
    assert collect_sorted_rows(
        read_token_store(spark, store, keys_df).select("doc_id", "ids")
    ) == [(499, encode(rows[499][1]))]


def test_shard_is_rewritten_on_task_retry(spark, store, monkeypatch):
    write_shards = token_store._write_shards
    monkeypatch.setattr(
        token_store,
        "_write_shards",
        lambda rows, *args: write_shards(fail_first_task_attempt(rows), *args),
    )
    rows = list(enumerate(generate_edge_case_texts(Random(8), 40)))
    encode = make_encoder(BYTE_BPE)
    write_token_store(
        create_documents_df(spark, rows),
        store,
        queries.tokenizer_path(BYTE_BPE),
        end_id=70_000,
    )
    expected = [(doc_id, (*encode(text)[:-1], 70_000)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(read_token_store(spark, store).select("doc_id", "ids"))
        == expected
    )


def test_query_returns_offset_and_checksum_per_document(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    encode = make_encoder(BYTE_BPE)
    expected = []
    offset = 0
    for doc_id, text in run_sql(
        data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(queries.token_store(spark, data_dir)) == expected


def test_empty_store_is_readable_and_rejects_overwrite(spark, store):
    args = create_documents_df(spark, []), store, queries.tokenizer_path(BYTE_BPE), 0
    write_token_store(*args)
    assert collect_sorted_rows(read_token_store(spark, store)) == []
    assert TokenReader(store).get(1) is None
    with pytest.raises(OutputError):
        write_token_store(*args)


def test_failed_write_leaves_only_original_file(tmp_path):
    shard = tmp_path / "shard.bin"
    with create_file(str(shard)) as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), create_file(str(shard)) as file:
        file.write(b"torn")
        raise ConnectionError("lost by the test")
    assert (list(tmp_path.iterdir()), shard.read_bytes()) == ([shard], b"whole")
