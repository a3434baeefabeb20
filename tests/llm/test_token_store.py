import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from simmerpot.llm import token_store, tokenizing
from simmerpot.llm.token_store import read_token_store, write_token_store
from simmerpot.llm.tokenizing import BatchEncoder
from tests.llm.corpus import (
    BATCH_BYTES_KEY,
    documents,
    edge_case_rows,
    random_text,
    mutate_text,
)
from tests.support import collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = str(TOKENIZER_DIR / "byte_bpe_50k.json")
PIECES = [
    *"ab Z'.,|<\n\t\r1é×漢\xa0\u0085\u2003\x1c\0",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
ROWS = [
    (-i, mutate_text(random_text("form", 30), 3, i)) for i in range(300)
] + edge_case_rows()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("token store"))
    write_token_store(
        documents(spark, ROWS), store_dir, BYTE_BPE_PATH, dictionary_bytes=4_096
    )
    return store_dir


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    spec = (TOKENIZER_DIR / name).read_text("utf-8")
    encoder = BatchEncoder(spec)
    tokenizer = Tokenizer.from_str(spec)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=8
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    check()


def test_full_encoder_cache_evicts_rare_words_and_keeps_common_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2_000)
    spec = Path(BYTE_BPE_PATH).read_text("utf-8")
    common = f" {random_text('common', 50)}"
    cache_misses = []
    encoder = BatchEncoder(spec)
    tokenizer = Tokenizer.from_str(spec)
    original_learn = encoder._learn

    def learn_spy(pieces):
        cache_misses.extend(pieces.to_pylist())
        original_learn(pieces)

    monkeypatch.setattr(encoder, "_learn", learn_spy)
    for seed in range(20):
        text = f"{common} {random_text(seed, 200)}{common}"
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder._pieces.nbytes < 5_000
    assert {cache_misses.count(f" {word}") for word in common.split()} == {1}


def test_encoder_input_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    def reject_large_batches(batches, _limit):
        for batch in batches:
            if batch.nbytes > 2_500_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr(token_store, "small_batches", reject_large_batches)
    original_batch_bytes = spark.conf.get(BATCH_BYTES_KEY)
    store_dir = str(tmp_path)
    docs = documents(spark, [(1, random_text("page", 2_000))] * 400)
    write_token_store(docs, store_dir, BYTE_BPE_PATH)
    assert read_token_store(spark, store_dir).count() == 400
    assert spark.conf.get(BATCH_BYTES_KEY) == original_batch_bytes


def test_all_rows_round_trip_in_doc_id_order(spark, store):
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    offset = 0
    decoded = []
    for row in read_token_store(spark, store).orderBy("start").collect():
        *ids, eos_id = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, eos_id) == (offset, len(ids) + 1, 0)
        decoded.append((row.doc_id, tokenizer.decode(ids)))
        offset += row.n_tokens
    assert sorted(decoded, key=repr) == sorted(
        ((i, text or "") for i, text in ROWS), key=repr
    )
    assert [i for i, _ in decoded] == [
        None,
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]


def test_documents_support_random_access_and_dictionary_compression(spark, store):
    rows = read_token_store(spark, store, col("doc_id").isin(-7, -9, -250)).collect()
    assert sorted(row.doc_id for row in rows) == [-250, -9, -7]
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert (
            Tokenizer.from_file(BYTE_BPE_PATH).decode(ids[:-1]) == ROWS[-row.doc_id][1]
        )
        assert (
            row.stored_bytes < len(zstandard.compress(ids.astype("<u2").tobytes())) / 2
        )


def test_dictionary_training_includes_suffixes_of_long_texts(spark, tmp_path):
    suffix = random_text("closing", 150)
    rows = [(doc_id, f"{random_text(doc_id, 400)} {suffix}") for doc_id in range(200)]
    assert min(text.index(suffix) for _, text in rows) > 2_000
    write_token_store(
        documents(spark, rows), str(tmp_path), BYTE_BPE_PATH, dictionary_bytes=4_096
    )
    ids = np.array(Tokenizer.from_file(BYTE_BPE_PATH).encode(suffix).ids, "<u2")
    dictionary = (tmp_path / "dictionary.zstd").read_bytes()
    ngram_hits = [ids[i : i + 8].tobytes() in dictionary for i in range(len(ids) - 7)]
    assert sum(ngram_hits) > len(ngram_hits) / 2


def test_shards_from_failed_task_attempts_are_ignored(
    spark, store, tmp_path, monkeypatch
):
    write_shard = token_store._write_shard

    def fail_first_attempt(*args):
        for entries in write_shard(*args):
            yield entries
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the task was lost")

    monkeypatch.setattr(token_store, "_write_shard", fail_first_attempt)
    write_token_store(
        documents(spark, ROWS), str(tmp_path), BYTE_BPE_PATH, dictionary_bytes=4_096
    )
    indexed_count = (
        spark.read.parquet(str(tmp_path / "index")).select("file").distinct().count()
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) == 2 * indexed_count
    retried_df = read_token_store(spark, str(tmp_path))
    assert collect_rows(retried_df) == collect_rows(read_token_store(spark, store))


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs = documents(spark, [(1, "short")])
    write_token_store(docs, str(tmp_path), BYTE_BPE_PATH)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), BYTE_BPE_PATH)
    (tmp_path / ".dictionary.zstd.crc").unlink()
    (tmp_path / "dictionary.zstd").write_bytes(b"made up to spoil the store")
    with pytest.raises(ValueError, match="does not match"):
        read_token_store(spark, str(tmp_path))
