import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, inline

from simmerpot.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    as_hex,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, runs_python
from tests.support import assert_rows, make_df


def chained_hash(parts: list[bytes]) -> int:
    """Reproduce Spark's `xxhash64`, which uses each value's hash as the seed for the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def brute_force(symbols: list[str], k: int, s: int) -> list[tuple]:
    hashes = [struct.pack("<q", chained_hash([symbol.encode()])) for symbol in symbols]
    anchors = []
    for start in range(len(hashes) - k + 1):
        smer_hashes = [
            chained_hash(hashes[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, chained_hash(hashes[start : start + k])))
    return [(0, chained_hash(hashes))] if hashes and not anchors else anchors


@pytest.mark.parametrize(
    "syncmers", [Syncmers(symbol=r"\S+"), Syncmers(4, 3, CHARACTER_PATTERN)]
)
def test_anchors_are_closed_syncmers(spark, syncmers):
    rows = [
        (1, "one two"),
        (2, "same " * 20),
        (3, random_text(3, 7)),
        *edge_case_rows(),
    ]
    result = with_fingerprints(documents(spark, rows), syncmers)
    result_rows = result.collect()
    assert len(result_rows) == len(rows) and not runs_python(result)
    for row in result_rows:
        symbols = re.findall(syncmers.symbol, row.text or "", re.ASCII)
        assert row.anchors == brute_force(symbols, syncmers.k, syncmers.s)
        assert row.fingerprint == sorted(
            {anchor_hash >> 32 for _, anchor_hash in row.anchors}
        )


def test_unrelated_short_texts_have_zero_similarity(spark):
    rows = [(n, random_text(("short", n), 7 + n % 4)) for n in range(120)]
    result_rows = with_fingerprints(documents(spark, rows)).collect()
    assert all(
        row.anchors == brute_force(row.text.split(), 7, 2) != [] for row in result_rows
    )
    fingerprints = [(row.doc_id, row.fingerprint) for row in result_rows]
    df = make_df(spark, fingerprints, "i bigint, a array<bigint>")
    similar_pairs = df.crossJoin(df.toDF("j", "b")).filter(
        jaccard_similarity("a", "b") > 0
    )
    assert_rows(similar_pairs.select("i", "j"), *((n, n) for n, _ in rows))


def test_shared_passage_is_located_in_any_context(spark):
    passage = random_text("passage", 11)
    rows = [
        (n, f"{random_text(n, n)}\n{passage} {random_text(-n, 20)}")
        for n in range(1, 30)
    ]
    anchors = with_fingerprints(documents(spark, rows)).select(
        "doc_id", inline("anchors")
    )
    anchor_counts = anchors.groupBy("hash", col("position") - col("doc_id")).count()
    assert {row["count"] for row in anchor_counts.collect()} == {1, 29}


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_jaccard_similarity_and_hex_encoding(spark):
    pairs = [([1, 2, 3], [2, 3, 4]), ([], []), ([-(2**31), 2**31 - 1], [])]
    fingerprints = make_df(spark, pairs, "a array<bigint>, b array<bigint>")
    assert_rows(
        fingerprints.select(jaccard_similarity("a", "b"), as_hex("a")),
        (0.5, "800000018000000280000003"),
        (1.0, ""),
        (0.0, "00000000FFFFFFFF"),
    )
