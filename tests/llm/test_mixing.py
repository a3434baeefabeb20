from collections import Counter

import pytest

from simmerpot.llm.mixing import assign_cyclic_weights, mix_sources, expand_epochs
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_text,
    runs_python,
)
from tests.support import assert_rows, make_df, collect_rows


def redistribute_targets(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            name: remaining * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_gets_exactly_its_target(spark):
    sources = ["hot"] * 60 + ["B", "a", "é", "", None] * 8 + ["tiny"]
    rows = [
        (n, random_text(n, 300 + 7 * n), source) for n, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(200, None, "void")]
    docs = documents(spark, rows, "source string")
    weights = dict(
        zip(["", "B", "a", "hot", "odd", "tiny", "void", "é", None], [1, 2, 3] * 3)
    )
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    assert_rows(weights_df, *weights.items())

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    targets = redistribute_targets(sizes, weights)
    assert targets["tiny"] == 3 * sizes["tiny"]

    mixed = mix_sources(docs, weights_df)
    sampled_words = Counter()
    truncated_docs = Counter()
    result_rows = mixed.collect()
    assert len(result_rows) == len(rows) and not runs_python(mixed)
    for row in result_rows:
        assert row.size == len(WORD_PATTERN.findall(row.text or ""))
        assert (row.source_size, row.key) == (sizes[row.source], "extra")
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert sampled_words == Counter(
        {source: int(target + 0.5) for source, target in targets.items()}
    )
    assert max(truncated_docs.values()) == 1
    assert collect_rows(mix_sources(docs.repartition(7), weights_df)) == collect_rows(
        mixed
    )

    output_words = Counter()
    for row in expand_epochs(mixed).collect():
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
        output_words[row.source] += len(WORD_PATTERN.findall(row.text))
    assert output_words == sampled_words


def test_unweighted_source_share_is_redistributed(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d e f g h", "y")], "source string")
    mixed = mix_sources(
        docs, make_df(spark, [("x", 5), ("z", 1)], "source string, weight int")
    )
    assert_rows(mixed.select("doc_id", "target", "taken"), (1, 6.0, 6), (2, 0.0, 0))
