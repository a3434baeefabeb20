from collections import Counter

from simmerpot.llm.paragraph_dedup import required_bands, remove_repeated_paragraphs
from tests.llm.corpus import (
    documents,
    brute_force_components,
    edge_case_rows,
    random_text,
    mutate_text,
    shingles,
)
from tests.support import collect_rows


def test_removed_lines_match_brute_force(spark):
    lines = [mutate_text(random_text(n % 9, 110), n % 4, n) for n in range(90)]
    cluster_ids = brute_force_components([shingles(line, 5) for line in lines], 80)
    assert 9 < len(set(cluster_ids)) < 60
    rows = [
        (doc_id, "\n".join([*lines[3 * doc_id : 3 * doc_id + 3], "The end"]))
        for doc_id in range(30)
    ]

    # No passage is this long, so only whole lines can match.
    result = remove_repeated_paragraphs(documents(spark, rows), passage_words=600)
    for row in result.collect():
        line_indices = range(3 * row.doc_id, 3 * row.doc_id + 3)
        last_line = "" if row.doc_id else "The end"
        assert row.text.split("\n") == [
            *(lines[i] for i in line_indices if cluster_ids[i] == i),
            last_line,
        ]
        assert (
            row.n_shared
            == sum(cluster_ids.count(cluster_ids[i]) > 1 for i in line_indices) + 1
        )
        assert row.n_bytes - row.n_removed == len(row.text)


def test_removes_exact_and_near_duplicate_short_lines(spark):
    short = [random_text(("short", num_words), num_words) for num_words in range(1, 25)]
    longer = [f"{line} more" for line in short]
    texts = [
        short,
        [line.upper() for line in reversed(short)],
        longer,
        ["twice", "twice", "once"],
    ]
    lines = [
        (doc_id, line)
        for doc_id, doc_lines in enumerate(texts)
        for line in [*doc_lines, f"end {doc_id}"]
    ]
    cluster_ids = brute_force_components([shingles(line, 5) for _, line in lines], 80)
    retained_lines = [line for i, line in enumerate(lines) if cluster_ids[i] == i]

    def join_lines(line_rows: list[tuple]) -> list[tuple]:
        return [
            (doc_id, "\n".join(line for i, line in line_rows if i == doc_id))
            for doc_id in range(4)
        ]

    assert join_lines(retained_lines)[1:3] == [
        (1, "end 1"),
        (2, "\n".join([*longer[:7], "end 2"])),
    ]
    result = remove_repeated_paragraphs(documents(spark, join_lines(lines)))
    assert collect_rows(result.select("doc_id", "text")) == Counter(
        join_lines(retained_lines)
    )


def test_keeps_one_copy_when_consecutive_duplicate_lines_form_a_passage(spark):
    lines = [random_text(("refrain", n), 12 + n) for n in range(20)]
    rows = [
        (n, "\n".join([line.split(" ", 2)[2], *[line] * 6]))
        for n, line in enumerate(lines)
    ]
    for row in remove_repeated_paragraphs(documents(spark, rows)).collect():
        line = lines[row.doc_id]
        assert row.text.count(line) <= 1 and line.split(" ", 2)[2] in row.text


def test_removes_passages_within_lines_and_preserves_edge_case_rows(spark):
    passage = random_text("passage", 50, "aäbcdeéß漢")
    line = random_text("line", 30)
    rows = [
        (n, f"{random_text((n, 0), 40 + n)} {passage} {random_text((n, 1), 150)}")
        for n in range(40)
    ]
    rows += [(50, f"{line}\r\n\r\nbetween\n{line.upper()}"), *edge_case_rows()]
    result = remove_repeated_paragraphs(documents(spark, rows))
    rows_by_id = {row.doc_id: row for row in result.collect()}

    assert (rows_by_id[0].text, rows_by_id[0].n_removed, rows_by_id[0].n_shared) == (
        rows[0][1],
        0,
        1,
    )
    for n in range(1, 40):
        assert (rows_by_id[n].text, rows_by_id[n].n_spans) == (
            rows[n][1].replace(passage, ""),
            1,
        )
    assert rows_by_id[50].text == f"{line}\r\n\r\nbetween\n"
    edge_cases = result.filter("doc_id is null or doc_id >= 9000").select(
        "doc_id", "text", "n_removed"
    )
    assert collect_rows(edge_cases) == Counter(
        (doc_id, text or "", 0) for doc_id, text in edge_case_rows()
    )


def test_removes_exact_passage_spans_at_text_boundaries_and_in_duplicate_texts(spark):
    rows, expected = [], []
    for n in range(25):
        passage = random_text(("passage", n), 50 + 3 * n)
        a, b, c, d, e, f = (random_text((n, part), 120) for part in range(6))
        first_text = f"{a} {passage} {b}"
        duplicated_text = f"{c} {passage} {d}"
        later_texts = [duplicated_text, f"{passage} {e}", f"{f} {passage}"]
        rows += [first_text, *later_texts, duplicated_text]
        expected += [
            first_text,
            *(text.replace(passage, "") for text in later_texts),
            "",
        ]
    result = remove_repeated_paragraphs(documents(spark, list(enumerate(rows))))
    assert collect_rows(result.select("doc_id", "text")) == Counter(enumerate(expected))


def test_required_bands_is_minimum_for_target_recall():
    bands = required_bands(0.8, 0.998)
    assert 1 - (1 - 0.8**4) ** (bands - 1) < 0.998 <= 1 - (1 - 0.8**4) ** bands
