import pytest

from simmerpot.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text

# Two synthetic languages with disjoint alphabets.
LETTERS = {"aa": "abcä", "bb": "uvwж"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text(n, 80, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(60)
    ]
    rows += [(1, None, "cc"), (2, "123", "dd"), (3, "some text", None)]
    return documents(spark, rows, "lang string")


def test_predicts_by_smallest_compressed_size_and_rejects_low_margins(spark, labelled):
    dictionaries = train_dictionaries(labelled)
    assert list(dictionaries) == ["aa", "bb"]
    mixed_text = f"{random_text('start', 500, LETTERS['aa'])} {random_text('rest', 20_000, LETTERS['bb'])}"
    texts = [
        random_text("new", 60, LETTERS["aa"]),
        random_text("new", 60, LETTERS["bb"]).upper(),
        mixed_text,
    ]
    rows = [*enumerate([*texts, "q", "12 + 3 ×"]), *edge_case_rows()]
    result = identify_language(documents(spark, rows), dictionaries)
    assert "Exchange" not in get_executed_plan(result)

    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    assert all(0 <= row.score <= 1 and row.verdict == "extra" for row in result_rows)
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in result_rows}
    assert [predictions[n] for n in range(3)] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert predictions[3] == ("aa", True)
    assert predictions[9004][1]
    assert {predictions[n] for n in (4, 9000, 9001, 9002)} == {("und", True)}


def test_handles_one_or_zero_dictionaries(spark):
    docs = documents(spark, [(1, "word")])
    assert identify_language(docs, {"aa": b""}).first()[-4:] == ("aa", 1, 1, False)
    assert identify_language(docs, {}).first()[-4:] == ("und", 0, 0, True)


def test_raises_on_too_many_languages(labelled):
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(labelled, max_languages=1)
