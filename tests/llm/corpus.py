"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from simmerpot.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_id key range size taken score match verdict spans start node kept digest"
)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: object) -> str:
    """Replace `num_changes` randomly chosen words in `text` with new ones."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_changes):
        words[index] = random_text((seed, index), 1) + "x"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return nulls, blanks, a very long text, a duplicate row and a duplicate ID (IDs 9000+)."""
    duplicate_text = random_text("twice", 90)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "Ünï cödé 漢字かな \U0001f600 \x00 İ"),
        (9004, random_text("long", 25_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text("one", 40)),
        (9006, random_text("other", 40)),
        (None, random_text("no id", 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list, extra_schema: str = "") -> DataFrame:
    """Build a DataFrame of ID, text and `extra_schema`, plus columns that test name collisions."""
    docs = make_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', ' + extra_schema}"
    )
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def write_corpus(folder: Path, **rows_by_table: list) -> str:
    """Write the corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_components(
    sets: list[frozenset], min_jaccard_percent: int
) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
