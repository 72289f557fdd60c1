"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from ridelake.relational import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt count start end size digest term position label spans kept score node chunk members row"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(unique_word(rng.randrange(vocabulary)) for _ in range(num_words))


def unique_word(number: int) -> str:
    """Encode a number as a unique alphabetic word."""
    return "w" + "".join("aeioubcdfg"[int(digit)] for digit in str(number))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = unique_word(10**6 + rng.randrange(10**6))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_fields: str
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame that includes ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark, rows, ", ".join(["doc_id long, text string", *extra_fields])
    )
    return df.repartition(3).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a ``documents`` DataFrame, using each text's index as its id."""
    return documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed and ordered by ``doc_id``, asserting that ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in sorted(rows, key=lambda row: row.doc_id)}


LONG_TEXT = random_text(99, 220_000, vocabulary=10**6)

# Null ids and texts, blank and very long texts, a duplicate row, and an id with two texts.
EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "twice the same"),
    (4, "twice the same"),
    (5, "lesser text"),
    (5, "the greater text"),
    (6, LONG_TEXT),
    (-7, "Ünïcödé 🙂 \x00 текст"),
]
# Expected text per id when EDGE_CASE_ROWS is read by an operator that keys documents by id.
EDGE_CASE_TEXTS = {
    -7: "Ünïcödé 🙂 \x00 текст",
    1: "",
    2: "",
    3: " \t\n",
    4: "twice the same",
    5: "the greater text",
    6: LONG_TEXT,
}
