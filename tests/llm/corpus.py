"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketflow.llm.texts import Texts
from tests.support import sample_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Edge-case inputs for every operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "two words",
    "naïve Ünïcode 日本語 🙂 joined too",
    "line\nline\n\nline \n \n \nline",
    "a\x00b c\x1fd <|endoftext|> it's  <|endoftext|>x",
    "again " * 40,
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rank count score rate copies label shingles size digest original listed_id shard key bytes spans words "
    "keywords matches payload refers_to n_shingles component_id start end _salt"
).split()


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi ren tu sha ve dor",
    common: str = "the of and",
) -> str:
    """Generate sentences of synthetic words, with about a third of the words sampled from ``common``."""
    rng = random.Random(repr(seed))
    syllable_list = syllables.split()

    def generate_word() -> str:
        word = (
            rng.choice(common.split())
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllable_list, k=3))
        )
        return word + rng.choice(["", "", "", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near duplicate of ``text`` with random words replaced, deleted or repeated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"edit{rng.randrange(50)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_texts(values: list[str | None]) -> Texts:
    return Texts.of(pa.array(values, pa.string()))


def create_documents_df(
    spark: SparkSession, rows, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(Path(sample_dir(scale), f"{table}.parquet")).to_pylist()
