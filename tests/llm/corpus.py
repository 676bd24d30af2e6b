"""Small synthetic corpora and data helpers for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi nu pe ra si to vu ba de fi go hu ja an el or".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic text of `n_words` pseudo-words, split into sentences and lines."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(5, 16), n_words)
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "Two Words",
    "twice the same",
    "twice the same",
    "  It's 3.14,  isn't it?\r\n\r\n  They'LL   go  \n ",
    "Éé ÜBER straße İstanbul ΣΟΦΟΣ 漢字 かな 😀😀 e\N{COMBINING ACUTE ACCENT} ²½٣",
    "no\xa0break \xa0 em\N{EM SPACE} \N{IDEOGRAPHIC SPACE}\n x\x85 y !\x1c! \x1f z\x00z à  b",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|>\n",
    "a" * 20_000,
    "ab " * 3_000,
    generate_prose(0, 40_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable = ()
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. IDs start at 0 unless `ids` is given."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(list(ids) or range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def read_table_rows(source_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a source directory as a list of dicts."""
    return pq.read_table(Path(source_dir, f"{table_name}.parquet")).to_pylist()


def sample_texts(source_dir: str) -> list[str | None]:
    """Return the edge-case texts followed by the document texts in a source directory."""
    return EDGE_CASE_TEXTS + [
        row["text"] for row in read_table_rows(source_dir, "documents")
    ]


def random_strings(
    count: int, alphabet: Iterable[str], max_length: int = 30
) -> list[str]:
    """Generate random strings of up to `max_length` characters or words from `alphabet`."""
    rng, alphabet = random.Random(count), list(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]
