"""Small test corpora and helpers. All words, toxic phrases and malformed texts are synthetic."""

import os
import re
import zlib
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row size score kept rank start length offset ids address slot shard_id position epoch host "
    "n_words group id payload digest source_key _range label draw html_size a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One TWO",
    "one\ntwo",
    "É é İ ß 🎉 no break \x1c\x00\x85",
    "same line\nsame line\n\n\nsame line\r\n \n same line",
    "a b c d e a b c d e a b c d",
    "#tag *star* $5 100% R&D a|b <i>",
    "it's  <|endoftext|> \n <|endoftext|>x. y, z.\n\nw..., 're 12,5 a.\n ",
    "x" * 70_000,
    " ".join(f"w{number % 9_000}" for number in range(40_000)),
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words, some of which occur frequently."""
    syllables = "ba ke di mo lu ra sen tor vi na po gel".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, num_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Build rows of edge-case texts, including duplicate rows and null ids and sources."""
    sources = ["a", None, "", "é", "Z"]
    rows = [
        (3 * n - 6, text, sources[n % 5]) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return [*rows, rows[4], rows[8], (None, "no id here", "a"), (None, None, None)]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition ``DOCUMENTS_SCHEMA`` DataFrame with extra colliding columns."""
    extra_columns = [lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return (
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .select("*", *extra_columns)
        .repartition(3)
    )


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return parquet.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    """Return the path of a public tokenizer definition."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a public tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_file(name)))


def encode_text(text: str | None) -> list[int]:
    """Return the token ids of the full text, followed by the EOS id."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def checksum(token_ids: list[int]) -> int:
    """Return the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
