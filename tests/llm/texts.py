"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.sources.tables import summary_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\v\f",
    "a",
    "12345 67.8",
    "Hello  World\r\nHello World \n\nhello world",
    "nul\x00byte, no\xa0break　and more\x85lines\x1c",
    "Привет, мир! 你好，世界 🙂🙂 é İß ½",
    "it's they're ''ll 'd'S <|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row place kept score label node digest host line salt words length start offset ids "
    "sequence_id group block bucket part occurrence keep_id component_id n_words found"
).split()


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of doc_id, text and ``extra_schema`` columns, plus ``CONFLICTING_COLUMNS``."""
    df = summary_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate random sentences of up to 12 words, one per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, num_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
