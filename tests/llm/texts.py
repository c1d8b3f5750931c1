"""Helpers for building small document tables in tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's ÉTÉ, we're   here.\n\n\nThey'll  come  \x1c too ",
    "日本語のテキスト 😀😀 é İstanbul ΟΔΟΣ привет мир",
    "a<|endoftext|>b <|startoftext|> <|endof",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "nul\x00byte",
    "x" * 30_000,
    "1 " * 20_000,
]

# Generates strings from fragments that tokenizers and word splitters tend to handle differently.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [
            *"ab Z'\n\t.,!1<|>  \u0085\x1cé日😀İ́",
            " the",
            "ing",
            "'re",
            "'ll",
            "  ",
            "\n\n",
            "<|endoftext|>",
        ]
    ),
    max_size=14,
).map("".join)


def make_random_text(
    seed: int, num_words: int, vocabulary: int = 5000, stem: str = "w"
) -> str:
    """Generate deterministic pseudo-random text whose words contain only letters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"{stem}{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, with a null `lang` column.

    Each name in `conflicting_columns` is added as a dummy column to test for column name collisions.
    """
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {"lang": lit(None).cast("string")} | dict.fromkeys(
        conflicting_columns, lit("clash")
    )
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_random_text(0, 40_000)),
        (60, "twice"),
        (60, "twice"),
        (60, "other"),
        (None, "no id"),
    ]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
