"""Synthetic test corpora. All texts, addresses, numbers and names are fictitious."""

import random
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ["sk", "ol", "var", "et", "und", "br", "å", "ken", "st", "ig"],
    "south": ["la", "mi", "ño", "que", "ra", "so", "ta", "ué", "ci", "do"],
    "east": ["ко", "на", "ст", "ри", "во", "ль", "же", "ми", "да", "то"],
}
# Names that collide with the operators' internal columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "group",
    "document",
    "kept",
    "words",
    "score",
    "_range",
    "a.b",
    "c d",
]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "two  Words"),
    (6, "two\t\r\nWords"),
    (7, "Ünïcödé İ ΣΑΣ 漢字 😀 é no break  wide \x1c\x00 it's 12,5%"),
    (8, "x" * 30_000),
    (9, generate_text(9, 25_000)),
    (10, generate_text(10, 40)),
    (10, generate_text(10, 40)),
    (11, generate_text(11, 40)),
    (11, generate_text(12, 40, "south")),
    (None, generate_text(13, 40)),
    (None, generate_text(10, 40)),
    (None, None),
    (-(2**63), generate_text(14, 30, "east")),
    (2**63 - 1, generate_text(14, 30, "east")),
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b\u0301\u030c\x00",
    *"aJÉßÿµªİΣς漢😀7²½.,!'<|>_-×",
    *[
        " ",
        " ",
        "'s",
        "'ll",
        "'T",
        "the",
        " Word",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with extra columns that expose name collisions."""
    df = spark.createDataFrame(list(rows), f"doc_id long, text string{schema_suffix}")
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0
