"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.operators.conform import create_small_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc_rank",
    "text_key",
    "size",
    "component",
    "row",
    "spans",
    "grade",
    "start",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a document DataFrame with extra columns to test for column name collisions."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("theirs")))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}o" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def build_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and long texts, duplicates, extreme IDs and Unicode."""
    duplicate_text = generate_text(901, 40)
    shared_text = generate_text(902, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, shared_text),
        (None, generate_text(903, 30)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, shared_text.upper()),
        (9005, generate_text(904, 25)),
        (9006, shared_text),
        (9007, "Éclair ÉCLAIR İstanbul\u00a0ΟΔΟΣ 漢字 😀\x00 two\x0bwords\u2028" * 3),
        (9008, generate_text(905, 60_000)),
        (9009, "x" * 3000),
        (9010, "x" * 70),
        (-(2**63), "Short one"),
        (2**63 - 1, "short  ONE"),
    ]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles of the text."""
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(
    rows: list[Document], threshold_pct: int = 80, size: int = 5
) -> list[set]:
    """Return each row's connected component as row indices, using pairwise Jaccard similarity."""
    shingle_sets = [shingle_set(text, size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return components


def get_min_ids(rows: list[Document], components: list[set]) -> list[int | None]:
    """Return the minimum non-null document ID of each component, or None if there is none."""
    return [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named public tokenizer under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json")
