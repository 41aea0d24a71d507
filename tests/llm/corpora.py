"""Test data builders for small corpora. All texts and their languages are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

SYLLABLES = {
    "ka": "ka ki ku ta to mo mi na ne ri".split(),
    "öl": "öl sch ung ber gen über ach tz eh ß".split(),
    "ря": "ря до на ст ко ли ве щи жу бо".split(),
}

# Names that collide with the operators' internal columns, and names that need escaping.
CONFLICTING_COLUMNS = "size position range fingerprint digest draw verdict spans cut count _0 _1 _their_doc_id a.b `".split()

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c "]


def prose(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate seeded random text. Different seeds share no long word sequences."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, by: str = "x") -> str:
    """Replace the word at each given position with `by` followed by that position."""
    return " ".join(
        f"{by}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def texts(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
