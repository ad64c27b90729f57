"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.storage.scratch import materialize

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "fields",
    "score",
    "label",
    "rank",
    "size",
    "draw",
    "plan",
    "copy",
    "positions",
    "site",
    "line",
    "shard",
    "origin",
    "fingerprint",
    "spans",
    "earlier",
    "N_Words",
    "contaminated",
)

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstv"
    for vowel in ("a", "e", "i", "o", "u", "é")
]


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_ROWS = [
    (-3, None, "web"),
    (-2, "", None),
    (-1, " \t\n\x0b\x0c\r", "web"),
    (None, None, None),
    (None, generate_text(1), "books"),
    (9001, "One", "Zoo"),
    (9002, "ÉTÉ İx ß 中文 😀 a\xa0b c d e\x1cf \x00 \x01 J̌", "ünï"),
    (9003, generate_text(2), "web"),
    (9003, generate_text(2), "web"),
    (9003, generate_text(3), "books"),
    (9004, generate_text(4, 60_000), "books"),
    (9005, "x" * 50_000, "web"),
    (2**63 - 1, "a b c d e f\n\na b c d e f\r\n a b c d e f\na b c d e f", ""),
]


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` rows, by default adding ``CONFLICTING_COLUMNS`` as strings."""
    docs_df = materialize(
        spark.createDataFrame(
            rows, "doc_id bigint, text string, source string"
        ).coalesce(3)
    )
    return docs_df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if add_conflicting_columns}
    )


def make_labels_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return materialize(
        spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(1)
    )
