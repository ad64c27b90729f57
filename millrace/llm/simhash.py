"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Texts are scanned once to compute fingerprints. The fingerprints are then deduplicated, so exact copies
add no search cost; :mod:`millrace.llm.anchors` finds edges between the distinct fingerprints.
"""

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName
from millrace.llm.anchors import find_near_duplicate_edges
from millrace.llm.batches import map_texts
from millrace.llm.columns import document_key, unique_column_name
from millrace.operators.components import connected_components
from millrace.operators.joins import lookup_join, size_aware_lookup_join
from millrace.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Small enough that the per-bit counts of a batch fit in uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(
    text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are sequences of
    ``shingle_words`` words, including duplicates, with A-Z lowercased. A shorter text forms a single
    shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest document id in the connected component, and is null only if all its ids are null. Texts
    without words share one component. Duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _components(fingerprints, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    lookup = size_aware_lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return size_aware_lookup_join(
        fingerprints, lookup, ["fingerprint"], key_counts=members
    ).select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken by row contents.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    members = _components(_fingerprint_documents(docs, shingle_words), max_distance)
    representatives = (
        members.groupBy("component").agg(F.min("first").alias(key_col)).select(key_col)
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    # Spark keeps one row per key in each task before this shuffle, and the join reuses the partitioning.
    deduplicated = (
        docs.select("*", document_key().alias(key_col), tiebreaker.alias(rank_col))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .where(F.col(rank_col) == 1)
    )
    return deduplicated.join(representatives.hint("merge"), key_col).drop(
        key_col, rank_col
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint("text", shingle_words)
    return materialize(
        docs.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )


def _components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document, ``key_rows`` and ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("key_rows")
        )
    )
    edges = find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges.withColumn("graph", F.lit(0)))
    labeled = lookup_join(
        distinct,
        labels.select(F.col("node").alias("fingerprint"), "component"),
        ["fingerprint"],
    )
    return materialize(
        labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(shingle_words: int, texts: Sequence[str]) -> np.ndarray:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        if not (words := text.encode().lower().split()):
            continue
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
            shingles = zip(
                *(
                    words[i : i + _SHINGLES_PER_BATCH]
                    for i in range(start, start + width)
                )
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
                "u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        majority_bits[row] = 2 * bit_counts > num_shingles
    return np.packbits(majority_bits).view(np.int64)
