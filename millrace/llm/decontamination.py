"""Detect benchmark contamination in training text using a broadcast hash set of benchmark n-grams.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every window of
``window_words`` consecutive words in a benchmark item is added to the set; a shorter item is one window.
Each task hashes all windows of its documents and verifies each hit against the item's words, so hash
collisions never cause false positives. The corpus is not shuffled.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, replace_spans
from millrace.llm.columns import (
    document_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 16 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS = "array<struct<start: int, end: int>>"
_OVERLAP = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS}, remainder string"


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items (``item_id`` and ``text``) that must not appear in training text.

    At most roughly ``shard_bytes`` of item text is collected or broadcast at once. Larger benchmarks are
    hash-partitioned into shards, which gives the same result at the cost of one corpus scan per shard.

    Items without words never match. IDs are compared as strings (null as empty); duplicate IDs count once.
    """

    items: DataFrame
    window_words: int = WINDOW_WORDS
    contaminated_percent: int = CONTAMINATED_PERCENT
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("a window has at least one word")

    def overlap(self, docs: DataFrame) -> DataFrame:
        """Add benchmark overlap columns to each document. Null text is treated as having no words.

        ``n_hit`` counts how many of the ``n_words`` fall in a matched window, ``spans`` holds the code point
        offsets of the matches, and ``item_ids`` lists the matched items in sorted order. A document is
        ``contaminated`` if at least ``contaminated_percent`` of its words match.

        Texts are scanned in full, duplicate rows get identical results, and existing columns with these
        names are overwritten. An empty benchmark matches nothing.
        """
        fields = {
            name: itemgetter(name) for name in ("n_words", "n_hit", "item_ids", "spans")
        }
        return self._scan(docs, **fields, contaminated=self._is_contaminated)

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents, leaving the rest unchanged."""
        flag_col = unique_column_name(docs, "contaminated")
        return (
            self._scan(docs, **{flag_col: self._is_contaminated})
            .where(~F.col(flag_col))
            .drop(flag_col)
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched spans from ``text``, keeping all documents. Null text stays null."""
        return self._scan(
            docs, text=lambda overlap: F.coalesce(overlap["remainder"], "text")
        )

    def _is_contaminated(self, overlap: Column) -> Column:
        return (overlap["n_hit"] > 0) & (
            100 * overlap["n_hit"] >= self.contaminated_percent * overlap["n_words"]
        )

    def _scan(
        self, docs: DataFrame, **columns: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``columns`` derived from the overlap. The last shard's scan merges in earlier shards' hits."""
        *earlier_shards, last_shard = self._shards()
        if not earlier_shards:
            return with_struct_fields(
                docs, _find_overlap(self._broadcast(last_shard)), **columns
            )
        key_col = unique_column_name(docs, "document")
        earlier_col = unique_column_name(docs, "earlier")
        hit_dfs = []
        for shard in earlier_shards:
            windows = self._broadcast(shard)
            overlap_df = with_struct_fields(
                docs.select(document_key().alias(key_col), "text"),
                _find_overlap(windows),
            )
            hit_dfs.append(
                materialize(
                    overlap_df.where("n_hit > 0").select(key_col, "item_ids", "spans")
                )
            )
            windows.destroy()
        hits_by_doc = reduce(DataFrame.union, hit_dfs).groupBy(key_col)
        merged_df = hits_by_doc.agg(
            F.collect_set(F.struct("item_ids", "spans")).alias(earlier_col)
        )
        joined_df = size_aware_lookup_join(
            docs.withColumn(key_col, document_key()), merged_df, [key_col]
        ).drop(key_col)
        return with_struct_fields(
            joined_df,
            _find_overlap(self._broadcast(last_shard), F.col(earlier_col)),
            **columns,
        ).drop(earlier_col)

    def _shards(self) -> list[DataFrame]:
        items = self.items.select(
            text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
        )
        total_bytes = F.sum(F.octet_length("text") + F.octet_length("item_id"))
        items, metrics = materialize_with_metrics(items.distinct(), size=total_bytes)
        num_shards = math.ceil((metrics["size"] or 1) / self.shard_bytes)
        return [
            items.where(F.pmod(F.xxhash64("item_id", "text"), num_shards) == i)
            for i in range(num_shards)
        ]

    def _broadcast(self, shard: DataFrame) -> Broadcast:
        # Broadcast a plain dict, because class definitions are not shipped to executors with the value.
        windows = WindowSet.of(shard.collect(), self.window_words)
        return shard.sparkSession.sparkContext.broadcast(vars(windows))


@dataclass(frozen=True)
class WindowSet:
    """An index of n-gram windows sorted by hash, each with its item and its byte range in ``text``.

    ``occupied`` marks the hash slots in use, which rules out most lookups without a binary search.
    """

    item_ids: list[str]
    text: bytes
    widths: list[int]
    hashes: np.ndarray
    entries: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple[str, str]], window_words: int) -> "WindowSet":
        words, starts = _words(text for _, text in items)
        offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        item_idx = np.repeat(np.arange(len(items)), np.diff(starts))
        window_widths = np.minimum(np.diff(starts) - 1, window_words)[item_idx]
        in_bounds = np.arange(len(words)) + window_widths < starts[item_idx + 1]
        widths = np.unique(window_widths[window_widths > 0]).tolist()
        hashes = [np.zeros(0, np.uint64)]
        entries = [np.zeros((0, 3), np.int32)]
        for width, window_hashes in _window_hashes(words, widths):
            idx = np.flatnonzero(in_bounds & (window_widths == width))
            hashes.append(window_hashes[idx])
            entries.append(
                np.column_stack(
                    [item_idx[idx], offsets[idx], offsets[idx + width] - 1]
                ).astype(np.int32)
            )
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[_hash_to_slots(hashes, occupied)] = True
        item_ids = [item_id for item_id, _ in items]
        return cls(
            item_ids,
            b" ".join(words),
            widths,
            hashes[order],
            np.concatenate(entries)[order],
            occupied,
        )

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield the starting word index, width and item ID of every verified window match."""
        for width, hashes in _window_hashes(words, self.widths):
            candidates = np.flatnonzero(
                self.occupied[_hash_to_slots(hashes, self.occupied)]
            )
            left, right = (
                self.hashes.searchsorted(hashes[candidates], side)
                for side in ("left", "right")
            )
            for start, low, high in np.column_stack([candidates, left, right])[
                left < right
            ].tolist():
                window = b" ".join(words[start : start + width])
                for item_idx, byte_start, byte_end in self.entries[low:high].tolist():
                    if self.text[byte_start:byte_end] == window:
                        yield start, width, self.item_ids[item_idx]


def _find_overlap(windows: Broadcast, *earlier: Column) -> Column:
    return map_texts(partial(_scan_texts, windows), _OVERLAP, "text", *earlier)


def _scan_texts(
    windows: Broadcast, texts: Sequence[str], earlier: Sequence | None = None
) -> list[tuple]:
    words, starts = _words(texts)
    hits_by_text: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for start, width, item_id in WindowSet(**windows.value).find(words):
        text_idx = starts.searchsorted(start, "right") - 1
        hits_by_text[text_idx].append((start - starts[text_idx], width, item_id))
    word_counts = (np.diff(starts) - 1).tolist()
    return [
        (count, *_summarize_hits(text, hits, earlier_hits or []))
        for count, text, hits, earlier_hits in zip(
            word_counts, texts, hits_by_text, earlier or [None] * len(texts)
        )
    ]


def _summarize_hits(
    text: str, hits: Sequence[tuple[int, int, str]], earlier: Sequence[dict]
) -> tuple:
    """Return the matched word count, item IDs, merged spans and remaining text (None if no hits)."""
    if not hits and not earlier:
        return 0, [], [], None
    word_spans = [word.span() for word in _WORD.finditer(text)]
    spans = [
        (word_spans[start][0], word_spans[start + width - 1][1])
        for start, width, _ in hits
    ]
    spans += [
        (span["start"], span["end"]) for shard in earlier for span in shard["spans"]
    ]
    item_ids = {item_id for *_, item_id in hits}.union(
        *(shard["item_ids"] for shard in earlier)
    )
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    n_hit = sum(len(_WORD.findall(text, start, end)) for start, end in merged)
    return (
        n_hit,
        sorted(item_ids),
        merged,
        replace_spans(text, ((*span, "") for span in merged)),
    )


def _words(texts: Iterable[str]) -> tuple[list[bytes], np.ndarray]:
    """Return a flat word list with an empty sentinel after each text, and each text's start index."""
    words, starts = [], [0]
    for text in texts:
        words += text.encode().translate(_NORMAL_BYTES).split()
        words.append(b"")
        starts.append(len(words))
    return words, np.array(starts)


def _window_hashes(
    words: list[bytes], widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all sliding windows of that width."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[width:]


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)
