"""PII detection and redaction using regex patterns and a conditional random field (CRF) over word shapes.

The tagger is trained on a small table of annotated texts to detect what regexes cannot: names, addresses,
local phone numbers and secrets. Its features are word shapes, such as ``Xxxx.`` or ``(999)``, with a context
window of two words on either side. Each line of text is one sequence. Tagging requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.columns import text_or_empty, with_struct_fields
from millrace.llm.crf import CONTEXT_OFFSETS, Crf, Sequences
from millrace.llm.labels import bounded_sample
from millrace.llm.pii_patterns import Span, find_pattern_spans

MAX_EXAMPLES = 10_000
MAX_CUE_WORDS = 300
MIN_CUE_COUNT = 5

_OUTSIDE_TAG = 0
_OPENING = "\"'“«<["
_CLOSING = "\"'”»>].,;:!?"
_REPEATED_CHAR_RE = re.compile(r"(.)\1+")
_LONG_LETTER_RUN_RE = re.compile(r"([Xx])\1{3,}")
_REDACTION_SCHEMA = "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>, redacted string"


class Tokens(NamedTuple):
    """A tokenized batch of texts, with offsets into ``batches.code_points`` and token counts per line."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    line_lengths: np.ndarray
    shapes: pa.Array
    words: pa.Array


class ShapeTokenizer:
    """A whitespace tokenizer that also computes the word shape of each token."""

    def __init__(self):
        self._shape = batches.build_character_table(_char_shape)
        self._lower = batches.build_character_table(lambda char: char.lower()[0])

    def tokens(self, texts: Sequence[str]) -> Tokens:
        code_points, text_starts = batches.code_points(texts)
        shapes = self._shape[code_points]
        starts, ends = batches.find_runs(shapes != ord(" "))
        line_lengths = np.diff(
            starts.searchsorted(np.flatnonzero(code_points == ord("\n"))), prepend=0
        )
        token_arrays = (
            batches.substrings(chars, starts, ends)
            for chars in (shapes, self._lower[code_points])
        )
        return Tokens(
            starts, ends, text_starts, line_lengths[line_lengths > 0], *token_arrays
        )


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger for PII that uses BIO encoding.

    Tag 0 is outside any span. Tags ``2k + 1`` and ``2k + 2`` are the begin and inside tags for ``kinds[k]``.
    """

    reader: ShapeTokenizer
    kinds: Sequence[str]
    cue_words: Sequence[str]
    feature_numbers: Mapping[str, int]
    crf: Crf

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> "PiiTagger":
        """Train on at most ``max_examples`` short rows of ``text`` and ``spans`` (kind, start and end).

        A token is labelled by the span that overlaps it, or by the later span if two do. Rows are
        deduplicated, null texts contribute no tokens, null ``spans`` is treated as empty, and spans with a
        null field are ignored. If the training data has no spans, only the regex patterns apply.
        """
        valid_spans = F.filter(
            "spans",
            lambda span: span["kind"].isNotNull() & (span["start"] < span["end"]),
        )
        spans = F.transform(
            valid_spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
        unique_examples = examples.select(
            F.struct(text_or_empty(), F.sort_array(spans)).alias("example")
        ).distinct()
        rows = [
            row.example
            for row in bounded_sample(
                unique_examples, "example", max_examples
            ).collect()
        ]
        tokenizer = ShapeTokenizer()
        annotations = [spans or [] for _, spans in rows]
        tokens = tokenizer.tokens([text for text, _ in rows])
        kinds = sorted({kind for spans in annotations for *_, kind in spans})
        tags = _encode_bio_tags(tokens, annotations, kinds)
        cue_words = _select_cue_words(tokens, tags)
        type_ids, features = _featurize_tokens(tokens, cue_words)
        feature_ids = {
            name: i for i, name in enumerate(sorted(set().union(*features)), start=1)
        }
        sequences = Sequences(
            _encode_features(features, feature_ids), type_ids, tokens.line_lengths
        )
        return cls(
            tokenizer,
            kinds,
            cue_words,
            feature_ids,
            Crf.fit(sequences, tags, _allowed_transitions(len(kinds))),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` in text order: ``kind``, ``start``, ``end`` (code points) and ``by_pattern``.

        The result includes all regex matches, plus CRF spans that do not overlap them. Null or empty text
        has no spans, and long text is decoded without truncation. Every row is tagged, including duplicates,
        and an existing ``spans`` column is overwritten.
        """
        return with_struct_fields(
            docs, self._found(), spans=lambda result: result["spans"]
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a type placeholder such as ``[EMAIL]``. Null text stays null."""
        return with_struct_fields(
            docs,
            self._found(),
            text=lambda result: F.coalesce(result["redacted"], "text"),
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text, with surrounding punctuation stripped."""
        tokens = self.reader.tokens(texts)
        type_ids, features = _featurize_tokens(tokens, self.cue_words)
        encoded_features = _encode_features(features, self.feature_numbers)
        tags = self.crf.decode(
            Sequences(encoded_features, type_ids, tokens.line_lengths)
        )
        tagged_indices = np.flatnonzero(tags)
        spans: list[list[Span]] = [[] for _ in texts]
        for token_indices in np.split(
            tagged_indices, np.flatnonzero(tags[tagged_indices] % 2)
        )[1:]:
            text_index = (
                tokens.text_starts.searchsorted(
                    tokens.starts[token_indices[0]], "right"
                )
                - 1
            )
            offset = tokens.text_starts[text_index]
            start = int(tokens.starts[token_indices[0]] - offset)
            end = int(tokens.ends[token_indices[-1]] - offset)
            start = end - len(texts[text_index][start:end].lstrip(_OPENING))
            if span_text := texts[text_index][start:end].rstrip(_CLOSING):
                spans[text_index].append(
                    Span(
                        self.kinds[tags[token_indices[0]] // 2],
                        start,
                        start + len(span_text),
                    )
                )
        return spans

    def _found(self) -> Column:
        def detect_and_redact(texts: Sequence[str]) -> list[tuple]:
            return [
                _combine_spans_and_redact(text, crf_spans)
                for text, crf_spans in zip(texts, self.tag(texts))
            ]

        return batches.map_texts(detect_and_redact, _REDACTION_SCHEMA, "text")


def _combine_spans_and_redact(
    text: str, crf_spans: Sequence[Span]
) -> tuple[list[tuple], str | None]:
    """Return the combined regex and CRF spans, and the redacted text (``None`` if there are no spans)."""
    pattern_spans = find_pattern_spans(text)
    if not pattern_spans and not crf_spans:
        return [], None
    pattern_mask = np.zeros(len(text), bool)
    for span in pattern_spans:
        pattern_mask[span.start : span.end] = True
    extra_spans = [
        (*span, False)
        for span in crf_spans
        if not pattern_mask[span.start : span.end].any()
    ]
    spans = sorted(
        [*((*span, True) for span in pattern_spans), *extra_spans],
        key=lambda span: span[1],
    )
    replacements = ((start, end, f"[{kind.upper()}]") for kind, start, end, _ in spans)
    return spans, batches.replace_spans(text, replacements)


def _char_shape(char: str) -> str:
    if char.isalpha():
        return "X" if char.isupper() else "x"
    if char.isdigit():
        return "9"
    if char.isspace():
        return " "
    return char if char.isascii() else "~"


def _shape_features(shape: str, cue_word: str) -> list[str]:
    short_shape = _REPEATED_CHAR_RE.sub(r"\1", shape)
    return [
        "shape " + _LONG_LETTER_RUN_RE.sub(r"\1\1\1", shape)[:16],
        "brief " + short_shape[:10],
        "classes "
        + "".join(char_class for char_class in "Xx9@-./_" if char_class in short_shape),
        f"length {len(shape).bit_length()} in {len(short_shape).bit_length()} runs",
        "first " + short_shape[:1],
        "last " + short_shape[-1:],
        "word " + cue_word if cue_word else "any " + short_shape[:10],
    ]


def _featurize_tokens(
    tokens: Tokens, cue_words: Sequence[str]
) -> tuple[np.ndarray, list[list[str]]]:
    """Return each token's type id and each type's features. A type is a distinct (shape, cue word) pair."""
    shapes, shape_ids = batches.dictionary_encode_strings(tokens.shapes)
    cues = ["", *cue_words]
    encoded_cues = pa.array(
        [word.encode("utf-16-le") for word in cues], pa.large_binary()
    )
    cue_ids = pc.index_in(tokens.words, encoded_cues).fill_null(0).to_numpy()
    token_types = pa.array(
        shape_ids.astype(np.int64) * len(cues) + cue_ids
    ).dictionary_encode()
    id_pairs = (
        divmod(packed_id, len(cues)) for packed_id in token_types.dictionary.to_pylist()
    )
    features = [
        _shape_features(shapes[shape_id], cues[cue_id]) for shape_id, cue_id in id_pairs
    ]
    return token_types.indices.to_numpy() + 1, [_shape_features("", ""), *features]


def _encode_features(
    features: Sequence[Sequence[str]], feature_ids: Mapping[str, int]
) -> np.ndarray:
    """Map feature names to ids. Features unseen in training map to id 0, which has zero weight."""
    return np.array(
        [[feature_ids.get(name, 0) for name in names] for names in features]
    )


def _encode_bio_tags(
    tokens: Tokens, annotations: Sequence[Sequence[tuple]], kinds: Sequence[str]
) -> np.ndarray:
    span_starts, kind_ids = np.full((2, len(tokens.starts)), -1)
    for text_index, spans in enumerate(annotations):
        bounds = tokens.text_starts[text_index : text_index + 2]
        for start, end, kind in spans:
            start, end = np.clip([start + bounds[0], end + bounds[0]], *bounds)
            token_slice = slice(
                tokens.ends.searchsorted(start, "right"),
                tokens.starts.searchsorted(end),
            )
            span_starts[token_slice], kind_ids[token_slice] = start, kinds.index(kind)
    is_continuation = (np.roll(span_starts, 1) == span_starts) & (
        np.roll(kind_ids, 1) == kind_ids
    )
    is_continuation[np.cumsum(tokens.line_lengths) - tokens.line_lengths] = False
    return np.where(kind_ids < 0, _OUTSIDE_TAG, 2 * kind_ids + 1 + is_continuation)


def _select_cue_words(tokens: Tokens, tags: np.ndarray) -> list[str]:
    """Select the most frequent words in or near spans, such as titles, to use as lexical features."""
    neighbours = np.unique(np.flatnonzero(tags)[:, None] + CONTEXT_OFFSETS)
    counts = Counter(
        tokens.words.take(
            neighbours[(neighbours >= 0) & (neighbours < len(tags))]
        ).to_pylist()
    )
    return [
        word.decode("utf-16-le")
        for word, n in counts.most_common(MAX_CUE_WORDS)
        if n >= MIN_CUE_COUNT
    ]


def _allowed_transitions(n_kinds: int) -> np.ndarray:
    """Build the mask of valid BIO transitions.

    An inside tag can only follow a begin or inside tag of the same kind. The last row is the start-of-line state.
    """
    prev_tag, next_tag = np.indices((2 * n_kinds + 2, 2 * n_kinds + 1))
    return (
        (next_tag == _OUTSIDE_TAG)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
