"""Format conversations as training text, preventing control token injection from message content.

Each rendered conversation is parsed back and compared with its input. Turns that fail this round trip
are retried at a higher escape level, so ordinary text is never altered::

    conversation = { turn_start role role_end content turn_end separator }

Rendered roles and contents contain no control tokens, and ``&#N;`` in them encodes code point N.
"""

import hashlib
import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.columns import valid_utf8_text
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ranking import number_rows
from millrace.storage.scratch import materialize_with_count

TURNS_PER_PART = 1000

_NUMERIC_CHAR_REF_RE = re.compile(r"&#([0-9]{1,7});")
_ESCAPE_LEVELS = 4
_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start: int, end: int>>,"
    " escaped_turns int"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, escaped_turns bigint"
)


class Turn(NamedTuple):
    """A parsed turn: the unescaped role and text, and the content's offsets in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus additional ``reserved`` tokens that must not appear unescaped in content."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")

    def __post_init__(self):
        if not all((self.role_end, *self.controls)):
            raise ValueError("only the separator of a template may be empty")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Render turns losslessly and return the text, its parsed turns and the escaped turn count."""
        escape_levels = [0] * len(turns)
        for _ in range(_ESCAPE_LEVELS):
            rendered_turns = [
                self._piece(*turn, level) for turn, level in zip(turns, escape_levels)
            ]
            rendered = "".join(rendered_turns)
            if (parsed := self._round_trip(rendered, turns)) is not None:
                return rendered, parsed, sum(map(bool, escape_levels))
            for i, (rendered_turn, turn) in enumerate(zip(rendered_turns, turns)):
                escape_levels[i] += self._round_trip(rendered_turn, [turn]) is None
        raise ChatSyntaxError("no escaping lets this template carry the conversation")

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(rendered):
            role_start = _consume_marker(rendered, pos, self.turn_start)
            role, role_end = self._field(rendered, role_start, self.role_end)
            start = role_end + len(self.role_end)
            text, end = self._field(rendered, start, self.turn_end)
            pos = _consume_marker(rendered, end, self.turn_end + self.separator)
            turns.append(Turn(role, text, start, end))
        return turns

    def _field(self, rendered: str, start: int, terminator: str) -> tuple[str, int]:
        end = rendered.find(terminator, start)
        field = rendered[start:end]
        if end < 0 or any(token in field for token in self.controls):
            raise ChatSyntaxError(
                f"the field at {start} is not closed by {terminator!r}"
            )
        return unescape(field), end

    def _round_trip(
        self, rendered: str, turns: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        try:
            parsed = self.parse(rendered)
        except ChatSyntaxError:
            return None
        return parsed if [turn[:2] for turn in parsed] == list(turns) else None

    def _piece(self, role: str, text: str, level: int) -> str:
        role = _escape(role, (*self.controls, self.role_end), level)
        text = _escape(text, self.controls, level)
        return f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.separator}"


CHATML = ChatTemplate()


def unescape(field: str) -> str:
    return _NUMERIC_CHAR_REF_RE.sub(
        lambda match: chr(min(int(match[1]), sys.maxunicode)), field
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (code point offsets of the content of
    ``trained_roles``), ``escaped_turns`` and ``is_whole``. A conversation with more than ``turns_per_part``
    turns is split across tasks into parts numbered from 0, which concatenate to the full rendered text.

    Each row is one turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then role and
    text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Text is never truncated, and empty input produces empty output.
    """
    role = valid_utf8_text("role").alias("role")
    text = valid_utf8_text().alias("text")
    keyed_df = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("key"),
        F.struct(F.isnull("turn").alias("no_turn"), "turn", role, text).alias("row"),
    )
    turn_counts = keyed_df.groupBy("key").agg(F.count("*").alias("key_rows"))
    long_keys, long_key_count = materialize_with_count(
        turn_counts.where(F.col("key_rows") > turns_per_part)
    )

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        parts = df.groupBy("key", "part").agg(
            F.sort_array(F.collect_list("row")).alias("rows")
        )
        inputs = parts.select("key.id", "part", "rows.role", "rows.text")
        formatted = _map_rows(
            inputs,
            partial(_render_parts, template, frozenset(trained_roles)),
            _FORMATTED_SCHEMA,
        )
        return formatted.withColumn("is_whole", F.lit(is_whole))

    if not long_key_count:
        return format_parts(keyed_df.withColumn("part", F.lit(0)), True)
    short_df, long_df = (
        size_aware_lookup_join(keyed_df, long_keys, ["key"], how, long_keys)
        for how in ("left_anti", "left_semi")
    )
    # Break ties on the input partition ID so that even duplicate rows can be split across partitions.
    long_df = long_df.withColumn("origin", F.spark_partition_id())
    numbered_df = number_rows(long_df, "key", ["row", "origin"], "position")
    split_df = numbered_df.withColumn(
        "part", F.floor(F.col("position") / turns_per_part)
    )
    return format_parts(short_df.withColumn("part", F.lit(0)), True).union(
        format_parts(split_df, False)
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute one row of digests per conversation from the output of :func:`format_conversations`.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is sequential, so
    the parts of a long conversation are streamed through one task, with only a few in memory at a time.
    """
    sorted_parts = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    input_cols = (
        "conv_id",
        "formatted",
        "loss_spans.start",
        "loss_spans.end",
        "escaped_turns",
    )
    single_part_digests, multipart_digests = (
        _map_rows(
            parts.select(*input_cols), partial(_digest_parts, template), _DIGEST_SCHEMA
        )
        for parts in (formatted.where("is_whole"), sorted_parts)
    )
    return single_part_digests.union(multipart_digests)


def _escape(field: str, control_tokens: Sequence[str], level: int) -> str:
    """Escape control tokens at level 1, also ``&`` at 2, and any character that could start a token at 3."""
    if not level:
        return field
    targets = [*control_tokens, *(["&"] if level > 1 else [])]
    pattern = "|".join(
        re.escape(target[0] if level > 2 else target) for target in targets
    )
    return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", field)


def _consume_marker(rendered: str, pos: int, marker: str) -> int:
    if not rendered.startswith(marker, pos):
        raise ChatSyntaxError(f"expected {marker!r} at {pos}")
    return pos + len(marker)


def _render_parts(
    template: ChatTemplate, trained: Collection[str], parts: Iterable[tuple]
) -> Iterator[tuple]:
    for conv_id, part, roles, texts in parts:
        rendered, turns, escaped_count = template.render(list(zip(roles, texts)))
        loss_spans = [(turn.start, turn.end) for turn in turns if turn.role in trained]
        yield conv_id, part, rendered, loss_spans, escaped_count


def _digest_parts(template: ChatTemplate, parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = escaped_turns = 0
        for _, rendered, starts, ends, escaped_count in conv_parts:
            turns = template.parse(rendered)
            loss_text = "".join(
                unescape(rendered[start:end]) for start, end in zip(starts, ends)
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(rendered)
            escaped_turns += escaped_count
        digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield conv_id, n_turns, *digests, formatted_chars, escaped_turns


def _map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, converting them in small batches."""
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(values.to_pylist() for values in columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, spark_schema)
