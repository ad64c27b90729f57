"""Per-document statistics computed with Spark built-in functions, without a shuffle."""

from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName
from millrace.llm.columns import WORD_PATTERN, bind, text_or_empty, with_struct_fields

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# A window's hash and its position in the text are packed into one 64-bit integer, which is cheap to sort.
_POSITION_BITS = 31


def with_statistics(docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add the following count columns, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``n_stutters`` (words equal to the previous word);
    - ``word_chars`` and its subsets ``n_symbols``, ``n_letters`` and ``n_capitals``, in code points;
    - ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.

    Texts are never truncated. Existing columns with these names are replaced.
    """
    text = text_or_empty(text)

    def compute_counts(words: Column, lines: Column, remaining_chars: Column) -> Column:
        def count_chars_not_in(character_class: str) -> Column:
            return F.length(
                F.regexp_replace(remaining_chars, f"[{character_class}]+", "")
            )

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "word_chars": word_chars,
            "n_symbols": count_chars_not_in(f"^{SYMBOLS}"),
            "n_letters": word_chars - count_chars_not_in(r"\p{L}\p{M}\s"),
            "n_capitals": count_chars_not_in(r"\P{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    fields = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Prose is mostly lowercase letters and spaces, so removing them leaves few characters to classify.
        "unusual": F.regexp_replace(text, r"[\p{Ll} ]+", ""),
    }
    parsed = F.struct(*(field.alias(name) for name, field in fields.items()))
    return with_struct_fields(
        docs,
        bind(parsed, lambda bound: compute_counts(*(bound[name] for name in fields))),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Hashes filter out most windows. The rest are compared by their text, so hash collisions are never counted.
    """

    def get_window_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window_words(start)).alias("window"),
            start.alias("start"),
        )

    def count_repeats(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        repeated = _filter_to_duplicates(
            F.transform(_colliding_positions(hashes), build_window),
            itemgetter("window"),
        )
        return F.when(all_distinct, 0).otherwise(
            bind(F.sort_array(repeated["start"]), _count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window_words(start)))
    return F.when(F.size(words) > WINDOW_WORDS, bind(hashes, count_repeats)).otherwise(
        0
    )


def _colliding_positions(hashes: Column) -> Column:
    """Return the positions of hashes whose high bits match those of another hash."""
    mask = (1 << _POSITION_BITS) - 1
    packed = F.transform(hashes, lambda value, i: value.bitwiseAND(~mask) + i)
    collisions = _filter_to_duplicates(packed, lambda value: value.bitwiseAND(~mask))
    return F.transform(collisions, lambda value: value.bitwiseAND(mask).cast("int"))


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the entries and keep those with the same ``key`` as an adjacent entry."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind(F.sort_array(entries), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
