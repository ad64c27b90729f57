"""A weighted lexicon of abusive terms, learned from labelled documents or supplied by the caller."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.columns import logistic
from millrace.llm.levenshtein import MAX_TERM_LENGTH, TermTrie
from millrace.storage.scratch import materialize, materialize_with_metrics

MAX_TERMS = 2000
MAX_ALLOWLIST_WORDS = 100_000

# Characters used inside words to evade filters, mapped to their normalized form.
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasi*"))

# Priors: one word in 5,000 is abusive, and 95 percent of documents containing such a word are toxic.
# _MISSPELLING_PRECISION gives the corresponding rates for words at edit distance 1 and 2.
_PRIOR_ODDS = 2e-4
_TERM_PRECISION = 0.95
_MISSPELLING_PRECISION = (0.95, 0.85)
_MIN_LENGTH_FOR_EDITS = (4, 8)
_MIN_WEIGHT = 0.1


class TokenizedTexts(NamedTuple):
    """A tokenized batch of texts. ``firsts`` holds each text's first word index, then the total word count."""

    vocabulary: list[str]
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


class WordSplitter:
    """Tokenizes texts into lowercase words containing a letter, normalized with :data:`LEETSPEAK_MAP`."""

    def __init__(self):
        self._plain = batches.build_character_table(
            lambda char: LEETSPEAK_MAP.get(char, char.lower()[0])
        )
        self._kinds = batches.build_character_table(_classify_char)

    def split(self, texts: Sequence[str]) -> TokenizedTexts:
        codes, offsets = batches.code_points(texts)
        char_classes = self._kinds[codes]
        is_letter = char_classes == ord("a")
        in_word = is_letter | (char_classes == ord("9"))
        in_word[1:-1] |= (char_classes[1:-1] == ord("*")) & in_word[:-2] & in_word[2:]
        starts, ends = batches.find_runs(in_word)
        has_letter = np.logical_or.reduceat(is_letter, starts)
        starts = starts[has_letter]
        ends = ends[has_letter]
        vocabulary, ids = batches.dictionary_encode_strings(
            batches.substrings(self._plain[codes], starts, ends)
        )
        first_word_idx = starts.searchsorted(offsets)
        text_offsets = np.repeat(offsets[:-1], np.diff(first_word_idx))
        return TokenizedTexts(
            vocabulary, ids, starts - text_offsets, ends - text_offsets, first_word_idx
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1.

    ``trust`` holds each term's weight multipliers for matches at edit distance 1 and 2. Words in the
    ``harmless`` allowlist are never treated as misspellings.
    """

    weights: Mapping[str, float]
    trust: Mapping[str, tuple[float, ...]]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Iterable[str], harmless: Iterable[str] = ()) -> "Lexicon":
        """Build a lexicon that assigns weight 1 to each word in ``terms``."""
        splitter = WordSplitter()
        terms, harmless = (
            splitter.split(list(words)).vocabulary for words in (terms, harmless)
        )
        multipliers = {
            term: _MISSPELLING_PRECISION[: _max_edits_for_term(term)] for term in terms
        }
        return cls(dict.fromkeys(terms, 1.0), multipliers, frozenset(harmless))

    def match(self, words: Sequence[str]) -> dict[int, tuple[float, str, int]]:
        """Return the weight, term and edit distance of each word's best match, keyed by word index."""
        best_matches: dict[int, tuple[float, str, int]] = {}
        trie = TermTrie({term: len(self.trust[term]) for term in self.weights})
        for i, term, distance in trie.search(words):
            weight = self.weights[term] * (1, *self.trust[term])[distance]
            if weight >= _MIN_WEIGHT and not (distance and words[i] in self.harmless):
                best_matches[i] = max(best_matches.get(i, ()), (weight, term, distance))
        return best_matches


class LearnedLexicon(NamedTuple):
    """A lexicon and its leave-one-out variants, which omit one clean or one toxic document per term.

    The variants are used to score training documents as if they were unseen.
    """

    whole: Lexicon
    without_clean: Lexicon
    without_toxic: Lexicon


def learn_lexicon(examples: DataFrame, max_terms: int = MAX_TERMS) -> LearnedLexicon:
    """Learn up to ``max_terms`` words in ``text`` that best predict ``label`` 1.

    A term's weight is the posterior probability that it is abusive, given its toxic and clean document
    frequencies. Fuzzy matches are discounted by how often similar words occur in clean documents.
    """
    partial_counts = examples.select("text", "label").mapInArrow(
        partial(_count_document_frequencies, WordSplitter()),
        "word string, toxic bigint, clean bigint",
    )
    agg_exprs = {"toxic": F.sum("toxic"), "clean": F.sum("clean")}
    aggregated_df = partial_counts.groupBy("word").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    counts_df, totals = materialize_with_metrics(aggregated_df, **agg_exprs)
    if not (totals["toxic"] and totals["clean"]):
        return LearnedLexicon(*[Lexicon({}, {})] * 3)
    base_rate = min(
        totals["toxic"] / (totals["toxic"] + totals["clean"]), _TERM_PRECISION
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = [
        _log_odds(*pair, base_rate)
        for pair in (
            (toxic, clean),
            (toxic, F.greatest(clean - 1, F.lit(0))),
            (toxic - 1, clean),
        )
    ]
    terms = (
        counts_df.where(
            (logistic(log_odds[1]) >= _MIN_WEIGHT)
            & (F.length("word") <= MAX_TERM_LENGTH)
        )
        .orderBy(log_odds[0].desc(), "word")
        .select("word", *map(logistic, log_odds))
        .take(max_terms)
    )
    weight_variants = [{term.word: term[i] for term in terms} for i in (1, 2, 3)]
    lexicon = _with_misspellings(weight_variants[0], counts_df, base_rate)
    return LearnedLexicon(
        *(replace(lexicon, weights=weights) for weights in weight_variants)
    )


def _log_odds(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Compute the log odds that a word is abusive, given its document frequencies."""
    toxic_log_ratio = math.log(_TERM_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - base_rate) / (1 - _TERM_PRECISION))
    return (
        math.log(_PRIOR_ODDS)
        + toxic_count * toxic_log_ratio
        - clean_count * clean_log_ratio
    )


def _with_misspellings(
    weights: Mapping[str, float], counts_df: DataFrame, base_rate: float
) -> Lexicon:
    """Fuzzy match the training vocabulary against the terms to learn weight multipliers and an allowlist."""
    trie = TermTrie({term: _max_edits_for_term(term) for term in weights})
    matches = batches.map_texts(
        partial(_find_fuzzy_matches, trie),
        "array<struct<term: string, edits: int>>",
        "word",
    )
    matches_df = materialize(counts_df.select("*", F.inline(matches)))
    is_harmless = F.col("clean") >= F.greatest(F.col("toxic"), F.lit(2))
    allowlist_df = (
        matches_df.where(is_harmless)
        .select("word", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "word")
    )
    allowlist = frozenset(row.word for row in allowlist_df.take(MAX_ALLOWLIST_WORDS))
    misspelling_rows = (
        matches_df.where(~is_harmless)
        .groupBy("term", "edits")
        .sum("toxic", "clean")
        .collect()
    )
    misspelling_counts = {
        (term, edits): (toxic, clean) for term, edits, toxic, clean in misspelling_rows
    }

    def estimate_multipliers(term: str) -> Iterator[float]:
        for edits, prior in enumerate(
            _MISSPELLING_PRECISION[: _max_edits_for_term(term)], start=1
        ):
            toxic, clean = misspelling_counts.get((term, edits), (0, 0))
            adjusted_precision = max(
                (toxic + prior) / (toxic + clean + 1) - base_rate, 0
            ) / (1 - base_rate)
            if adjusted_precision**2 * weights[term] < _MIN_WEIGHT:
                return
            yield adjusted_precision**2

    return Lexicon(
        weights,
        {term: tuple(estimate_multipliers(term)) for term in weights},
        allowlist,
    )


def _find_fuzzy_matches(
    trie: TermTrie, words: Sequence[str]
) -> list[list[tuple[str, int]]]:
    """Return each word's matching terms and edit distances, or an empty list if it is itself a term."""
    matches_by_word: list[list[tuple[str, int]]] = [[] for _ in words]
    for i, term, distance in trie.search(words):
        matches_by_word[i].append((term, distance))
    return [
        matches if all(distance for _, distance in matches) else []
        for matches in matches_by_word
    ]


def _count_document_frequencies(
    splitter: WordSplitter, examples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean documents that contain each word."""
    for batch in examples:
        for chunk in batches.slice_by_bytes(batch["text"], 2 * batches.SLICE_BYTES):
            words = splitter.split(batch["text"][chunk].to_pylist())
            counts = np.zeros((2, len(words.vocabulary)), np.int64)
            for label, (start, end) in zip(
                batch["label"][chunk].to_pylist(), pairwise(words.firsts)
            ):
                # NumPy increments duplicate indices only once, so each word counts once per document.
                counts[label, words.ids[start:end]] += 1
            vocabulary = pa.array(words.vocabulary, pa.string())
            yield pa.record_batch(
                {"word": vocabulary, "toxic": counts[1], "clean": counts[0]}
            )


def _max_edits_for_term(term: str) -> int:
    return sum(len(term) >= min_length for min_length in _MIN_LENGTH_FOR_EDITS)


def _classify_char(char: str) -> str:
    if char.isalnum():
        return "a" if char.isalpha() else "9"
    return "*" if char in LEETSPEAK_MAP else " "
