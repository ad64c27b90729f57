"""Toxicity scoring based on fuzzy matches of abusive terms, weighted by context.

Levenshtein automata match every word against the lexicon's trie. A window around each match determines
whether the term is quoted, reported or directed at the reader. A small logistic model converts a text's
weighted matches into a score. Scoring takes one pass over the corpus without a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import SLICE_BYTES, map_texts
from millrace.llm.columns import (
    logistic,
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from millrace.llm.labels import bounded_sample
from millrace.llm.lexicon import MAX_TERMS, Lexicon, WordSplitter, learn_lexicon
from millrace.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.5
MAX_EXAMPLES = 50_000

# Term weight multipliers for each context. A reported quotation gets both discounts.
QUOTED, REPORTED, ADDRESSED = 0.3, 0.3, 2.0
QUOTE_WINDOW_CHARS = 160
CUE_WINDOW_CHARS = 40
PASSAGE_WORDS = 100

_OPEN_QUOTE_RE = re.compile(r'(?:(?<!\w)"(?!\s)|(?<![\w.,!?])“|[„«])[^"“”»]*$')
_CLOSE_QUOTE_RE = re.compile(r'["“”»]')
_REPORTED_SPEECH_RE = re.compile(
    r"\b(?:said|says|wrote|writes|shouted|called|calling|quoted?|the (?:word|term|insult|slur)s?"
    r"|sagte|nannte|a dit|dijo)\b",
    re.IGNORECASE,
)
_DIRECT_ADDRESS_RE = re.compile(
    r"\b(?:you|your|yourself|du bist|tu es|vous êtes|eres una?)\b", re.IGNORECASE
)

_EVIDENCE_SCHEMA = (
    "matches array<struct<start: int, end: int, term: string, edits: int, context: string, weight: double>>,"
    " features array<double>"
)
# Default intercept and coefficients for total weight, densest passage and average passage. With these,
# two nearby terms classify a text as toxic, but a single term does not.
_PRIOR_COEFFICIENTS = (-6.0, 2.0, 3.0, 1.5)
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Train with :meth:`fit`, or pass a custom ``Lexicon`` and use the default coefficients."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Learn the lexicon and coefficients from at most ``max_examples`` of the ``training_labels``.

        Duplicate ids, exact duplicates and most near-duplicates count once; otherwise every word of a
        heavily duplicated toxic text would look abusive. Unless there are both toxic and clean examples,
        the lexicon is empty and no text is rejected.
        """
        sampled_labels = F.broadcast(
            bounded_sample(labels.select("doc_id", "label"), "doc_id", max_examples)
        )
        labeled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        min_text = F.min("text").alias("text")
        deduplicated = labeled.groupBy("doc_id", "label").agg(min_text)
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                deduplicated.groupBy(_minhash_sketch().alias("sketch"), "label").agg(
                    min_text
                )
            )
            lexicons = learn_lexicon(examples, max_terms)
            if not lexicons.whole.weights:
                return cls(lexicons.whole)
            clean, toxic = (
                examples.where(F.col("label") == label).select(
                    _extract_evidence(lexicon)["features"], "label"
                )
                for label, lexicon in enumerate(
                    [lexicons.without_clean, lexicons.without_toxic]
                )
            )
            features, targets = map(
                np.array, zip(*sorted(clean.union(toxic).collect()))
            )
        return cls(lexicons.whole, _calibrate(features, targets))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and the contributing ``matches``, with their code point ranges.

        Null and empty texts have no matches and get the lowest score. Long texts are never truncated.
        If several terms match a word equally well, the alphabetically last one is reported. Every row is
        scored, including duplicates. Existing ``score`` and ``matches`` columns are replaced, and all
        other columns are preserved.
        """
        evidence = _extract_evidence(self.lexicon)
        return with_struct_fields(
            docs, evidence, score=self._score, matches=lambda struct: struct["matches"]
        )

    def remove_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep documents scoring below ``threshold``, with columns unchanged. Empty input produces empty output."""
        score_col = unique_column_name(docs, "score")
        scored = with_struct_fields(
            docs, _extract_evidence(self.lexicon), **{score_col: self._score}
        )
        return scored.where(F.col(score_col) < threshold).drop(score_col)

    def _score(self, evidence: Column) -> Column:
        intercept, *weights = self.coefficients
        weighted_features = (
            evidence["features"][i] * weight for i, weight in enumerate(weights)
        )
        return logistic(intercept + sum(weighted_features))


def classify_context(text: str, start: int, end: int) -> tuple[str, float]:
    """Return the context label and weight multiplier for ``text[start:end]``, considering only its line."""
    _, line_feed, before = text[max(start - QUOTE_WINDOW_CHARS, 0) : start].rpartition(
        "\n"
    )
    after = text[end : end + QUOTE_WINDOW_CHARS].partition("\n")[0]
    if (open_quote := _OPEN_QUOTE_RE.search(before)) and (
        close_quote := _CLOSE_QUOTE_RE.search(after)
    ):
        surrounding_text = _cue_window(
            before[: open_quote.start()], after[close_quote.end() :]
        )
        return "quoted", QUOTED * (
            REPORTED if _REPORTED_SPEECH_RE.search(surrounding_text) else 1
        )
    if before.startswith("> ") and (line_feed or start == len(before)):
        return "quoted", QUOTED
    if _REPORTED_SPEECH_RE.search(_cue_window(before, "")):
        return "reported", REPORTED
    if _DIRECT_ADDRESS_RE.search(_cue_window(before, after)):
        return "addressed", ADDRESSED
    return "plain", 1.0


def _cue_window(before: str, after: str) -> str:
    return f"{before[-CUE_WINDOW_CHARS:]} {after[:CUE_WINDOW_CHARS]}"


def _minhash_sketch() -> Column:
    """Return the three smallest hashes among a text and its long words. Near-duplicates usually share them."""
    long_words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}{8,}+"), 0))
    hashes = F.sort_array(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.slice(F.array_append(hashes, F.xxhash64("text")), 1, 3)


def _extract_evidence(lexicon: Lexicon) -> Column:
    return map_texts(
        partial(_extract_evidence_batch, lexicon, WordSplitter()),
        _EVIDENCE_SCHEMA,
        "text",
        slice_bytes=2 * SLICE_BYTES,
    )


def _extract_evidence_batch(
    lexicon: Lexicon, splitter: WordSplitter, texts: Sequence[str]
) -> list[tuple]:
    words = splitter.split(texts)
    vocab_matches = lexicon.match(words.vocabulary)
    match_positions = np.flatnonzero(np.isin(words.ids, list(vocab_matches)))
    positions_by_text = np.split(
        match_positions, match_positions.searchsorted(words.firsts[1:])
    )
    evidence = []
    for text, num_words, indices in zip(
        texts, np.diff(words.firsts), positions_by_text
    ):
        matches = []
        for word_id, start, end in zip(
            words.ids[indices],
            words.starts[indices].tolist(),
            words.ends[indices].tolist(),
        ):
            weight, term, edits = vocab_matches[word_id]
            context, multiplier = classify_context(text, start, end)
            matches.append((start, end, term, edits, context, weight * multiplier))
        evidence.append(
            (
                matches,
                _compute_features(indices, [match[-1] for match in matches], num_words),
            )
        )
    return evidence


def _compute_features(
    positions: np.ndarray, weights: Sequence[float], num_words: int
) -> list[float]:
    """Return the log-scaled match weights of the full text, its densest passage and an average passage."""
    if not weights:
        return [0.0, 0.0, 0.0]
    cumulative = np.cumsum([0, *weights])
    max_passage_weight = (
        cumulative[positions.searchsorted(positions + PASSAGE_WORDS)] - cumulative[:-1]
    ).max()
    return np.log1p(
        [
            cumulative[-1],
            max_passage_weight,
            cumulative[-1] / max(num_words / PASSAGE_WORDS, 1),
        ]
    ).tolist()


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, regularized toward the prior, with non-negative weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    lower_bounds = np.array([-np.inf, 0, 0, 0])
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + _PRIOR_STRENGTH * np.eye(len(prior))
        free = (coefficients > lower_bounds) | (gradient < 0)
        step = np.linalg.solve(hessian[np.ix_(free, free)], gradient[free])
        coefficients[free] = np.maximum(
            coefficients[free] - step / max(np.abs(step).max(), 1), lower_bounds[free]
        )
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
