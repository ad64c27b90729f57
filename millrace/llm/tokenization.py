"""Tokenization inside Spark tasks, using a ``tokenizers`` definition.

A tokenizer spends most of its time on repeated words. BPE with end-of-word markers discards whitespace
and never merges across it, so each distinct word in a batch is encoded only once. The token ids are
identical to those from encoding the full texts, which is the fallback for all other tokenizers.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Preprocessing for BPE with end-of-word markers: text is lowercased, and each letter run is one pre-token.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Under NFC these letters never compose with a letter or ASCII character, so each can be preprocessed alone.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LEADING_LETTERS_PATTERN = rf"^({_LETTER_PATTERN}+)([[:punct:][:digit:]]*)$"
_SPECIAL_TOKEN_RE = re.compile(r"<\S*[a-z]\S*")
_STRINGS_PER_CALL = 1 << 13


class Encoder:
    """Encodes full texts without adding special tokens, then appends ``end_id`` to each."""

    def __init__(
        self, definition: str, end_id: int, literal_special_tokens: bool = False
    ):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._end_id = end_id
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = literal_special_tokens
        self.by_word = _can_split_on_whitespace(tokenizer)
        letters = (
            re.findall(_LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
            if self.by_word
            else []
        )
        self._prepared = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter.lower())[0][0]
            for letter in letters
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word:
            encoded = _encode_deduplicated(texts, self._words)
        else:
            encoded = _concat_token_ids(self._each([text.as_py()]) for text in texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids
        )

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, reusing the same encoded letter run for ``Word``, ``word,`` and ``word.``."""
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(words, _LEADING_LETTERS_PATTERN, r"\1 \2")
        )
        was_split = pc.not_equal(pc.find_substring(normalized, " "), -1)
        return _encode_deduplicated(
            pc.if_else(was_split, normalized, words), self._parts
        )

    def _parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode letter runs directly with the tokenizer's model, and other parts with the full pipeline."""
        is_alpha = pc.match_substring_regex(parts, f"^{_LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        encoded = _concat_token_ids(
            encode(strings[start : start + _STRINGS_PER_CALL].to_pylist())
            for strings, encode in (
                (parts.filter(~is_alpha), self._each),
                (parts.filter(is_alpha), self._runs),
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        return encoded.take(is_alpha.argsort(kind="stable").argsort(kind="stable"))

    def _runs(self, letter_runs: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        pre_tokens = " ".join(letter_runs).translate(self._prepared)
        return [
            [token.id for token in tokenize(pre_token)]
            for pre_token in pre_tokens.split(" ")
        ]

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _can_split_on_whitespace(tokenizer: Tokenizer) -> bool:
    def get_steps(stage: object, key: str) -> list | None:
        return json.loads(stage.__getstate__()).get(key) if stage is not None else None

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers") == _PRE_TOKENIZERS
        and all(_SPECIAL_TOKEN_RE.fullmatch(token.content) for token in added_tokens)
    )


def _encode_deduplicated(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split on ASCII whitespace, ``encode`` each distinct part once, and concatenate the ids for each text."""
    parts = pc.ascii_split_whitespace(texts)
    dict_array = parts.flatten().dictionary_encode()
    encoded_parts = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        encoded_parts.offsets.take(parts.offsets), encoded_parts.values
    )


def _concat_token_ids(batches: Iterable[list[list[int]]]) -> pa.ListArray:
    lengths = [np.zeros(1, np.int32)]
    ids = [np.zeros(0, np.int32)]
    for batch in batches:
        lengths.append(np.fromiter(map(len, batch), np.int32))
        ids.append(np.fromiter(chain.from_iterable(batch), np.int32))
    return pa.ListArray.from_arrays(
        np.concatenate(lengths).cumsum(dtype=np.int32), np.concatenate(ids)
    )
