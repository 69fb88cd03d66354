"""Encode text with a ``tokenizers`` definition, matching the token ids that library produces for whole texts."""

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import buffers, from_buffers, sizes_to_offsets
from tillhouse.llm.words import WordEncoder, to_python_list, split_words

Encoder = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

# Normalizers and pre-tokenizers used by lowercase BPE vocabularies with end-of-word suffixes.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))


def make_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON. It returns a flat array of token ids and each text's offset into it.

    No special tokens are added, and any configured truncation or padding is disabled.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(json.loads(tokenizer_json)):
        return _PerWordEncoder(tokenizer)

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<i4"), sizes_to_offsets(
            np.array([len(x) for x in id_lists])
        )

    return encode


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRETOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token.isprintable()
            and not token.isalpha()
            and not set(token) & set(" " + _PUNCTUATION)
            for token in added_tokens
        )
    )


class _PerWordEncoder:
    """Encodes each distinct word once. The tokenizer must drop whitespace and never merge punctuation with a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = WordEncoder(self._encode_new)
        letters = (letter for letter in map(chr, range(256)) if letter.isalpha())
        self._byte_spelling = {
            ord(x): tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters
        }

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_separate_punctuation(texts))
        is_latin = pc.match_substring_regex(words.vocabulary, _LATIN_WORD_PATTERN)
        normalized_vocabulary = pc.if_else(
            is_latin, pc.utf8_lower(words.vocabulary), words.vocabulary
        )
        return self._words(words._replace(vocabulary=normalized_vocabulary))

    def _encode_new(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode new words. Lowercase Latin words are already normalized and split, so go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, is_latin in zip(
            to_python_list(words),
            to_python_list(pc.match_substring_regex(words, _LATIN_WORD_PATTERN)),
        ):
            if is_latin:
                ids += [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else word.translate(self._byte_spelling)
                    )
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return from_buffers(
            np.array(ids, "<i4").tobytes(), 4 * np.array(offsets), pa.binary()
        )


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a Latin letter and trailing punctuation to reduce the number of distinct words."""
    data, offsets = buffers(texts)
    positions = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 2
    )
    lead_bytes = data[positions - 2]
    prev_lower = data[positions - 1] | 0x20
    # Every UTF-8 character with lead byte 0xC3 is a letter, except the multiplication and division signs.
    positions = positions[
        (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
        | (lead_bytes == 0xC3) & (prev_lower != 0xB7)
    ]
    return from_buffers(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
        pa.string(),
    )
