"""Dictionary encoding of words, so that each distinct word is processed once per batch instead of per occurrence."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    as_strings,
    buffers,
    from_buffers,
    sizes_to_offsets,
    iter_text_slices,
)

REMEMBERED_BYTES = 6 << 20
NEW_WORD_BYTES = 1 << 16

_WORD_BYTES = set((string.ascii_letters + string.digits).encode()) | set(
    range(128, 256)
)
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_MAX_CACHED_CHARACTERS = 1 << 16

_normalization_cache: dict[int, int] = {}


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(words: pa.StringArray, offsets: np.ndarray) -> EncodedWords:
    """Dictionary-encode the flattened words of a batch of texts."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_to_word_lists(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for empty or whitespace-only texts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, pa.string()), trimmed)
    )


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    lists = split_to_word_lists(texts)
    return dictionary_encode_words(
        lists.flatten(),
        sizes_to_offsets(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()),
    )


def normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts and replace every character except letters, combining marks and digits with a space."""
    data, offsets = buffers(as_strings(texts))
    if data.max(initial=0) >= 128:
        data, offsets = _normalize_non_ascii(data, offsets)
    return from_buffers(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), offsets, pa.string()
    )


def _normalize_non_ascii(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize runs of non-ASCII characters for ``normalize_texts``. Each distinct run is translated once."""
    is_non_ascii = data >= 128
    is_boundary = np.diff(is_non_ascii, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = from_buffers(data, boundaries, pa.string())
    non_ascii_runs = np.flatnonzero(is_non_ascii[boundaries[:-1]])
    encoded = runs.take(non_ascii_runs).dictionary_encode()
    joined = b"\n".join(to_python_list(encoded.dictionary.cast(pa.binary()))).decode(
        errors="replace"
    )
    normalized = pa.array(
        joined.translate(_get_translation_table(joined)).split("\n"), pa.string()
    )
    take_indices = np.arange(len(runs))
    take_indices[non_ascii_runs] = len(runs) + encoded.indices.to_numpy()
    data, new_offsets = buffers(pa.concat_arrays([runs, normalized]).take(take_indices))
    return data, new_offsets[np.searchsorted(boundaries, offsets)]


def _get_translation_table(text: str) -> dict[int, int]:
    """Return a translation table covering ``text``. It is cached, as Arrow takes milliseconds to compile a regex."""
    table = (
        _normalization_cache
        if len(_normalization_cache) < _MAX_CACHED_CHARACTERS
        else {}
    )
    if uncached := "".join(
        character for character in set(text) if ord(character) not in table
    ):
        table.update(
            str.maketrans(
                uncached,
                pc.replace_substring_regex(
                    pc.utf8_lower(uncached), _NON_ASCII_SEPARATOR_PATTERN, " "
                ).as_py(),
            )
        )
    return table


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, avoiding the Arrow scalar that ``to_pylist`` creates per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hashes(values: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordEncoder:
    """Encodes texts as token ids word by word, with a bounded word cache shared across batches."""

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.BinaryArray]):
        """``encode_words`` must return each word's token ids as little-endian 32-bit integers."""
        self._encode_new = encode_words
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        merged = pa.concat_arrays([self._known, words.vocabulary]).dictionary_encode()
        new_ids = (
            self._encode_new(batch)
            for _, batch in iter_text_slices(
                merged.dictionary[len(self._known) :], NEW_WORD_BYTES
            )
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        data, offsets = buffers(
            ids.take(merged.indices[len(self._known) :]).take(words.codes)
        )
        # Cache the words seen first, since they tend to be the most frequent.
        cache_size = (
            np.searchsorted(buffers(merged.dictionary)[1], REMEMBERED_BYTES, "right")
            - 1
        )
        self._known, self._ids = merged.dictionary[:cache_size], ids[:cache_size]
        return data.view("<i4"), offsets[words.offsets] // 4
