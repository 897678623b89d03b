"""Batch tokenization that encodes each distinct word only once.

The byte-level pre-tokenizer always splits at the start of whitespace, after a single newline, and
between a letter and a punctuation mark. If no other tokenizer component crosses those boundaries,
a text's token ids are the concatenated ids of its words. Other tokenizers encode whole texts.
"""

import re
import string
import sys
from array import array
from codecs import charmap_decode
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from tradesift.llm.kernels.arrays import to_binary_array, counts_to_offsets, spans

# Limits for the per-worker token id cache: number of words and bytes per word.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# Punctuation, excluding the brackets and separators used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>[]|_")

# Latin, Greek and Cyrillic letters, which are stable across the Unicode versions in use.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Words the pre-tokenizer would not split, which can be passed directly to the model.
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class Encoder:
    """Batch encoder for one tokenizer. ``dtype`` is the narrowest type that holds every id.

    The lookup tables are indexed by a character's last two bytes. ``ends_space`` flags possible
    whitespace, and ``ends_letter`` flags characters guaranteed to be letters.
    """

    dtype: np.dtype
    by_word: bool
    ends_space: np.ndarray
    ends_letter: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, max_extra_id: int = 0) -> "Encoder":
        """Create an encoder that produces exactly the same ids as ``tokenizer``."""
        dtype = np.min_scalar_type(max(*tokenizer.get_vocab().values(), max_extra_id))
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        spaces = characters[np.char.isspace(characters)]
        return cls(
            dtype,
            _supports_per_word_encoding(tokenizer),
            _build_utf8_suffix_table(spaces),
            _build_utf8_suffix_table(_LETTERS),
        )

    def encode(
        self, texts: list[bytes], tokenizer: Tokenizer, cache: dict[bytes, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text.

        ``cache`` stores the ids of a bounded number of words across calls.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(False).tolist(), tokenizer, cache
        )

        word_indices = words.indices.to_numpy().astype(np.int64)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        counts = lengths.take(word_indices)
        ids = np.frombuffer(b"".join(encoded), self.dtype)
        ids = ids.take(spans(counts_to_offsets(lengths).take(word_indices), counts))
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(split_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are guaranteed to be token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            inner = data[2:-1]
            spaces = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 2
            spaces = spaces[~self.ends_space[data[spaces - 2], data[spaces - 1]]]
            newlines = spaces[data[spaces] == ord("\n")]
            punctuation = (
                np.flatnonzero(_build_utf8_suffix_table(_PUNCTUATION)[0].take(inner))
                + 2
            )
            is_boundary[spaces] = True
            is_boundary[punctuation] = self.ends_letter[
                data[punctuation - 2], data[punctuation - 1]
            ]
            is_boundary[newlines + 1] = self.ends_letter[
                data[newlines], data[newlines + 1]
            ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, words: list[bytes], tokenizer: Tokenizer, cache: dict[bytes, bytes]
    ) -> list[bytes]:
        encoded = list(map(cache.get, words))
        tokenize = tokenizer.model.tokenize
        typecode = self.dtype.char
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            decoded = word.decode(errors="replace")
            if self.by_word and _PLAIN_WORD.fullmatch(decoded):
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, None, _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(decoded, add_special_tokens=False).ids
            encoded[i] = array(typecode, ids).tobytes()
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = encoded[i]
        return encoded


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.content.isalpha()
            or set(token.content) & set(f" \n{_PUNCTUATION}")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_utf8_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
