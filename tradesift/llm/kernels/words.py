"""Split texts into lowercase, single-script words, and hash words and their prefixes."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from tradesift.llm.kernels.arrays import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    find_runs,
    hash_uint64,
    spans,
)

# Unicode blocks of common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids: non-word characters, letters outside the listed ranges, then SCRIPT_RANGES in order.
NO_WORD, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# No script has uppercase letters or combining marks above this code point.
_MAX_CASED_CODE_POINT = 0x1FFFF


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: script id (for letters and marks), lowercase and letter flag."""

    script: np.ndarray
    lower: np.ndarray
    is_letter: np.ndarray


@cache
def unicode_alphabet() -> Alphabet:
    """Return the lookup tables for all of Unicode. They are built once and sent to the tasks."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    low_plane_chars = [
        chr(code_point) for code_point in range(_MAX_CASED_CODE_POINT + 1)
    ]
    is_word_char = is_letter.copy()
    is_word_char[: len(low_plane_chars)] |= [
        unicodedata.category(char)[0] == "M" for char in low_plane_chars
    ]
    script = np.full(len(characters), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            script[first : last + 1] = script_id
    script[~is_word_char] = NO_WORD
    lower = np.array([ord(char.lower()[0]) for char in low_plane_chars], np.uint32)
    return Alphabet(script, lower, is_letter)


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words for a batch of texts. Each distinct word is stored once.

    ``counts`` is the word count of each text. For each word occurrence, ``starts`` holds its code
    point offset within its text and ``kinds`` holds its dictionary index. ``letters`` holds the
    code points of all dictionary entries, delimited by the offsets in ``bounds``.
    """

    counts: np.ndarray
    starts: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each distinct word, in code points."""
        return np.diff(self.bounds)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each distinct word, or only its first ``prefix_length`` code points if given."""
        positions = spans(0, self.lengths).astype(np.uint64)
        char_hashes = hash_uint64(positions << np.uint64(32) | self.letters)
        if prefix_length:
            char_hashes[positions >= prefix_length] = 0
        return np.add.reduceat(char_hashes, self.bounds[:-1])


def split_words(texts: list[bytes], alphabet: Alphabet) -> TokenizedWords:
    """Split UTF-8 texts into single-script runs of letters and marks with at least one letter."""
    decoded = [text.decode(errors="replace") for text in texts]
    text_offsets = counts_to_offsets([len(text) + 1 for text in decoded])
    code_points = np.frombuffer("\n".join(decoded).encode("utf-32-le"), np.uint32)
    scripts = alphabet.script[code_points]
    starts, lengths = find_runs(scripts)
    is_word = scripts[starts] != NO_WORD
    starts = starts[is_word]
    lengths = lengths[is_word]

    words = to_binary_array(
        code_points[scripts != NO_WORD], counts_to_offsets(lengths)
    ).dictionary_encode()
    letters, offsets = from_binary_array(words.dictionary, np.uint32)
    word_indices = words.indices.to_numpy()
    has_letter = np.logical_or.reduceat(alphabet.is_letter[letters], offsets[:-1])[
        word_indices
    ]
    starts = starts[has_letter]
    word_indices = word_indices[has_letter]

    counts = np.diff(np.searchsorted(starts, text_offsets))
    lowercased = np.where(
        letters > _MAX_CASED_CODE_POINT,
        letters,
        alphabet.lower.take(letters, mode="clip"),
    )
    return TokenizedWords(
        counts,
        starts - np.repeat(text_offsets[:-1], counts),
        word_indices,
        lowercased,
        offsets,
    )
