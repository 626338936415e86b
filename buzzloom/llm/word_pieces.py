"""Vectorized pre-tokenization: splits batches of texts into the words that byte-level BPE encodes independently.

A word is a run of letters, digits or other symbols, including its leading space; a run of whitespace; or one of
seven English contraction suffixes.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from buzzloom.llm import arrays

# Contraction suffixes that form one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)


class WordSplitter:
    """Finds word boundaries. Each of the `reserved_tokens` is a separate word wherever it occurs."""

    def __init__(self, reserved_tokens: Iterable[bytes]):
        longest_first = sorted(reserved_tokens, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes = np.zeros(0x110000, np.uint8)
        self._learn(np.arange(128))

    def word_starts(self, texts: arrays.Texts) -> np.ndarray:
        """Return the starting byte offset of each word. The words cover the texts without gaps."""
        data = texts.data
        reserved = self._find_reserved(texts)
        is_boundary = np.zeros(len(data) + 4, bool)
        is_boundary[texts.bounds] = is_boundary[reserved.ravel()] = True

        classes = self._classify(data)
        is_space = classes == _SPACE
        is_start = is_boundary.copy()
        is_start[: len(data)] |= arrays.changes(classes)

        # Split off the last character of a whitespace run, and attach it to the next word if it is a plain space.
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
        )
        is_start[last_space[data[last_space] == ord(" ")] + 1] = False
        for _ in range(2):
            last_space -= ~arrays.is_code_point_start(data[last_space])
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            arrays.ranges(reserved[:, 0] + 1, reserved[:, 1] - reserved[:, 0] - 1)
        ] = False
        return np.flatnonzero(is_start[: len(data)])

    def _find_reserved(self, texts: arrays.Texts) -> np.ndarray:
        spans, data = [], texts.data.tobytes()
        if self._reserved and self._reserved.search(data):
            for start, end in pairwise(texts.bounds.tolist()):
                spans += [
                    match.span() for match in self._reserved.finditer(data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte, based on the code point it belongs to."""
        classes = self._classes.take(data)
        non_ascii = np.flatnonzero(data >= 128)
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._learn(np.unique(code_points[self._classes[code_points] == _UNKNOWN]))
        classes[non_ascii] = self._classes[code_points][
            np.cumsum(arrays.is_code_point_start(encoded)) - 1
        ]
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache new code points using `tokenizers`, whose Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for point in code_points.tolist():
            probes = (("a", _LETTER), ("1", _DIGIT), ("!", _SIGN))
            self._classes[point] = next(
                (kind for text, kind in probes if len(split(text + chr(point))) == 1),
                _SPACE,
            )
