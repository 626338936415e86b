"""Vectorized tokenization of Arrow text batches, for models that run on executors.

Produces the same tokens as `buzzloom.functions.text.tokens`.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table for UTF-8 bytes: lowercases ASCII letters, keeps digits and maps everything else to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        ord(
            chr(byte).lower()
            if chr(byte) in string.ascii_letters + string.digits
            else " "
        )
        for byte in range(256)
    ],
    dtype=np.uint8,
)


class Phrases(NamedTuple):
    """Unigrams and bigrams as parallel arrays of text indices and token IDs (`second` is -1 for unigrams)."""

    text: np.ndarray
    first: np.ndarray
    second: np.ndarray

    def take(self, indices: np.ndarray) -> "Phrases":
        return Phrases(*(values[indices] for values in self))

    def spelled(self, words: np.ndarray) -> pa.Array:
        """Decode the phrases to strings by looking up their token IDs in `words`."""
        first_words = pa.array(words[self.first], pa.string())
        second_words = pa.array(words[self.second], pa.string(), mask=self.second < 0)
        return pc.binary_join_element_wise(
            first_words, second_words, " ", null_handling="skip"
        )

    def codes(self) -> np.ndarray:
        """Encode each phrase as an integer. The codes follow alphabetical order if the token IDs do."""
        return self.first * (self.second.max(initial=0) + 2) + self.second + 1


class Tokens(NamedTuple):
    """A batch's tokens in order of appearance, as parallel arrays of text indices and token IDs."""

    text: np.ndarray
    word: np.ndarray

    def distinct(self) -> "Tokens":
        """Deduplicate the tokens within each text."""
        vocab_size = int(self.word.max(initial=0)) + 1
        return Tokens(
            *np.divmod(
                np.sort(pd.unique(self.text * vocab_size + self.word)), vocab_size
            )
        )

    def phrases(self) -> Phrases:
        """Return each text's distinct unigrams and bigrams."""
        same_text = self.text[1:] == self.text[:-1]
        text_indices = np.concatenate([self.text, self.text[1:][same_text]])
        first = np.concatenate([self.word, self.word[:-1][same_text]])
        second = np.concatenate([np.full_like(self.word, -1), self.word[1:][same_text]])
        all_phrases = Phrases(text_indices, first, second)
        keys = all_phrases.codes() * (text_indices.max(initial=0) + 1) + text_indices
        return all_phrases.take(np.unique(pd.factorize(keys)[0], return_index=True)[1])

    def sum_rows(self, matrix: np.ndarray, num_texts: int) -> np.ndarray:
        """Sum the matrix rows indexed by each text's token IDs. Texts without tokens get zeros."""
        sums = np.zeros((num_texts, matrix.shape[1]))
        starts = np.flatnonzero(np.diff(self.text, prepend=-1))
        sums[self.text[starts]] = np.add.reduceat(matrix[self.word], starts)
        return sums


def split_tokens(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Tokenize the texts and return the tokens along with the distinct words that their IDs index."""
    texts = texts.cast(pa.large_string())
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(
        _BYTE_NORMALIZATION_TABLE[np.frombuffer(data or b"", dtype=np.uint8)]
    )
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalized], offset=texts.offset
        )
    )
    words = pc.list_flatten(word_lists)
    has_min_length = pc.greater(pc.binary_length(words), 1)
    encoded = words.filter(has_min_length).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(has_min_length).to_numpy()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    return Tokens(text_indices, token_ids), encoded.dictionary.to_numpy(
        zero_copy_only=False
    )


def lookup_tokens(texts: pa.Array, vocabulary: pd.Index) -> Tokens:
    """Tokenize the texts and map each token to its vocabulary index, dropping out-of-vocabulary tokens."""
    tokens, words = split_tokens(texts)
    token_ids = vocabulary.get_indexer(words)[tokens.word]
    return Tokens(tokens.text[token_ids >= 0], token_ids[token_ids >= 0])


def build_struct_lists(
    num_texts: int, text_indices: np.ndarray, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build one list of structs per text. The entries must be sorted by `text_indices`."""
    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
