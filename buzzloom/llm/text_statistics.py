"""Word, line and character statistics for a text, computed in a single pass over its bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzloom.llm import arrays

SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)
_REPEAT_WORDS = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text, all 0 for null. Words are delimited by ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total code points.
    - `n_symbols`, `n_capitals` and `n_digits`: characters in SYMBOLS, A-Z and 0-9, respectively.
    - `n_lines` and `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once, including its first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS))
    def compute_text_statistics(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts) for _, texts in arrays.iter_chunks(column)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on one of its fields.
    return compute_text_statistics.asNondeterministic()(text)


def _compute_statistics(texts: arrays.Texts) -> pa.Array:
    data, bounds = texts
    words = arrays.find_words(texts)
    lines = arrays.find_lines(texts)

    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_bounds = arrays.counts_to_bounds(arrays.sums(has_words, lines.bounds))
    is_first = arrays.sort_groups(
        arrays.hash_slices(data, lines.starts[has_words], lines.ends[has_words]),
        line_bounds,
    )
    return arrays.struct_array(
        n_words=np.diff(words.bounds),
        word_chars=arrays.sums(
            arrays.is_code_point_start(data) & ~arrays.is_space(data), bounds
        ),
        n_symbols=arrays.sums(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), bounds
        ),
        n_dup_lines=arrays.sums(~is_first, line_bounds),
        n_repeat_words=arrays.sums(_repeated_word_mask(data, words), words.bounds),
        n_lines=np.diff(line_bounds),
        n_capitals=arrays.sums(arrays.is_uppercase(data), bounds),
        n_digits=arrays.sums(data - np.uint8(ord("0")) < 10, bounds),
    )


def _repeated_word_mask(data: np.ndarray, words: arrays.WordSpans) -> np.ndarray:
    starts, bounds = arrays.window_starts(words.bounds, _REPEAT_WORDS)
    ngram_hashes = arrays.hash_windows(
        arrays.hash_slices(data, words.starts, words.ends), _REPEAT_WORDS
    )[starts]
    ngram_hashes += arrays.group_indices(bounds).view(np.uint64)
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WORDS)] = True
    return is_repeated
