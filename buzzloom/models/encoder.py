"""Word-vector encoder for text embeddings and similarity-based keyword extraction."""

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from buzzloom.functions.keyword_codec import encode_keywords_sql
from buzzloom.functions.text import tokens, tokens_sql
from buzzloom.functions.vectors import (
    VectorUnpacker,
    row_cosine_similarities,
    row_norms,
    matrix_to_list_array,
    to_matrix,
)
from buzzloom.models.serving import (
    MAX_MODEL_BYTES,
    TextFunction,
    define_sql_function,
    estimate_model_bytes,
    register_text_function,
    make_text_udf,
)
from buzzloom.models.token_arrays import (
    Phrases,
    Tokens,
    lookup_tokens,
    build_struct_lists,
)
from buzzloom.operators.joins import look_up
from buzzloom.storage.table import open_table
from buzzloom.storage.workspace import store

KEYWORDS_PER_POST = 5
KEYWORDS_TYPE = "ARRAY<STRUCT<entity: STRING, score: DOUBLE>>"

_Kernel = Callable[[pa.Array, pd.Index, np.ndarray], pa.Array]


class Extractor(Protocol):
    """Extracts key phrases from text."""

    identity: str
    """Fingerprint that differs between extractors whose output may differ. Changing it rescores stored tables."""

    def with_keywords(self, df: DataFrame, output_col: str = "keywords") -> DataFrame:
        """Add the scored phrases of `text`, highest score first, as a column of KEYWORDS_TYPE."""

    def register(self, name: str) -> None:
        """Register the SQL keyword functions `name(text)` (an encoded string) and `name_scored(text)` (an array)."""


class Encoder:
    """Encodes a text as the mean embedding of its in-vocabulary tokens.

    A vocabulary within `max_bytes` is broadcast, so encoding needs no shuffle. A larger one is
    joined with the texts' tokens instead, with the same results.
    """

    def __init__(self, word_vectors: DataFrame, max_bytes: int = MAX_MODEL_BYTES):
        self.word_vectors = word_vectors.select("word", "embedding")
        self.max_bytes = max_bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        return cls(open_table(spark, path).read())

    def save(self, path: str) -> None:
        store(
            self.word_vectors,
            path,
            "Vocabulary and embeddings of the keyword extractor's encoder",
        )

    def with_keywords(self, df: DataFrame, output_col: str = "keywords") -> DataFrame:
        """Add the top unigrams and bigrams of `text`, ranked by cosine similarity to the whole text."""
        return self._apply(_extract_top_phrases, KEYWORDS_TYPE, df, output_col)

    def with_vector(self, df: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add the L2-normalized embedding of `text`, or null if it is missing or zero."""
        return self._apply(_encode_unit_vectors, "ARRAY<DOUBLE>", df, output_col)

    def with_packed_vector(self, df: DataFrame, name: str = "vector") -> DataFrame:
        """Like `with_vector`, but in a format that is cheap to shuffle and that `unpack` restores losslessly.

        The column holds the text's token IDs if the vocabulary is broadcast, and the vector itself otherwise.
        """
        return (
            self.with_vector(df, name)
            if self._shared is None
            else self._apply(_pack_tokens, "BINARY", df, name)
        )

    @property
    def unpack(self) -> VectorUnpacker:
        broadcast = self._shared
        return (
            to_matrix
            if broadcast is None
            else lambda packed: _unpack_vectors(packed, broadcast.value[1])
        )

    def register(self, name: str) -> None:
        subqueries = []
        if self._shared is None:
            self.word_vectors.createOrReplaceTempView(f"`{name}_words`")
            subqueries.append(f"""
                SELECT collect_list(struct(word, embedding))
                FROM explode(array_distinct({tokens_sql("text")})) AS tokens (word) JOIN `{name}_words` USING (word)
            """)
        keywords_udf = self._function(_extract_top_phrases, KEYWORDS_TYPE)
        register_extractor(
            self.word_vectors.sparkSession, name, keywords_udf, *subqueries
        )

    @property
    def dimensions(self) -> int:
        """The embedding dimension, or 0 if the vocabulary is empty."""
        return self._size["dimensions"]

    @property
    def identity(self) -> str:
        return f"word vectors {self._size['digest']}"

    @cached_property
    def _size(self) -> Row:
        dim = F.zeroifnull(F.max(F.size("embedding")))
        digest = F.bit_xor(F.xxhash64("word", "embedding"))
        aggregates = (
            dim.alias("dimensions"),
            estimate_model_bytes("word", dim).alias("bytes"),
            digest.alias("digest"),
        )
        return self.word_vectors.agg(*aggregates).first()

    @cached_property
    def _shared(self) -> Broadcast | None:
        if self._size["bytes"] > self.max_bytes:
            return None
        return self.word_vectors.sparkSession.sparkContext.broadcast(
            _build_vocabulary(self.word_vectors.toArrow())
        )

    def _function(self, kernel: _Kernel, return_type: str) -> TextFunction:
        """Build a UDF that takes a text and, unless the vocabulary is broadcast, that text's vocabulary entries."""
        if (broadcast := self._shared) is not None:
            return make_text_udf(
                lambda texts: kernel(texts, *broadcast.value), return_type
            )

        def apply_with_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return kernel(
                texts,
                *_build_vocabulary(
                    pa.Table.from_struct_array(pc.list_flatten(entries))
                ),
            )

        return make_text_udf(apply_with_entries, return_type)

    def _apply(
        self, kernel: _Kernel, return_type: str, df: DataFrame, output_col: str
    ) -> DataFrame:
        udf = self._function(kernel, return_type)
        if self._shared is not None:
            return df.withColumn(output_col, udf("text"))
        joined_df = look_up(
            df.withColumn("_text", _text_hash()), self._entries_per_text(df), ["_text"]
        )
        return joined_df.select(*df.columns, udf("text", "_entries").alias(output_col))

    def _entries_per_text(self, df: DataFrame) -> DataFrame:
        words = F.explode(F.array_distinct(tokens("text"))).alias("word")
        return (
            df.select("text")
            .distinct()
            .select(_text_hash().alias("_text"), words)
            .join(self.word_vectors, "word")
            .groupBy("_text")
            .agg(F.collect_list(F.struct("word", "embedding")).alias("_entries"))
        )


def register_extractor(
    spark: SparkSession, name: str, keywords_udf: TextFunction, *subqueries: str
) -> None:
    """Register the `name` and `name_scored` SQL functions of an `Extractor`."""
    register_text_function(spark, f"{name}_scored", keywords_udf, *subqueries)
    define_sql_function(spark, name, encode_keywords_sql(f"`{name}_scored`(text)"))


def rank_phrases(
    texts: int, words: np.ndarray, phrases: Phrases, similarities: np.ndarray
) -> pa.ListArray:
    """Return each text's top phrases by similarity (to 4 decimals), then alphabetically. `words` must be sorted."""
    scores = np.round(similarities, 4) + 0.0
    order = np.lexsort((phrases.codes(), -scores, phrases.text))
    order = order[np.isfinite(scores[order])]
    text_indices = phrases.text[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(text_indices, text_indices)
        < KEYWORDS_PER_POST
    ]
    return build_struct_lists(
        texts,
        phrases.text[top_k],
        entity=phrases.take(top_k).spelled(words),
        score=scores[top_k],
    )


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _build_vocabulary(entries: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Return the sorted distinct words and their embeddings as float64."""
    words, row_indices = np.unique(entries["word"].to_numpy(), return_index=True)
    return pd.Index(words), to_matrix(entries["embedding"])[row_indices].astype(
        np.float64
    )


def _encode_unit_vectors(
    texts: pa.Array, vocabulary: pd.Index, embeddings: np.ndarray
) -> pa.Array:
    sums = lookup_tokens(texts, vocabulary).sum_rows(embeddings, len(texts))
    norms = row_norms(sums)
    return matrix_to_list_array(
        sums / np.where(norms > 0, norms, 1)[:, None], missing=norms == 0
    )


def _pack_tokens(
    texts: pa.Array, vocabulary: pd.Index, embeddings: np.ndarray
) -> pa.Array:
    known_tokens = lookup_tokens(texts, vocabulary)
    token_ids = known_tokens.word.astype(np.min_scalar_type(len(embeddings)))
    offsets = (
        np.searchsorted(known_tokens.text, np.arange(len(texts) + 1))
        * token_ids.itemsize
    ).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    )
    return pc.if_else(
        row_norms(known_tokens.sum_rows(embeddings, len(texts))) == 0, None, packed
    )


def _unpack_vectors(packed: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(packed)], packed), pa.scalar(b"", packed.type)
    )
    token_ids = np.frombuffer(
        concatenated[0].as_py(), np.min_scalar_type(len(embeddings))
    )
    text_indices = np.repeat(
        np.arange(len(packed)),
        pc.binary_length(packed).to_numpy() // token_ids.itemsize,
    )
    sums = Tokens(text_indices, token_ids).sum_rows(embeddings, len(packed))
    return sums / row_norms(sums)[:, None]


def _extract_top_phrases(
    texts: pa.Array, vocabulary: pd.Index, embeddings: np.ndarray
) -> pa.Array:
    """Extract each text's top phrases. Cosine similarity is scale-invariant, so embeddings are summed, not averaged."""
    known_tokens = lookup_tokens(texts, vocabulary)
    text_vectors = known_tokens.sum_rows(embeddings, len(texts))
    phrases = known_tokens.phrases()
    vectors = embeddings[phrases.first]
    is_bigram = phrases.second >= 0
    vectors[is_bigram] += embeddings[phrases.second[is_bigram]]
    return rank_phrases(
        len(texts),
        vocabulary.to_numpy(),
        phrases,
        row_cosine_similarities(vectors, text_vectors[phrases.text]),
    )
