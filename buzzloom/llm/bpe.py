"""Byte-level BPE encoding and decoding that produces the same token ids as the tokenizers library.

Both run in a single pass without a shuffle. Each task splits its texts into words, encodes each distinct word once
(see `bpe_merges`), and reassembles the token ids for each text. Only the vocabulary is broadcast.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.bpe_merges import MergeTable, build_merge_tables
from buzzloom.llm.word_pieces import WordSplitter
from buzzloom.storage.files import HadoopFileSystem

MAX_TOKENIZER_BYTES = 64 << 20
# Words are deduplicated within chunks of this size before encoding.
_SHARED_BYTES = 4 << 20


class BytePairCodec:
    """Byte-level BPE codec loaded from a `tokenizer.json` at any Spark-readable path.

    Defaults to `byte_bpe_50k.json` in the local `TOKENIZER_DIR` directory. Truncation, padding and post-processor
    settings are ignored. Tokenizers that require other steps, such as a normalizer, are rejected.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = _read_tokenizer_definition(
            spark, path or f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        )
        char_to_byte = _build_byte_alphabet()

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        model = definition["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tables, symbols = build_merge_tables(
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges]
        )
        bytes_to_id = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in (*model["vocab"].items(), *added_tokens.items())
        }

        symbol_ids = np.array([bytes_to_id[symbol] for symbol in symbols], np.int32)
        special_tokens = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self._encoding = spark.sparkContext.broadcast(
            (tables, symbol_ids, special_tokens)
        )
        self._spellings = spark.sparkContext.broadcast(token_bytes)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null yields an empty array, and added tokens such as EOS map to their own ids."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _BatchEncoder(*self._encoding.value)
            for batch in batches:
                yield pa.concat_arrays(
                    [
                        encoder.encode(texts)
                        for _, texts in arrays.iter_chunks(batch, _SHARED_BYTES)
                    ]
                )

        return encode_udf(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.decode_batch(batch), pa.string()) for batch in batches
            )

        return decode_udf(ids)

    def decode_batch(self, batch: pa.Array) -> Iterator[str]:
        """Decode an Arrow batch inside a Spark task, with the same semantics as `decode`."""
        token_bytes = self._spellings.value
        for row in batch:
            ids = (
                row.values.drop_null().to_numpy()
                if row.is_valid
                else np.empty(0, np.int32)
            )
            clamped_ids = np.minimum(ids.astype(np.uint64), len(token_bytes) - 1)
            yield arrays.pack_texts(
                token_bytes.take(clamped_ids)
            ).data.tobytes().decode(errors="replace")


def tokenize_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the `token_ids` and `n_tokens` columns. Null or empty text yields no tokens."""
    return docs.withColumn("token_ids", codec.encode("text")).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


class _BatchEncoder:
    """Per-task encoder whose state is reused across batches."""

    def __init__(
        self,
        tables: dict[str, np.ndarray],
        symbol_ids: np.ndarray,
        special_tokens: dict[bytes, int],
    ):
        self._merges = MergeTable(tables)
        self._splitter = WordSplitter(special_tokens)
        self._symbol_ids = symbol_ids
        self._reserved = special_tokens

    def encode(self, texts: arrays.Texts) -> pa.Array:
        chunks = arrays.iter_chunks(arrays.binary_array(texts))
        starts = [
            self._splitter.word_starts(chunk) + texts.bounds[row_slice.start]
            for row_slice, chunk in chunks
        ]
        word_bounds = np.concatenate([*starts, texts.bounds[-1:]])
        words = arrays.binary_array(
            arrays.Texts(texts.data, word_bounds)
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return arrays.list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, texts.bounds)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = [
            pa.array(
                [[token_id] for token_id in self._reserved.values()],
                pa.list_(pa.int32()),
            )
        ]
        for _, chunk in arrays.iter_chunks(words):
            symbols, counts = self._merges.encode(chunk)
            encoded.append(
                arrays.list_array(
                    self._symbol_ids[symbols], arrays.counts_to_bounds(counts)
                )
            )
        indices = np.arange(len(words)) + len(self._reserved)
        for special_idx, token in enumerate(self._reserved):
            if (word_idx := words.index(token).as_py()) >= 0:
                indices[word_idx] = special_idx
        return pa.concat_arrays(encoded).take(indices)


def _read_tokenizer_definition(spark: SparkSession, path: str) -> dict:
    fs = HadoopFileSystem(spark, path)
    if fs.size(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    definition = fs.read_json(path)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = (
        model["type"] != "BPE",
        definition["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _build_byte_alphabet() -> dict[str, int]:
    """Map tokenizer characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
