"""Small test corpora. All texts are synthetic, including the malformed and low-quality ones."""

import random
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from buzzloom.llm.corpus import DOCUMENTS_SCHEMA

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "one two three",
    "\x00\x00 nul\x00",
    "no break space\x85here\x1f",
    "日本語のテキストには空白がありません。" * 12,
    "🙂🙃" * 40,
    "a" * 700,
    "ab " * 200,
    "\n\n\nline\n\nline\n",
]


def generate_text(
    seed: int, n_words: int, syllables: list[str] = SYLLABLES, line_words: int = 30
) -> str:
    """Generate random words arranged in sentences and lines. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    words = [word.capitalize() if i % 10 == 0 else word for i, word in enumerate(words)]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def with_word_edits(text: str, n_edits: int, seed: int) -> str:
    return " ".join(
        _apply_random_edits(
            text.split(),
            n_edits,
            random.Random(seed),
            [f"new{seed}x{i}" for i in range(n_edits)],
        )
    )


def with_typos(text: str, n_edits: int, seed: int) -> str:
    return "".join(
        _apply_random_edits(list(text), n_edits, random.Random(seed), "aeé語 ")
    )


def _apply_random_edits(
    items: list[str], n_edits: int, rng: random.Random, new_items: list[str] | str
) -> list[str]:
    for _ in range(n_edits):
        position = rng.randrange(len(items))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + n_deleted] = [rng.choice(new_items)] * n_inserted
    return items


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition DataFrame from texts or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [(*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows]
    column_names = [field.split()[0] for field in DOCUMENTS_SCHEMA.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, DOCUMENTS_SCHEMA).repartition(3, "doc_id")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, duplicate rows and ids, extreme ids, and unusual or long texts."""
    duplicate_text = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    return [
        *((100 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS * 2)),
        (-(2**63), generate_text(3, 80), None, None),
        (2**63 - 1, generate_text(3, 80), "en", None),
        (5, duplicate_text, "en", "web"),
        (5, duplicate_text, "en", "web"),
        (6, generate_text(4, 90), None, "web"),
        (6, generate_text(4, 90) + "\nmore", "de", "news"),
        (None, duplicate_text, "en", "web"),
        (None, generate_text(5, 70), "en", "news"),
        (None, None, None, None),
        (7, long_text, "en", "web"),
        (8, generate_text(6, 40) + "\n" + long_text[-900:], "en", "news"),
    ]


def in_corpus_order(rows: list) -> list[tuple[int | None, str | None]]:
    """Return the distinct (doc_id, text) pairs in corpus order. Accepts the same rows as `documents`."""
    pairs = {
        row[:2] if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    }

    def sort_key(pair: tuple) -> tuple:
        return (
            pair[0] is None,
            pair[0] or 0,
            "" if pair[1] is None else sha256(pair[1].encode()).hexdigest(),
        )

    return sorted(pairs, key=sort_key)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
