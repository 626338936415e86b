"""Encode and decode the string format that keyword extractors use for scored phrases.

    {'entity': 'a b', 'score': 0.5}, {'entity': "don't", 'score': 0.25}

Internally, keywords are typed arrays; this format is for SQL callers and external extractors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_SCORE_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|nan"
_ENTRY_PATTERN = (
    rf"(?s)\{{'entity': ({_QUOTED_PATTERN}), 'score': ({_SCORE_PATTERN})\}}"
)

# \G anchors each entry to the end of the previous match, so parsing stops at the first malformed entry.
_NEXT_ENTRY_PATTERN = rf"\G(?:^|(?!^), ){_ENTRY_PATTERN}"


def encode_keywords_sql(keywords: str) -> str:
    """Build SQL that encodes an ARRAY<STRUCT<entity, score>> expression as a string, preserving nulls."""
    entity = r"""replace(replace(keyword.entity, '\\', '\\\\'), "'", "\\'")"""
    score = "coalesce(format_number(nanvl(keyword.score, NULL) + 0D, '0.0###'), 'nan')"
    entry = f"""concat("{{'entity': '", {entity}, "', 'score': ", {score}, "}}")"""
    return f"array_join(transform({keywords}, keyword -> {entry}), ', ')"


def split_entries(encoded: Column | str) -> Column:
    """Return the leading well-formed entries. Concatenating them reproduces the parsed prefix of the input."""
    return F.regexp_extract_all(encoded, F.lit(_NEXT_ENTRY_PATTERN), 0)


def extract_entity(entry: Column | str) -> Column:
    """Extract an entry's phrase, unquoted and unescaped."""
    quoted = F.regexp_extract(entry, _ENTRY_PATTERN, 1)
    return F.regexp_replace(
        F.substring(quoted, 2, F.length(quoted) - 2), r"(?s)\\(.)", "$1"
    )


def extract_score(entry: Column | str) -> Column:
    """Extract an entry's score, converting `nan` to null."""
    return F.nullif(F.regexp_extract(entry, _ENTRY_PATTERN, 2), F.lit("nan")).try_cast(
        "float"
    )
