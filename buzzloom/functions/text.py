"""Tokenization and prompt formatting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The suffix appended to each completion prompt, and the maximum number of prompts per request.
PROMPT_SUFFIX = " ->"
MAX_PROMPTS = 2047

# Capital dotted I and the Kelvin sign: the only non-ASCII characters whose lowercase form contains ASCII.
_CHARS_LOWERING_TO_ASCII = "\u0130\u212a"


def tokens(text: str) -> Column:
    """Tokenize text into lowercase runs of two or more ASCII letters or digits, preserving order."""
    return F.expr(tokens_sql(text))


def tokens_sql(text: str) -> str:
    """Build the SQL for `tokens`, for use in SQL function bodies."""
    for character in _CHARS_LOWERING_TO_ASCII:
        text = f"replace({text}, '{character}', ' ')"
    return f"regexp_extract_all(lower({text}), '[a-z0-9]{{2,}}', 0)"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prompt(text: Column | str) -> Column:
    """Format text as a prompt for a completion model, preserving nulls."""
    return F.concat(text, F.lit(PROMPT_SUFFIX))
