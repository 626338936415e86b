"""Compile saved search queries into regular expressions.

A search is a list of terms that must all occur: words, `#tags` and "quoted phrases". An unquoted `OR`
separates alternatives.
"""

import re
from functools import reduce
from itertools import groupby
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzloom.functions.posts import to_numeric_id

_TERM_PATTERN = re.compile(r'(?:"[^"]*"?|[^ "])+')
_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"


class SearchTerm(NamedTuple):
    """A term's regex `pattern` and its prefilter substring `clue`, which every lowercased match contains."""

    pattern: str
    clue: str


class Search(NamedTuple):
    """A named search query. `expression` defaults to the name; `since_id` is the high-water mark."""

    name: str
    expression: str | None = None
    since_id: str | None = None

    def alternatives(self) -> list[list[SearchTerm]]:
        """Parse the query into OR-separated groups of terms. A text matches if it contains all terms of any group."""
        raw_terms = _TERM_PATTERN.findall(
            self.name if self.expression is None else self.expression
        )
        groups = (
            group
            for is_separator, group in groupby(raw_terms, "OR".__eq__)
            if not is_separator
        )
        alternatives = ([_parse_term(text) for text in group] for group in groups)
        return [terms for terms in alternatives if all(terms)]

    def finds(self, lowercase_text: Column) -> Column:
        """Check whether a post's `text` matches and its `id` is above the high-water mark.

        Substring prefilters eliminate most posts before any regex is evaluated.
        """

        def matches_all_terms(terms: list[SearchTerm]) -> Column:
            prefilters = [lowercase_text.contains(term.clue) for term in terms]
            return reduce(
                and_,
                [*prefilters, *(F.col("text").rlike(term.pattern) for term in terms)],
            )

        matches = reduce(or_, map(matches_all_terms, self.alternatives()), F.lit(False))
        return (
            matches
            if self.since_id is None
            else (to_numeric_id("id") > int(self.since_id)) & matches
        )


def _parse_term(text: str) -> SearchTerm | None:
    """Build a term that matches consecutive whole words, ignoring ASCII case. Return None if there are no words."""
    words = [
        "".join(chars) for is_word, chars in groupby(text, _is_word_char) if is_word
    ]
    if not words:
        return None
    prefix = "#" if text.lstrip('"').startswith("#") else f"(?:^|{_NON_WORD_PATTERN})"
    phrase_pattern = f"{_NON_WORD_PATTERN}+".join(
        "".join(map(_case_insensitive_pattern, word)) for word in words
    )
    prefilter = max(filter(str.isascii, words), key=len, default="").lower()
    return SearchTerm(f"{prefix}{phrase_pattern}(?:{_NON_WORD_PATTERN}|$)", prefilter)


def _is_word_char(character: str) -> bool:
    return character.isalpha() or character.isdecimal() or character == "_"


def _case_insensitive_pattern(character: str) -> str:
    is_ascii_letter = character.isascii() and character.isalpha()
    return f"[{character.lower()}{character.upper()}]" if is_ascii_letter else character
