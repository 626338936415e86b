"""Tracked search queries and the tags that identify their posts in the tables."""

from typing import NamedTuple


class Source(NamedTuple):
    """A landing folder and the `twitter_query` tag assigned to its posts."""

    folder: str
    tag: str


KILNWORKS = Source("kilnworks", "kilnworks")
HAILSTONE = Source("hailstonedb", "hailstone")
HASHTAG = Source("#MossgateData", "MossgateData")

# Competing technologies. If a post lands in several folders at once, the last one listed takes precedence.
TECHNOLOGIES = (KILNWORKS, HAILSTONE)
RIVALS = tuple(source.tag for source in TECHNOLOGIES)

# The label set for topics that are not tied to a technology.
GENERAL = "general"
