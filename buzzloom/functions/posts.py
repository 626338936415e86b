"""Column expressions over post fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_numeric_id(id_col: Column | str) -> Column:
    """Cast an id to BIGINT. Ids are variable-length digit strings, so they sort incorrectly as text."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return column.try_cast("bigint")


def original_post_id() -> Column:
    """Return the id of the post's first version, shared by all its edits, or null if it has no edit history."""
    return original_post_numeric_id().cast("string")


def original_post_numeric_id() -> Column:
    """Return `original_post_id` as a BIGINT, which is cheaper to sort and shuffle."""
    return F.expr("array_min(TRY_CAST(edit_history_tweet_ids AS ARRAY<BIGINT>))")


def engagement() -> Column:
    """Sum the likes, quotes, replies and reposts of a flattened post, treating nulls as 0."""
    metrics = ("like_count", "quote_count", "reply_count", "retweet_count")
    return F.expr(" + ".join(f"coalesce({metric}, 0)" for metric in metrics))


def total(metric: Column | str) -> Column:
    """Sum a metric across rows, treating nulls as 0."""
    return F.coalesce(F.sum(metric), F.lit(0))


def is_english() -> Column:
    """Check whether the post is in English, the only language the models support."""
    return F.col("lang") == "en"


def is_scorable() -> Column:
    """Check whether the post is in English and has non-null text."""
    return is_english() & F.col("text").isNotNull()


def get_first_reference(*reference_types: str) -> Column:
    """Return the first `referenced_tweets` entry (`type`, `id`) of one of the given types, or null."""
    return F.get(
        F.filter(
            "referenced_tweets",
            lambda reference: reference["type"].isin(*reference_types),
        ),
        0,
    )


def is_repost() -> Column:
    """Check whether the post is a repost. Never returns null."""
    return F.expr(
        "coalesce(array_contains(referenced_tweets.type, 'retweeted'), false)"
    )
