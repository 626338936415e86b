"""Schemas of the input tables, as Spark DDL, and columns of the flattened post table."""

METRICS = (
    "impression_count",
    "like_count",
    "quote_count",
    "reply_count",
    "retweet_count",
)
METRIC_COLUMNS = ", ".join(f"{name} BIGINT" for name in METRICS)
METRICS_TYPE = f"STRUCT<{METRIC_COLUMNS}>"

# A post as the search service returns it.
POST_FIELDS = {
    "id": "STRING",
    "author_id": "STRING",
    "conversation_id": "STRING",
    "created_at": "TIMESTAMP",
    "in_reply_to_user_id": "STRING",
    "lang": "STRING",
    "possibly_sensitive": "BOOLEAN",
    "public_metrics": METRICS_TYPE,
    "reply_settings": "STRING",
    "text": "STRING",
    "edit_history_tweet_ids": "ARRAY<STRING>",
    "referenced_tweets": "ARRAY<STRUCT<type: STRING, id: STRING>>",
    "geo": "STRUCT<place_id: STRING>",
    "entities": (
        "STRUCT<hashtags: ARRAY<STRUCT<tag: STRING>>, mentions: ARRAY<STRUCT<id: STRING, username: STRING>>>"
    ),
}
POST_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POST_FIELDS.items()
)

USER_SCHEMA = (
    "id STRING, username STRING, name STRING, location STRING, verified BOOLEAN, created_at TIMESTAMP, "
    "public_metrics STRUCT<followers_count: BIGINT>"
)
PLACE_SCHEMA = "id STRING, full_name STRING, country STRING, country_code STRING, place_type STRING"

# The authors and places returned with one page of posts.
INCLUDES_SCHEMA = (
    f"users ARRAY<STRUCT<{USER_SCHEMA}>>, places ARRAY<STRUCT<{PLACE_SCHEMA}>>"
)

INPUT_TABLES = {
    "raw_posts": f"query_name STRING, landed_at TIMESTAMP, {POST_SCHEMA}",
    "landed_includes": f"page_id BIGINT, query_name STRING, landed_at TIMESTAMP, {INCLUDES_SCHEMA}",
    "landed_files": "file_id BIGINT, query_name STRING, landed_at TIMESTAMP, body STRING",
    "snapshot_posts": (
        "id STRING, query_name STRING, snapshot_date DATE, text STRING, created_at TIMESTAMP, lang STRING, "
        f"public_metrics {METRICS_TYPE}"
    ),
    "feed_posts": f"indexed_at TIMESTAMP, {POST_SCHEMA}",
    "feed_users": USER_SCHEMA,
    "feed_places": PLACE_SCHEMA,
    "search_queries": "query_name STRING, expression STRING, since_id STRING",
    "poll_runs": "run_id BIGINT, query_name STRING, started_at TIMESTAMP",
    "labelled_posts": "example_id BIGINT, label_set STRING, text STRING, label STRING, labelled_at TIMESTAMP",
    "extractor_calls": "call_id BIGINT, id STRING, response STRING",
    "word_vectors": "word STRING, embedding ARRAY<FLOAT>",
    "deletion_notices": "notice_id BIGINT, id STRING, deleted_at TIMESTAMP, landed_at TIMESTAMP",
    "stored_predictions": (
        "row_id BIGINT, pk_id STRING, id STRING, twitter_query STRING, "
        f"{METRIC_COLUMNS}, class_general_label STRING, class_openai STRING"
    ),
    "stored_keywords": "row_id BIGINT, pk_id STRING, id STRING, twitter_query STRING, entity STRING, score FLOAT",
}

# Flattened post columns of the silver table. `pk_id` identifies the post across edits; `id` identifies the version.
SILVER_COLUMNS = (
    "twitter_query",
    "author_id",
    "conversation_id",
    "created_at",
    "id",
    "in_reply_to_user_id",
    "lang",
    "possibly_sensitive",
    *METRICS,
    "reply_settings",
    "text",
    "pk_id",
)
SINGLE_TOPIC_COLUMNS = tuple(
    name for name in SILVER_COLUMNS if name != "in_reply_to_user_id"
)
