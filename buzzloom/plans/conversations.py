"""Reply and repost analysis: conversations, reply chains, cascades, influence and communities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.nulls import all_not_null
from buzzloom.functions.posts import (
    to_numeric_id,
    engagement,
    get_first_reference,
    original_post_numeric_id,
    total,
)
from buzzloom.functions.times import SECONDS_PER_HOUR, week_start
from buzzloom.operators.graph import connected_components, find_roots
from buzzloom.operators.joins import look_up
from buzzloom.operators.page_rank import page_rank
from buzzloom.operators.ranking import first_per_key
from buzzloom.operators.versions import get_latest_versions, post_versions
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize
from buzzloom.topics import KILNWORKS


def summarise_conversations(
    posts: DataFrame, technology: str = KILNWORKS.tag
) -> DataFrame:
    """Return each conversation's post count, `technology` post count, participants, time span, engagement and root author."""
    root_author_id = F.when(
        F.col("pk_id") == F.col("conversation_id"), to_numeric_id("author_id")
    )
    return (
        posts.filter("conversation_id IS NOT NULL")
        .groupBy("conversation_id")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("twitter_query") == technology).alias(
                f"{technology}_posts"
            ),
            F.count_distinct("author_id").alias("participants"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.sum(engagement()).alias("engagement"),
            F.max(root_author_id).cast("string").alias("opener_id"),
        )
    )


def first_reply_times(posts: DataFrame) -> DataFrame:
    """Count root posts that another user replied to, with the time to first reply, per technology and week.

    A reply can predate its root post if the root's first version was never collected. Its wait time is then null.
    """
    valid_posts = posts.filter(
        all_not_null("conversation_id", "author_id", "created_at")
    )
    root_posts = valid_posts.filter("pk_id = conversation_id").select(
        "pk_id", "twitter_query", "author_id", "created_at"
    )
    first_reply_per_author = (
        valid_posts.filter("pk_id != conversation_id")
        .groupBy(
            F.col("conversation_id").alias("pk_id"), F.col("author_id").alias("replier")
        )
        .agg(F.min("created_at").alias("replied_at"))
    )
    replies = look_up(first_reply_per_author, root_posts, ["pk_id"], "inner").filter(
        "replier != author_id"
    )
    delay = F.min(F.unix_seconds("replied_at") - F.unix_seconds("created_at"))
    return (
        root_posts.join(
            replies.groupBy("pk_id").agg(delay.alias("delay")), "pk_id", "left"
        )
        .withColumn("wait", F.expr("IF(delay >= 0, delay, NULL)"))
        .groupBy("twitter_query", week_start("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("opened"),
            F.count("delay").alias("answered"),
            F.count_if(F.col("wait") <= SECONDS_PER_HOUR).alias("answered_in_hour"),
            F.avg("wait").alias("avg_wait_seconds"),
        )
    )


def reply_chains(raw_posts: DataFrame) -> DataFrame:
    """Return each post's parent, the earliest collected post in its reply chain, and whether the chain is broken there."""
    references = raw_posts.select(
        "landed_at", "query_name", *_node_and_target(get_first_reference("replied_to"))
    )
    posts = materialize(
        first_per_key(references, ["node"], [F.desc("landed_at"), "query_name"]).select(
            "node", "target"
        )
    )
    with_roots = posts.select("node").join(
        find_roots(_parent_links(posts)), "node", "left"
    )
    root_flags = posts.selectExpr("node AS root", "target IS NOT NULL AS is_broken")
    return look_up(
        with_roots.withColumn("root", F.coalesce("root", "node")), root_flags, ["root"]
    ).selectExpr(
        "string(node) AS id",
        "string(parent) AS parent_id",
        "string(root) AS root_id",
        "int(coalesce(depth, 0)) AS depth",
        "is_broken",
    )


def summarise_cascades(feed_posts: DataFrame) -> DataFrame:
    """Aggregate the direct and transitive reposts and quotes of each original post."""
    reference = get_first_reference("retweeted", "quoted")
    posts = feed_posts.select(
        *_node_and_target(reference),
        reference["type"].alias("kind"),
        "author_id",
        "public_metrics.impression_count",
    )
    return (
        posts.join(find_roots(_parent_links(posts)), "node")
        .groupBy(F.expr("string(root) AS root_id"))
        .agg(
            F.expr("count_if(kind = 'retweeted') AS reposts"),
            F.expr("count_if(kind = 'quoted') AS quotes"),
            F.expr("int(max(depth)) AS max_depth"),
            F.count_distinct("author_id").alias("authors"),
            total("impression_count").alias("impressions"),
        )
    )


def reply_influence(posts: DataFrame) -> DataFrame:
    """Compute each user's replies received and PageRank in each technology's reply graph."""
    edges = materialize(
        _reply_edges(posts)
        .groupBy("twitter_query", "source", "target")
        .agg(F.count("*").alias("weight"))
    )
    reply_counts = edges.groupBy("twitter_query", F.col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    ranked = page_rank(edges, "twitter_query").join(
        reply_counts, ["twitter_query", "node"], "left"
    )
    return ranked.selectExpr(
        "twitter_query",
        "string(node) AS user_id",
        "coalesce(received, 0) AS replies_received",
        "rank AS influence",
    )


def mutual_reply_components(posts: DataFrame) -> DataFrame:
    """Assign each user in the mutual-reply graph to a connected component."""
    mutual_edges = materialize(
        _reply_edges(posts)
        .groupBy(
            F.expr("greatest(source, target) AS high"),
            F.expr("least(source, target) AS low"),
        )
        .agg(
            F.expr("bool_or(source > target) AND bool_or(source < target) AS is_mutual")
        )
        .filter("is_mutual")
    )
    components = connected_components(mutual_edges)
    endpoints = mutual_edges.selectExpr("explode(array(high, low)) AS node")
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("partners"))
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("community_size")
    )
    return look_up(
        components.join(degrees, "node"), component_sizes, ["component"]
    ).selectExpr(
        "string(node) AS author_id",
        "string(component) AS community_id",
        "community_size",
        "partners",
    )


@job
def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation among the current posts.

    Reports post count, participants, time span and engagement. `opener_id` is the author of the root post, or
    null if that post was not collected.
    """
    return summarise_conversations(read_current_posts(spark, data_dir))


@job
def first_reply_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often and how quickly each technology's community replies to a new post.

    A conversation `opened` in a week counts as `answered` if anyone other than the root author posted in it. The
    wait is the time to the first such reply, measured between original creation times so that edits are ignored.
    """
    versions = post_versions(read_table(spark, data_dir, "raw_posts"))
    creation_times = versions.groupBy(
        original_post_numeric_id().alias("pk_number")
    ).agg(F.min("created_at").alias("created_at"))
    posts = get_latest_versions(versions).select(
        "pk_number", "pk_id", "twitter_query", "conversation_id", "author_id"
    )
    return first_reply_times(materialize(posts.join(creation_times, "pk_number")))


@job
def reply_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every reply to the earliest collected post in its chain, at any depth.

    Returns one row per post id across all folders. `depth` is the number of hops to `root_id`, and `is_broken`
    means that the root is itself a reply whose parent cannot be resolved.
    """
    return reply_chains(read_table(spark, data_dir, "raw_posts"))


@job
def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each post in the feed spread through reposts, quotes and nested quotes.

    Returns one row per cascade root, with the counts, maximum depth, distinct authors and impressions of its
    descendants.
    """
    return summarise_cascades(read_table(spark, data_dir, "feed_posts"))


@job
def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each technology's users by the replies they receive from other influential users.

    `influence` is PageRank with damping 0.85 over the reply graph, weighted by the number of replies. It
    sums to 1 per technology. Self-replies are excluded.
    """
    return reply_influence(read_current_posts(spark, data_dir))


@job
def reply_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into communities connected by mutual replies.

    Two users are `partners` if each has replied to the other. A community is a connected component of the
    partner graph, identified by its smallest user id.
    """
    return mutual_reply_components(read_current_posts(spark, data_dir))


def _node_and_target(reference: Column) -> tuple[Column, Column]:
    return to_numeric_id("id").alias("node"), to_numeric_id(reference["id"]).alias(
        "target"
    )


def _parent_links(posts: DataFrame) -> DataFrame:
    """Return child-to-parent edges. The parent must be a known, older post, which rules out cycles."""
    edges = posts.filter("target < node").selectExpr("node", "target AS parent")
    return edges.join(posts.selectExpr("node AS parent"), "parent", "left_semi")


def _reply_edges(posts: DataFrame) -> DataFrame:
    endpoints = to_numeric_id("author_id").alias("source"), to_numeric_id(
        "in_reply_to_user_id"
    ).alias("target")
    return posts.select("twitter_query", *endpoints).filter("source != target")
