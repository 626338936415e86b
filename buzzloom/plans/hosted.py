"""Prompt batching and post classification with a hosted language model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import to_numeric_id, is_scorable
from buzzloom.functions.text import MAX_PROMPTS, prompt
from buzzloom.models.hosted import HostedService, fine_tune, make_hosted_classifier
from buzzloom.operators.joins import look_up
from buzzloom.operators.ordered import with_window_columns, position
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize, new_folder, store
from buzzloom.topics import RIVALS


def completion_requests(posts: DataFrame, batch_size: int = MAX_PROMPTS) -> DataFrame:
    """Batch each technology's English posts into requests, oldest first. Only the last batch may be partial.

    Each request asks for one token per `prompt` at temperature 0; `pk_ids` maps the prompts back to their posts.
    """
    texts = materialize(
        posts.filter(is_scorable()).select("pk_id", "id", "twitter_query", "text")
    )
    numbered = with_window_columns(
        texts,
        ["twitter_query"],
        [to_numeric_id("id"), to_numeric_id("pk_id")],
        position=position(),
    )
    entries = F.sort_array(
        F.collect_list(F.struct("position", "pk_id", prompt("text").alias("prompt")))
    )
    return numbered.groupBy(
        "twitter_query", F.expr(f"(position - 1) DIV {batch_size} AS batch_no")
    ).agg(
        entries["pk_id"].alias("pk_ids"),
        entries["prompt"].alias("prompt"),
        F.lit(1).alias("max_tokens"),
        F.lit(0).alias("temperature"),
    )


def label_remotely(
    posts: DataFrame,
    service: HostedService,
    models: Mapping[str, str],
    path: str,
    max_concurrency: int | None = None,
) -> DataFrame:
    """Label each post with its technology's hosted model. Set `max_concurrency` to stay within a rate limit.

    API calls are slow and billed, so texts are deduplicated first. Responses are persisted to `path` before
    use so that downstream retries do not repeat the calls.
    """
    request_keys = ["twitter_query", "text"]
    requests = posts.select(request_keys).distinct()
    if max_concurrency:
        requests = requests.repartition(max_concurrency)
    labels = [F.lit(None).cast("string")]
    for i, (tag, model) in enumerate(models.items()):
        model_input = F.when(F.col("twitter_query") == tag, F.col("text"))
        requests = make_hosted_classifier(service, model).classify(
            requests, model_input, f"answer{i}"
        )
        labels.append(F.col(f"answer{i}.label"))
    responses = store(
        requests.select(*request_keys, F.coalesce(*labels).alias("label")),
        path,
        "Answers of the hosted models",
    )
    return look_up(posts, responses, request_keys).select(
        "pk_id", "twitter_query", "label"
    )


def classify_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    service: HostedService,
    out_dir: str | None = None,
    technologies: Sequence[str] = RIVALS,
) -> DataFrame:
    """Fine-tune a hosted model on each technology's labelled posts, then classify the English posts."""
    responses_path = out_dir or new_folder(spark)
    models = fine_tune(
        service, read_table(spark, data_dir, "labelled_posts"), technologies
    )
    posts = (
        read_current_posts(spark, data_dir)
        .filter(is_scorable())
        .select("pk_id", "twitter_query", "text")
    )
    return label_remotely(materialize(posts), service, models, responses_path)


@job
def prompt_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the English posts as requests for an external classifier and return each post's batch assignment.

    Each request holds up to 2047 prompts for one technology, ordered by post id. `batch_no` and
    `batch_position` are zero-based and map a response back to its post.
    """
    requests = store(
        completion_requests(read_current_posts(spark, data_dir)),
        out_dir,
        "Batched completion requests",
    )
    entries = requests.selectExpr(
        "*", "posexplode(arrays_zip(pk_ids, prompt)) AS (batch_position, entry)"
    )
    return entries.selectExpr(
        "entry.pk_ids AS pk_id",
        "twitter_query",
        "batch_no",
        "batch_position",
        "entry.prompt",
    )
