"""Tests for the physical plan properties that determine how jobs perform at scale."""

import math
import re

import pytest
from pyspark.sql import functions as F

from buzzloom.catalog import get_all_jobs
from buzzloom.functions.search import Search
from buzzloom.models.naive_bayes import fit_complement
from buzzloom.operators.joins import look_up
from buzzloom.plans import phrases
from buzzloom.plans.keywords import top_keywords
from buzzloom.plans.polling import search_matches
from buzzloom.plans.popularity import top_posts, volume_spikes
from buzzloom.sources.landing import is_post_or_corrupt_file, split_into_posts
from buzzloom.sources.search_service import SearchService, read_searches
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.streaming.stream_job import StreamJob
from tests.building import StreamInput, make_df, post, settings
from tests.comparing import sorted_rows
from tests.measuring import counting_work


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_current_posts_are_partially_deduplicated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(read_current_posts(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan)
    assert "In(query_name" in pushed_filters and "IsNotNull(id)" in pushed_filters


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(volume_spikes(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "query_name",
        "landed_at",
        "id",
        "created_at",
        "edit_history_tweet_ids",
    }


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(top_posts(spark, sample_dir))


def test_stored_search_high_water_marks_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        SearchService.from_tables(spark, sample_dir).find(
            read_searches(spark, sample_dir)
        )
    )
    assert plan.count("FileScan") == 2 and plan.count("GreaterThan(id,") == 1


def test_tf_idf_uses_no_python_udfs(spark, sample_dir, plan_of, monkeypatch):
    monkeypatch.setattr(phrases, "materialize", lambda df: df)
    assert "Python" not in plan_of(phrases.keywords_tfidf(spark, sample_dir))


def test_tf_idf_uses_only_broadcast_joins_and_result_is_independent_of_broadcast_limit(
    spark, sample_dir, plan_of, monkeypatch
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = phrases.keywords_tfidf(spark, sample_dir)
        assert set(re.findall(r"\w+Join", plan_of(scored_df))) == {"BroadcastHashJoin"}
    monkeypatch.setattr(phrases, "MAX_BROADCAST_KEYS", 1000)
    assert sorted_rows(phrases.keywords_tfidf(spark, sample_dir)) == sorted_rows(
        scored_df
    )


def test_tf_idf_shuffles_posts_once_without_shuffling_back_unique_or_common_phrases(
    spark,
):
    text_expr = "concat('kiln fire hail ice word', id) AS text"
    posts_df = spark.range(1000, numPartitions=2).selectExpr(
        "string(id) AS pk_id", "'kilnworks' AS twitter_query", text_expr
    )
    with counting_work(spark) as metrics:
        assert len(phrases.rarest_phrases(posts_df).collect()) == 5000
    # Each post is shuffled once and its two unique phrases twice: to find common phrases, then to count rare ones.
    assert metrics["rows_shuffled"] // 1000 == 5


@pytest.mark.parametrize(("broadcast_keys", "holders_of_ice"), [(1000, 2), (1, 1)])
def test_tf_idf_handles_null_empty_and_duplicate_posts(
    spark, monkeypatch, broadcast_keys, holders_of_ice
):
    def compute_tf_idf(term_freq, doc_freq):
        return round(term_freq * math.log(len(rows) / doc_freq), 6)

    # Synthetic posts. A duplicated id counts once in a rare phrase's document frequency, but twice in a common one's.
    rows = [
        ("1", "Kiln, kiln"),
        ("2", "kiln"),
        ("3", None),
        ("4", ""),
        ("5", "a !"),
        (None, "kiln"),
    ]
    rows += [("6", "ice")] * 2
    posts_df = make_df(spark, "pk_id STRING, text STRING", rows).withColumn(
        "twitter_query", F.lit("kilnworks")
    )
    monkeypatch.setattr(phrases, "MAX_BROADCAST_KEYS", broadcast_keys)
    assert sorted_rows(
        phrases.rarest_phrases(posts_df).select("pk_id", "rank", "entity", "score")
    ) == [
        ("1", 1, "kiln", compute_tf_idf(2, 2)),
        ("1", 2, "kiln kiln", compute_tf_idf(1, 1)),
        ("2", 1, "kiln", compute_tf_idf(1, 2)),
        ("6", 1, "ice", compute_tf_idf(2, holders_of_ice)),
    ]


def test_lookup_distributes_null_keys_across_partitions(spark):
    facts_df = spark.range(8000).selectExpr("id", "nullif(id % 100, id % 100) AS key")
    lookup_df = spark.range(9).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = sorted_rows(
            look_up(facts_df, lookup_df, ["key"], spread_nulls_by="id")
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert max(size for _, size in partition_sizes) < 2000


def test_all_searches_share_one_scan_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(search_matches(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_full_length_since_id_is_pushed_down(spark, sample_dir, plan_of):
    service = SearchService.from_tables(spark, sample_dir)
    since_id = 10**18
    new_posts_df = service.find([Search("kilnworks", since_id=str(since_id))])
    assert f"GreaterThan(id,{since_id})" in plan_of(new_posts_df)
    assert (
        new_posts_df.count()
        == service.find([Search("kilnworks")])
        .filter(f"bigint(id) > {since_id}")
        .count()
        > 0
    )


def test_hundreds_of_searches_run_in_one_query(spark, sample_dir):
    service = SearchService.from_tables(spark, sample_dir)
    searches = [
        Search(f"search {index}", f"kilnworks OR word{index}") for index in range(250)
    ]
    assert service.find(searches).count() == 250 * service.find(searches[:1]).count()


def test_keyword_extractor_runs_once_after_language_filter(spark, sample_dir, plan_of):
    plan = plan_of(top_keywords(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("= en)")


@pytest.mark.parametrize(
    "name",
    [
        "topic_model_publish",
        "technology_model_publish",
        "keyword_function_publish",
        "class_mix",
    ],
)
def test_models_score_each_post_once(spark, sample_dir, plan_of, name):
    assert (
        plan_of(get_all_jobs()[name](spark, sample_dir)).count("ArrowEvalPython") == 1
    )


def test_smoke_sample_applies_limit_before_scoring(spark, sample_dir, plan_of):
    plan = plan_of(get_all_jobs()["model_smoke_sample"](spark, sample_dir))
    assert (
        plan.rindex("ArrowEvalPython")
        < plan.index("BroadcastHashJoin")
        < plan.index("limit=10")
    )


def test_training_scans_examples_once(spark, sample_dir, plan_of):
    parameters_df = fit_complement(read_table(spark, sample_dir, "labelled_posts"))
    parameters_df.collect()
    assert plan_of(parameters_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_landed_file_is_parsed_once(spark, sample_dir, plan_of):
    posts_df = split_into_posts(read_table(spark, sample_dir, "landed_files")).filter(
        is_post_or_corrupt_file()
    )
    assert plan_of(posts_df).count("from_json") == 1


def test_lookup_uses_aqe_skew_join_in_batch_jobs_and_micro_batches(
    spark, folder, plan_of
):
    def get_skewed_join_plan(session):
        facts_df = session.range(90_000, numPartitions=8).selectExpr(
            "IF(id % 9 = 0, id, 0) AS key", "xxhash64(id) AS a"
        )
        joined_df = look_up(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        return plan_of(joined_df)

    class PlanCaptureJob(StreamJob):
        def process(self, batch_df, batch_id):
            self.plan = get_skewed_join_plan(batch_df.sparkSession)

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    source = StreamInput(spark, folder)
    source.deliver(post(1))
    with settings(spark, skew_join_conf):
        job = PlanCaptureJob(source.stream, folder)
        job.catch_up()
        assert "skew=true" in get_skewed_join_plan(spark)
        assert "skew=true" in job.plan
