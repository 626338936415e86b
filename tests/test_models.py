"""Model serving tests on synthetic text: SQL and DataFrame APIs, broadcast and join modes, built-in and custom models."""

import json
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials
from pyspark.sql import functions as F

from buzzloom.functions.keyword_codec import encode_keywords_sql
from buzzloom.functions.text import tokens
from buzzloom.models.classifiers import (
    JoinedClassifier,
    load_classifiers,
    make_classifier,
    save_classifiers,
    build_classifiers,
)
from buzzloom.models.encoder import Encoder
from buzzloom.models.registry import PRODUCTION, STAGING, ModelRegistry
from buzzloom.models.scoring import Labeller, Routing
from buzzloom.models.token_arrays import split_tokens
from buzzloom.plans.hosted import classify_with_hosted_models, completion_requests
from buzzloom.plans.keywords import decode_responses
from buzzloom.plans.publishing import promote_if_no_worse
from buzzloom.sources.tables import read_table, stream_table
from buzzloom.streaming.chain import MedallionPipeline
from buzzloom.streaming.silver import SilverLoad
from tests import by_hand
from tests.building import WORD_VECTORS, make_df, post, write_tables
from tests.comparing import assert_results_equal, run_reference_sql, sorted_rows
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.fixture
def texts(spark):
    return make_df(
        spark,
        "text STRING",
        [(text,) for text in (*EDGE_CASE_TEXTS, None, "hail ice", "hail ice")],
    )


@trials(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("aB1 _éİK\n🚀", max_size=20), min_size=1, max_size=5
    )
)
def test_arrow_phrases_match_reference(batch):
    token_array, vocabulary = split_tokens(pa.array(["skipped", *batch])[1:])
    phrases = token_array.phrases()
    expected = [
        (index, phrase)
        for index, text in enumerate(batch)
        for phrase in by_hand.phrases(text)
    ]
    assert sorted(zip(phrases.text, phrases.spelled(vocabulary).to_pylist())) == sorted(
        expected
    )


def test_spark_tokens_match_reference(texts):
    for text, actual in sorted_rows(texts.dropna().select("text", tokens("text"))):
        assert actual == by_hand.tokens(text)


@pytest.mark.parametrize("label_set", ["general", "without_examples"])
def test_classifier_output_matches_across_broadcast_join_and_sql(
    spark, folder, odd_dir, texts, label_set
):
    save_classifiers(read_table(spark, odd_dir, "labelled_posts"), folder)
    broadcast_classifier = load_classifiers(spark, folder, [label_set])[label_set]
    joined_classifier = load_classifiers(spark, folder, [label_set], max_bytes=0)[
        label_set
    ]
    assert isinstance(joined_classifier, JoinedClassifier) == (label_set == "general")

    expected = (
        broadcast_classifier.classify(texts, F.col("text"), "answer")
        .select("text", "answer.*")
        .toArrow()
    )
    assert_results_equal(
        joined_classifier.classify(texts, F.col("text"), "answer").select(
            "text", "answer.*"
        ),
        expected,
    )
    for classifier in (broadcast_classifier, joined_classifier):
        classifier.register(spark, "topic")
        assert_results_equal(
            texts.selectExpr(
                "text", "topic(text) AS label", "topic_scored(text).score AS score"
            ),
            expected,
        )


def test_encoder_output_matches_across_broadcast_join_and_sql(spark, texts):
    word_vectors_df = make_df(spark, "word_vectors", list(WORD_VECTORS.items()))
    results = []
    for encoder in (Encoder(word_vectors_df), Encoder(word_vectors_df, max_bytes=0)):
        encoder.register("phrases")
        assert_results_equal(
            texts.selectExpr("text", "phrases_scored(text) AS keywords"),
            encoder.with_keywords(texts),
        )
        results.append(
            (
                sorted_rows(texts.selectExpr("text", "phrases(text)")),
                sorted_rows(encoder.with_vector(texts)),
            )
        )
    assert results[0] == results[1]


def test_models_too_large_to_broadcast_produce_same_gold_tables(spark, folder, odd_dir):
    broadcast_labeller = Labeller.publish(
        read_table(spark, odd_dir, "labelled_posts"), f"{folder}/models"
    )
    joined_labeller = Labeller(
        load_classifiers(
            spark, f"{folder}/models", list(broadcast_labeller.classifiers), max_bytes=0
        )
    )
    load_factory = partial(
        SilverLoad.from_rows, stream_table(spark, odd_dir, "raw_posts")
    )
    pipeline = MedallionPipeline(
        spark,
        folder,
        load_factory,
        joined_labeller,
        Encoder(read_table(spark, odd_dir, "word_vectors"), max_bytes=0),
    )
    pipeline.catch_up()
    stored_df = pipeline.predictions.table.read().drop(*pipeline.predictions.VERSIONS)
    assert_results_equal(
        stored_df, broadcast_labeller.predictions(pipeline.silver.posts())
    )
    assert_results_equal(
        pipeline.keywords.table.read(), run_reference_sql("gold_keywords", odd_dir)
    )


def test_keyword_codec_round_trips_and_separates_malformed_input(spark):
    keywords = [
        ("don't", 0.5),
        ("x}, y", -0.25),
        ('back\\slash "q"', 0.0625),
        ("", 1.0),
        ("none", None),
    ]
    keywords_df = make_df(
        spark, "keywords ARRAY<STRUCT<entity: STRING, score: DOUBLE>>", [(keywords,)]
    )
    calls_df = keywords_df.selectExpr(
        "1L AS call_id",
        "'1' AS id",
        f"{encode_keywords_sql('keywords')} || ', {{cut' AS response",
    )
    decoded_df, malformed_df = decode_responses(calls_df)
    assert [row[3:] for row in sorted_rows(decoded_df)] == keywords
    assert sorted_rows(malformed_df.select("unread")) == [(", {cut",)]


def test_custom_model_receives_batches_of_1_to_2047_prompts(spark):
    df = spark.range(4100, numPartitions=1).selectExpr(
        "IF(id < 4094, 'hi', NULL) AS text"
    )
    model = make_classifier(
        lambda prompts: [f"{prompt} of {len(prompts)}" for prompt in prompts]
    )
    label_counts_df = (
        model.classify(df, F.col("text"), "answer").groupBy("answer.label").count()
    )
    assert sorted_rows(label_counts_df) == [("hi -> of 2047", 4094), (None, 6)]


def test_each_model_receives_only_english_posts_routed_to_it(spark):
    def echo_batch(prompts):
        return ["+".join(sorted(prompts))] * len(prompts)

    rows = [
        ("a", "en", "1"),
        ("a", "de", "2"),
        ("b", "en", "3"),
        ("unrouted", "en", "4"),
        ("a", "en", None),
    ]
    posts_df = make_df(
        spark, "twitter_query STRING, lang STRING, text STRING", rows
    ).coalesce(1)
    models = {
        name: make_classifier(echo_batch, suffix="")
        for name in ("general", "first", "second")
    }
    predictions_df = (
        Labeller(models, Routing({"a": "first", "b": "second"}))
        .predictions(posts_df)
        .drop("lang")
    )
    assert sorted_rows(predictions_df) == [
        ("a", "1", "1+3", "1"),
        ("a", None, None, None),
        ("b", "3", "1+3", "3"),
    ]


def test_4094_prompts_are_batched_into_two_full_requests(spark):
    id_exprs = ("string(id) AS id", "string(id) AS pk_id", "string(id) AS text")
    posts_df = spark.range(4094).selectExpr(
        *id_exprs, "'en' AS lang", "'kilnworks' AS twitter_query"
    )
    requests_df = completion_requests(posts_df).selectExpr(
        "batch_no", "size(prompt)", "prompt[0]", "max_tokens", "temperature"
    )
    assert sorted_rows(requests_df) == [
        (0, 2047, "0 ->", 1, 0),
        (1, 2047, "2047 ->", 1, 0),
    ]


def test_hosted_model_is_fine_tuned_from_files_and_failed_request_is_retried(
    spark, folder
):
    class FlakyProvider:
        """Fake provider that fails the first completion request, then always returns its only training label."""

        calls = 0

        def fine_tune(self, training_dir):
            (line,) = (
                line
                for file in Path(training_dir).glob("*.json")
                for line in file.read_text().splitlines()
            )
            assert json.loads(line) == {"prompt": "great ->", "completion": " praise"}
            return " praise"

        def complete(self, model, prompts, max_tokens, temperature):
            self.calls += 1
            if self.calls == 1:
                raise ConnectionError
            return [f"{model}/{max_tokens}/{temperature}"] * len(prompts)

    posts = [post(1), post(2), post(3, query_name="hailstonedb"), post(4, lang="de")]
    data_dir = write_tables(
        folder, raw_posts=posts, labelled_posts=[(1, "kilnworks", "great", "praise")]
    )
    labelled_df = classify_with_hosted_models(spark, data_dir, FlakyProvider()).select(
        "pk_id", "label"
    )
    assert sorted_rows(labelled_df) == [
        ("1", "praise/1/0"),
        ("2", "praise/1/0"),
        ("3", None),
    ]


def test_less_accurate_classifier_is_not_promoted(spark, folder):
    def make_examples(**labels):
        return make_df(
            spark,
            "labelled_posts",
            [(n, name, "kiln", labels[name]) for n, name in enumerate(labels)],
        )

    registry = ModelRegistry(spark, folder)
    initial_examples_df = make_examples(
        better="wrong", worse="right", untested="right", untouched="right"
    )
    registry.promote(registry.publish(initial_examples_df), PRODUCTION)
    registry.promote(
        registry.publish(
            make_examples(better="right", worse="wrong", untested="wrong")
        ),
        STAGING,
    )
    decisions = sorted_rows(
        promote_if_no_worse(registry, make_examples(better="right", worse="right"))
    )
    assert decisions == [
        ("better", 1, 0, 1, True),
        ("untested", 0, 0, 0, False),
        ("worse", 1, 1, 0, False),
    ]
    assert registry.stage(PRODUCTION) == {
        "better": 2,
        "worse": 1,
        "untested": 1,
        "untouched": 1,
    }
    production_versions = registry.stage(PRODUCTION)
    for classifier in build_classifiers(
        registry.parameters(production_versions), list(production_versions)
    ).values():
        assert (
            classifier.classify(spark.range(1), F.lit("kiln"), "answer").first()[
                "answer"
            ]["label"]
            == "right"
        )


def test_resolve_raises_on_unknown_name_stage_or_version(spark, folder):
    registry = ModelRegistry(spark, folder)
    registry.promote(
        registry.publish(make_df(spark, "labelled_posts", []), ["general"]), PRODUCTION
    )
    assert (
        registry.resolve("general", PRODUCTION) == registry.resolve("general", 1) == 1
    )
    for name, stage_or_version in (
        ("other", PRODUCTION),
        ("other", 1),
        ("general", STAGING),
        ("general", 2),
    ):
        with pytest.raises(ValueError, match="no classifier"):
            registry.resolve(name, stage_or_version)


@pytest.mark.parametrize("max_bytes", [10**6, 0], ids=["broadcast", "joined"])
def test_baseline_classifier_counts_repeated_words(spark, folder, max_bytes):
    examples = [(1, "general", "kiln", "hot"), (2, "general", "ice ice", "cold")]
    save_classifiers(make_df(spark, "labelled_posts", examples), folder, baseline=True)
    classifier = load_classifiers(spark, folder, ["general"], max_bytes)["general"]
    classifier.register(spark, "baseline_label")
    texts_df = make_df(spark, "text STRING", [("ice kiln",), ("ice ice kiln",)])
    predictions_df = classifier.classify(texts_df, F.col("text"), "answer")
    api_and_sql_labels_df = predictions_df.selectExpr(
        "text", "answer.label", "baseline_label(TEXT)"
    )
    assert sorted_rows(api_and_sql_labels_df) == [
        ("ice ice kiln", "cold", "cold"),
        ("ice kiln", "hot", "hot"),
    ]
