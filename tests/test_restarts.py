"""Tests for streaming jobs that receive input in batches and restart after a failed write.

Each job's final table must match the reference SQL result for the full input.
"""

import random

import pytest

from buzzloom.models.encoder import Encoder
from buzzloom.operators.versions import post_versions
from buzzloom.session import run_concurrently
from buzzloom.sources.tables import read_table
from buzzloom.streaming.bursts import ConversationBursts
from buzzloom.streaming.gold import GoldTable
from buzzloom.streaming.history import ChangeFeed, FeatureHistory
from buzzloom.streaming.pairing import AuthorPairing
from buzzloom.streaming.silver import SilverLoad
from buzzloom.streaming.totals import KeywordCounts, LiveTotals
from buzzloom.streaming.windows import FirstLandings, HashtagWindows, HourlyPopularity
from tests.building import StreamInput, at, failing_to_publish, post
from tests.comparing import assert_results_equal, run_reference_sql, sorted_rows
from tests.odd_tables import make_edge_case_tables

TABLES = make_edge_case_tables()


def out_of_order_batches():
    rows = random.Random(1).sample(TABLES["raw_posts"], len(TABLES["raw_posts"]))
    return [rows[0::3], rows[1::3], rows[2::3]]


def time_ordered_batches(
    table="raw_posts", cutoffs=(at(days=2, seconds=0.5), at(days=14, seconds=1.5))
):
    return [
        [
            row
            for row in TABLES[table]
            if sum(row["landed_at"] >= cutoff for cutoff in cutoffs) == n
        ]
        for n in range(3)
    ]


def run_with_injected_failure(stream_input, batches, make_job):
    """Run a new job instance for each batch, failing the main table write once on the second batch."""
    for batch_index, batch in enumerate(batches):
        stream_input.deliver(*batch)
        if batch_index == 1:
            with failing_to_publish("/table/versions"):
                make_job().catch_up()
        make_job().catch_up()
    return make_job()


@pytest.fixture
def inbox(spark, folder):
    return StreamInput(spark, folder)


def test_silver_and_downstream_consumers(spark, inbox, folder, odd_dir):
    encoder = Encoder(read_table(spark, odd_dir, "word_vectors"))

    def make_silver_load():
        return SilverLoad.from_rows(inbox.stream, f"{folder}/silver")

    def make_consumers():
        return (
            GoldTable.keywords(
                make_silver_load().silver, f"{folder}/keywords", encoder
            ),
            GoldTable.time_features(make_silver_load().silver, f"{folder}/features"),
            LiveTotals(make_silver_load().silver, f"{folder}/totals"),
            KeywordCounts(make_silver_load().silver, f"{folder}/counts", encoder),
        )

    def run_consumers():
        run_concurrently(spark, *(consumer.catch_up for consumer in make_consumers()))

    first_batch, *remaining_batches = out_of_order_batches()
    run_with_injected_failure(inbox, [first_batch], make_silver_load)
    run_consumers()
    silver = run_with_injected_failure(
        inbox, remaining_batches, make_silver_load
    ).silver
    with failing_to_publish("/table/versions"):
        run_consumers()
    run_consumers()

    keywords, features, totals, counts = make_consumers()
    assert_results_equal(silver.posts(), run_reference_sql("current_posts", odd_dir))
    assert_results_equal(
        keywords.table.read(), run_reference_sql("gold_keywords", odd_dir)
    )
    assert_results_equal(
        features.table.read(), run_reference_sql("time_features_stream", odd_dir)
    )
    assert_results_equal(
        totals.table.read(), run_reference_sql("popularity_live_totals", odd_dir)
    )
    assert_results_equal(
        counts.counts(), run_reference_sql("keyword_counts_stream", odd_dir)
    )

    keys = run_reference_sql("post_versions", odd_dir)["pk_id"]
    log_totals_df = silver.log.read().selectExpr(
        "count(*)", "sum(rows_read)", "sum(rows_rejected)"
    )
    assert sorted_rows(log_totals_df) == [(3, len(keys), keys.null_count)]
    assert sorted_rows(silver.quarantine.read().groupBy("reason").count()) == [
        ("missing_key", keys.null_count)
    ]


def test_feature_history(inbox, folder, odd_dir):
    history = run_with_injected_failure(
        inbox, out_of_order_batches(), lambda: FeatureHistory(inbox.stream, folder)
    )
    assert_results_equal(
        history.table.read(), run_reference_sql("time_features_history_stream", odd_dir)
    )
    is_valid = [
        row["created_at"] is not None and any(row["edit_history_tweet_ids"] or [])
        for row in TABLES["raw_posts"]
    ]
    assert history.quarantine.read().count() == is_valid.count(False)


def test_hashtag_windows(inbox, folder, odd_dir):
    windows = run_with_injected_failure(
        inbox, out_of_order_batches(), lambda: HashtagWindows(inbox.stream, folder)
    )
    assert_results_equal(
        windows.leaders(), run_reference_sql("hashtag_sliding_stream", odd_dir)
    )


def test_conversation_bursts(inbox, folder, odd_dir):
    detector = run_with_injected_failure(
        inbox, out_of_order_batches(), lambda: ConversationBursts(inbox.stream, folder)
    )
    assert_results_equal(
        detector.bursts(), run_reference_sql("conversation_bursts_stream", odd_dir)
    )


@pytest.mark.parametrize(
    "pieces",
    [time_ordered_batches(), out_of_order_batches()],
    ids=["in order", "shuffled"],
)
def test_change_feed(inbox, folder, odd_dir, pieces):
    feed = run_with_injected_failure(
        inbox, pieces, lambda: ChangeFeed(post_versions(inbox.stream), folder)
    )
    assert_results_equal(
        feed.table.read().drop("precedence"),
        run_reference_sql("silver_change_feed", odd_dir),
    )
    appended_df, _ = feed.table.changes_after(0, 2**40)
    assert (appended_df.count() == feed.table.read().count()) == (
        pieces == time_ordered_batches()
    )
    assert feed.table.changes().isStreaming


def test_author_pairing_with_lagging_includes_stream(spark, inbox, folder, odd_dir):
    includes_input = StreamInput(spark, folder, "landed_includes")
    early, middle, late = time_ordered_batches("landed_includes")
    for posts, includes in zip(time_ordered_batches(), (early, [], middle + late)):
        inbox.deliver(*posts)
        includes_input.deliver(*includes)
        with failing_to_publish("/waiting/versions"):
            AuthorPairing.from_tables(spark, folder, f"{folder}/pairs").catch_up()
        pairing = AuthorPairing.from_tables(spark, folder, f"{folder}/pairs")
        pairing.catch_up()

    assert min(sorted_rows(pairing.waiting.read().select("landed_at")))[0] > at(days=36)
    assert_results_equal(
        pairing.pairs(), run_reference_sql("includes_join_stream", odd_dir)
    )


def test_hourly_popularity_deduplicates_posts_and_updates_only_changed_windows(
    inbox, folder
):
    def run_pipeline():
        landings = FirstLandings(post_versions(inbox.stream), f"{folder}/landings")
        landings.catch_up()
        hourly = HourlyPopularity(landings, f"{folder}/hourly")
        hourly.catch_up()
        return landings, hourly, hourly.table.written(hourly.table.version).count()

    inbox.deliver(
        post(1, likes=1), post(2, created_at=at(days=900)), post(3, created_at=None)
    )
    run_pipeline()
    at_cutoff = at(hours=24)
    after_cutoff = at(hours=24, microseconds=1)
    inbox.deliver(
        post(1, likes=50, landed_at=at(hours=2)), post(4, likes=2, landed_at=at_cutoff)
    )
    inbox.deliver(
        post(5, landed_at=after_cutoff),
        post(6, created_at=at(days=9), landed_at=at(days=9)),
    )
    with failing_to_publish("/hourly/table/versions"):
        run_pipeline()
    landings, hourly, updated_window_count = run_pipeline()

    hourly_rows = sorted(
        sorted_rows(hourly.table.read().select("window_start", "posts", "likes"))
    )
    assert hourly_rows == [(at(), 2, 3), (at(days=9), 1, 0), (at(days=900), 1, 0)]
    assert sorted_rows(landings.set_aside.read().select("id")) == [("3",), ("5",)]
    assert updated_window_count == 2
