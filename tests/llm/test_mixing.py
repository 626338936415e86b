from collections import Counter, defaultdict

import pytest

from buzzloom.llm import corpus
from buzzloom.llm.definitions import SOURCE_TARGETS
from buzzloom.llm.mixing import CorpusMixer, compute_capped_targets, explode_copies
from buzzloom.llm.queries import entropy_balanced_mix, plan_source_mix
from tests.comparing import assert_results_equal
from tests.llm.corpora import edge_case_rows, documents, split_words

STRATUM_SIZES = {
    ("en", "web"): 400,
    ("de", "web"): 100,
    ("en", None): 100,
    ("de", None): 200,
}


def make_stratified_corpus(spark):
    strata = [stratum for stratum, count in STRATUM_SIZES.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, "word " * 10, *stratum) for doc_id, stratum in enumerate(strata)],
    )


def test_excess_of_capped_source_is_redistributed_by_weight():
    sizes = {"small": 10, "middle": 140, "large": 850, "empty": 0}
    weights = {"small": 3, "middle": 2, "large": 1, "empty": 1}
    assert compute_capped_targets(sizes, weights, 1000) == {
        "small": 30,
        "middle": 420,
        "large": 550,
        "empty": 0,
    }


def test_job_meets_each_target_within_half_a_document(
    spark, sample_dir, sample_rows, on_sample
):
    result = entropy_balanced_mix(spark, sample_dir).toArrow()
    assert_results_equal(
        result.select(["doc_id", "size", "source_size", "target"]),
        on_sample(SOURCE_TARGETS),
    )
    source_by_doc_id = {row[0]: row[3] for row in sample_rows}
    rows_by_source = defaultdict(list)
    for row in result.to_pylist():
        assert row["taken"] <= 3 * row["size"] and abs(row["copies"] - row["rate"]) < 1
        rows_by_source[source_by_doc_id[row["doc_id"]]].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1
        )


def test_balances_two_columns_with_multiplicative_weights(spark):
    targets = {"lang": {"en": 3000, "de": 5000}, "source": {"web": 4500, None: 3500}}
    plan_df = CorpusMixer(make_stratified_corpus(spark), ["lang", "source"]).plan(
        targets
    )
    rates = {(row.lang, row.source): row.rate for row in plan_df.collect()}
    assert rates["en", "web"] * rates["de", None] == pytest.approx(
        rates["de", "web"] * rates["en", None]
    )
    mixed = explode_copies(plan_df).collect()
    for column, target_sizes in targets.items():
        sampled_sizes = {
            value: 10 * count
            for value, count in Counter(row[column] for row in mixed).items()
        }
        assert sampled_sizes == pytest.approx(target_sizes, abs=11)


def test_excess_of_capped_stratum_is_redistributed(spark):
    targets = {"lang": {"en": 2500, "de": 5500}, "source": {"web": 4200, None: 3800}}
    plan_df = CorpusMixer(
        make_stratified_corpus(spark), ["lang", "source"], max_copies=2
    ).plan(targets)
    rates = {(row.lang, row.source): row.rate for row in plan_df.collect()}
    assert rates == pytest.approx(
        dict(zip(STRATUM_SIZES, (0.55, 2, 0.3, 1.75))), abs=1e-4
    )


def test_zero_target_drops_rows_and_missing_target_keeps_them(spark):
    plan_df = CorpusMixer(make_stratified_corpus(spark), ["lang"]).plan(
        {"lang": {"de": 0}}
    )
    assert {(row.lang, row.copies) for row in plan_df.collect()} == {
        ("de", 0),
        ("en", 1),
    }


def test_target_exceeding_max_copies_raises(spark):
    with pytest.raises(ValueError, match="copies"):
        CorpusMixer(make_stratified_corpus(spark), ["lang"]).plan(
            {"lang": {"de": 9001}}
        )


def test_plan_is_deterministic_across_partitioning_and_join_strategies(
    spark, monkeypatch
):
    def plan_copy_counts(docs, seed=0):
        return dict(
            CorpusMixer(docs, ["lang"])
            .plan({"lang": {"en": 2600}}, seed)
            .select("doc_id", "copies")
            .collect()
        )

    baseline = plan_copy_counts(make_stratified_corpus(spark))
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    assert (
        baseline
        == plan_copy_counts(make_stratified_corpus(spark).repartition(7))
        != plan_copy_counts(make_stratified_corpus(spark), seed=1)
    )


def test_edge_case_rows(apply):
    result = apply(
        lambda docs: plan_source_mix(docs)[0],
        edge_case_rows(),
        replaced=["size", "rate", "copies"],
    )
    assert all(
        row["size"] == len(split_words(row["text"])) and 0 <= row["copies"] <= 3
        for row in result
    )
    assert sum(row["size"] * row["rate"] for row in result) == pytest.approx(
        sum(row["size"] for row in result)
    )
    assert len({row["copies"] for row in result if row["doc_id"] == 5}) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, " ", "en", "web")]])
def test_empty_input_or_blank_text(apply, rows):
    assert not any(
        row["copies"] for row in apply(lambda docs: plan_source_mix(docs)[0], rows)
    )
