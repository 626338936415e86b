from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buzzloom.llm import mcd
from buzzloom.llm.definitions import BASE_QUALITY_RULES
from buzzloom.llm.mcd import RobustCovariance, chi_square_quantile
from buzzloom.llm.quality import evaluate_quality, add_quality_metrics
from buzzloom.llm.queries import robust_quality_rules
from tests.comparing import assert_results_equal
from tests.llm.corpora import edge_case_rows, generate_text, split_words


def judged(docs):
    return evaluate_quality(add_quality_metrics(docs))


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


@pytest.mark.parametrize("block_points", [300, 100_000])
def test_estimator_is_robust_to_20_percent_clustered_outliers(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr(mcd, "BLOCK_POINTS", block_points)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    x = np.vstack(
        [
            rng.multivariate_normal([3, -2], covariance, 4000),
            rng.normal([5, -4], 0.1, (1000, 2)),
        ]
    )
    points = spark.createDataFrame(
        pa.table({"group": ["all"] * len(x), "x": x.tolist(), "draw": range(len(x))})
    )
    estimator = RobustCovariance([0.01, 0.01])
    models = estimator.fit(points, min_points=10)

    model = models.first().model
    whitening = np.zeros((2, 2))
    whitening[np.tril_indices(2)] = model.whitening
    assert model.centre == pytest.approx([3, -2], abs=0.06)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.15)
    distances_df = (
        points.join(models, "group")
        .orderBy("draw")
        .select(estimator.squared_distance("x", "model"))
    )
    assert distances_df.toArrow()[0].to_numpy() == pytest.approx(
        (((x - model.centre) @ whitening.T) ** 2).sum(axis=1)
    )


def test_job_matches_sql_and_quality_labels(spark, sample_dir, on_sample):
    result = robust_quality_rules(spark, sample_dir).toArrow()
    assert_results_equal(
        result.drop_columns(["kept", "distance"]), on_sample(BASE_QUALITY_RULES)
    )
    rows = result.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id"
    ).to_pylist()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    kept_by_label = {
        label: [
            r["kept"] for r in rows if r["quality"] == label and not r["base_failed"]
        ]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05


def test_outliers_are_detected_per_source(apply):
    def generate_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(n, generate_text(n, 100), "en", "web") for n in range(500)]
    rows += [(n, generate_tabular_text(n), "en", "tables") for n in range(500, 610)]
    outliers = [
        (700, generate_tabular_text(700), "en", "web"),
        (701, generate_text(701, 100), "en", "tables"),
    ]
    outliers += [
        (702, generate_tabular_text(702), "en", "tiny"),
        (703, generate_text(703, 100).upper(), None, None),
    ]
    result = apply(
        judged, [*rows, *outliers, (704, generate_text(704, 100), "xx", "tiny")]
    )
    assert {row["doc_id"] for row in result if not row["kept"]} == {700, 701, 702, 703}


def test_edge_case_rows(apply):
    for row in apply(
        judged, edge_case_rows(), replaced=["kept", "n_words", "distance"]
    ):
        counts = base_counts(row["text"])
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert (row["kept"], row["distance"]) == (not row["base_failed"], None)


def test_group_of_identical_texts_is_kept(apply):
    assert all(
        row["kept"] and row["distance"] < 1e-3
        for row in apply(judged, [generate_text(0, 60)] * 120)
    )


def test_empty_input(apply):
    apply(judged, [])
