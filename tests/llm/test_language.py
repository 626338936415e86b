from functools import partial
from zlib import crc32

import numpy as np
import pytest

from buzzloom.llm import language
from buzzloom.llm.language import fit_language_model, identify_languages
from buzzloom.llm.queries import language_mixtures
from tests.llm.corpora import SYLLABLES, edge_case_rows, documents, generate_text

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ei ach ten ber ol ist".split(),
    "cc": list("山川田木水火金土日月"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    return fit_language_model(
        documents(
            spark, [*rows, (1, None, "dd"), (2, "", "ee"), (3, "unlabelled", None)]
        )
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample_rows):
    labels = {row[0]: row[2] for row in sample_rows}
    result = language_mixtures(spark, sample_dir).collect()
    assert len(result) == len(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    rows = [
        (
            n,
            generate_text(n, 30),
            "hidden" if crc32(str(n).encode()) % 4 == 2 else "seen",
        )
        for n in range(40)
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert {row.lang_pred for row in language_mixtures(spark, folder).collect()} == {
        "seen"
    }


def test_detects_languages_and_shares_in_multilingual_text(apply, model):
    expected_mixes = [
        {"bb": 1.0},
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "aa": 0.3, "bb": 0.2},
        {"bb": 0.95, "aa": 0.05},
    ]
    texts = [
        " ".join(
            generate_text(99, int(800 * share), LANGUAGES[lang])
            for lang, share in mix.items()
        )
        for mix in expected_mixes
    ]
    for row in apply(partial(identify_languages, model=model), texts):
        shares, mix = {
            entry["lang"]: entry["share"] for entry in row["languages"]
        }, expected_mixes[row["doc_id"]]
        assert list(shares) == list(mix) and shares == pytest.approx(mix, abs=0.03)
        assert (row["lang_pred"], row["score"]) == (
            next(iter(mix)),
            pytest.approx(max(mix.values()), abs=0.03),
        )


def test_penalty_controls_detection_of_short_language_spans(apply, model):
    text = f"{generate_text(99, 400)} {generate_text(99, 8, LANGUAGES['bb'])}"
    for penalty, expected_count in ((12, 2), (10_000, 1)):
        (row,) = apply(
            partial(identify_languages, model=model, penalty=penalty), [text]
        )
        assert len(row["languages"]) == expected_count


def test_model_respects_size_limit(spark, apply, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 100_000)
    monkeypatch.setattr(language, "_LANGUAGES_PER_TASK", 2)
    rows = [
        (n, generate_text(n, 100, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(9)
    ]
    small_model = fit_language_model(documents(spark, rows))
    assert small_model.log_probabilities.nbytes <= 100_000
    assert all(
        row["lang_pred"] == row["lang"]
        for row in apply(partial(identify_languages, model=small_model), rows)
    )


def test_edge_case_rows(apply, model):
    assert model.languages == ["aa", "bb", "cc"]
    for row in apply(
        partial(identify_languages, model=model),
        [*edge_case_rows(), (9, "12 + 3")],
        replaced=["score"],
    ):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LANGUAGES and 0 < row["score"] <= 1
            assert sum(entry["share"] for entry in row["languages"]) == pytest.approx(1)
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_empty_input_and_empty_training_set(spark, apply, model):
    apply(partial(identify_languages, model=model), [])
    identify_with_empty_model = partial(
        identify_languages, model=fit_language_model(documents(spark, []))
    )
    assert apply(identify_with_empty_model, ["some text"])[0]["lang_pred"] == "und"
