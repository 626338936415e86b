import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from buzzloom.llm.corpus import stage
from tests.llm.corpora import edge_case_rows, documents, generate_text, with_typos


def stage_outputs(spark, docs):
    results = []
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"))
        results.append(docs.toArrow())
    return results


def test_each_stage_produces_expected_output(spark):
    clean = [(n, generate_text(n, 120), "en", "abc"[n % 3]) for n in range(150)]
    low_quality = [
        (200, "too short", "en", "a"),
        (201, generate_text(201, 120).replace(" ", "### "), "en", "a"),
    ]
    duplicate_line_doc = (
        202,
        f"{with_typos(generate_text(0, 30), 2, 0)}\n{generate_text(202, 90)}",
        "en",
        "a",
    )
    duplicate = (203, generate_text(1, 120), "en", "a")
    rewrapped = (204, generate_text(2, 120, line_words=25), "en", "a")
    docs = documents(
        spark, [*clean, *low_quality, duplicate_line_doc, duplicate, rewrapped]
    )
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        table.to_pylist() for table in stage_outputs(spark, docs)
    )

    assert {row["doc_id"] for row in filtered} == {*range(150), 202, 203, 204}
    assert {row["doc_id"]: row["text"] for row in line_deduped} == dict(
        row[:2] for row in [*clean, rewrapped]
    ) | {202: generate_text(202, 90)}
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert {row["doc_id"] for row in doc_deduped} == {*range(150), 202}
    assert Counter(row["source"] for row in mixed) == pytest.approx(
        {"a": 25, "b": 50, "c": 75}, abs=1
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = Counter(
        (row["doc_id"], tokenizer.decode(row["token_ids"])) for row in encoded
    )
    assert decoded == Counter((row["doc_id"], row["text"]) for row in mixed)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_preserves_extra_columns_for_edge_case_and_empty_input(spark, rows):
    extra_columns = dict.fromkeys(
        ("kept", "n_words", "removed_lines", "component_id", "size", "copies", "_key"),
        "extra",
    )
    docs = documents(spark, rows).withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    *filtered, encoded = stage_outputs(spark, docs)
    assert all(table.column_names == docs.columns for table in filtered)
    assert len(encoded) == len(filtered[-1]) and bool(len(encoded)) == bool(rows)
    assert all(extra_columns.items() <= row.items() for row in encoded.to_pylist())


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, folder, monkeypatch
):
    stage_calls, failing_stages = [], {"second"}

    def make_stub_stage(name):
        def append_stage_name(spark, docs, sf_dir):
            stage_calls.append(name)
            suffix = (
                F.raise_error("made-up failure")
                if name in failing_stages
                else F.lit(f" {name}")
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return name, append_stage_name

    def run_and_read_texts(output_name):
        corpus_pipeline.main(
            [
                f"--data-dir={folder}",
                f"--work-dir={folder}/work",
                f"--save={folder}/{output_name}",
            ]
        )
        return sorted(
            row.text for row in spark.read.parquet(f"{folder}/{output_name}").collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage("first"), make_stub_stage("second")]
    )
    documents(spark, ["old"]).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(PySparkException, match="made-up failure"):
        run_and_read_texts("stopped")
    failing_stages.clear()
    assert (
        run_and_read_texts("resumed")
        == run_and_read_texts("repeated")
        == ["old first second"]
    )
    assert stage_calls == ["first", "second", "second"]

    documents(spark, [(1, "new")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert run_and_read_texts("grown") == ["new first second", "old first second"]
    documents(spark, []).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert run_and_read_texts("emptied") == []


def test_pipeline_tokenizes_sample_corpus(spark, sample_dir, sample_rows):
    encoded = corpus_pipeline.run(spark, sample_dir)
    assert encoded.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert (
        len(sample_rows) / 2
        < encoded.filter("n_tokens > 0").count()
        == encoded.count()
        < len(sample_rows)
    )
