"""Check how many times the dashboard reports shuffle the keyword table, their largest input."""

import re

from buzzloom.plans.stored_gold import compare_topics
from buzzloom.schemas import METRIC_COLUMNS
from tests.building import make_df, settings


def test_keyword_join_shuffles_each_side_once(spark, capsys):
    row = {
        "pk_id": "1",
        "id": "2",
        "twitter_query": "kilnworks",
        "class_general_label": "a",
        "class_openai": "b",
    }
    predictions = make_df(
        spark, f"{', '.join(f'{name} STRING' for name in row)}, {METRIC_COLUMNS}", [row]
    )
    keyword_rows = [
        ("1", "2", "kiln"),
        ("1", "2", "kiln"),
        ("1", "2", "fire"),
        ("1", "2", None),
        ("1", "1", "ice"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = compare_topics(
            predictions,
            make_df(spark, "pk_id STRING, id STRING, entity STRING", keyword_rows),
        )
        report.explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*pk_id", capsys.readouterr().out
            )
        )
        == 2
    )
    assert report.filter("posts > 0").first()["keywords"] == ["fire", "kiln"]
