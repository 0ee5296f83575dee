"""End-to-end CLI tests, from fetched posts to the dashboard's JSON output."""

import json
from statistics import fmean

import pytest

from postpulse import schemas
from postpulse.cli import build_parser, main
from postpulse.functions.labels import LABELS
from postpulse.plans.catalog import JOBS
from postpulse.sources.scored import write_scored
from tests.support import (
    WORDS,
    ParquetInputDir,
    assert_rows,
    at,
    make_df,
    collect_rows,
    message,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    main(command.split())


def fetch(post_id, text, lang="en"):
    return {"post_id": post_id, "text": text, "lang": lang, "fetched_at": at(post_id)}


@pytest.mark.parametrize("kind", ["topic-folder", "line-folder"])
def test_end_to_end_from_search_results_to_dashboard(tmp_path, capsys, kind):
    input_dir = ParquetInputDir(tmp_path / "fetched", schemas.SEARCH_RESULT)
    input_dir.add(
        fetch(1, "Excellent #ai"), fetch(2, "awful tea"), fetch(3, "awful #AI", "de")
    )
    run(f"produce --input {input_dir.path} --to {kind} --address {tmp_path}/wire")
    run(
        f"consume --source {kind} --address {tmp_path}/wire --start oldest --drain"
        f" --table {tmp_path}/table --checkpoints {tmp_path}/checkpoints"
    )
    run(f"dashboard metrics --table {tmp_path}/table")
    run(f"dashboard feed --table {tmp_path}/table")

    metrics, feed = map(json.loads, capsys.readouterr().out.splitlines())
    assert metrics == {
        "total_posts": 1,
        "avg_polarity": 1.0,
        "avg_subjectivity": 0.9,
        "sentiment_distribution": {"Positive": 1, "Neutral": 0, "Negative": 0},
        "dominant_sentiment": "Positive",
    }
    assert [(post["text"], post["timestamp"]) for post in feed] == [
        ("Excellent #ai", "None")
    ]


def test_shares_and_trend_handle_existing_and_missing_tables(spark, tmp_path, capsys):
    posts = [
        (str(at(5)), 0.5, 1),
        (str(at(59)), 1, 2),
        (str(at(60)), -0.5, 3),
        (None, 0, 4),
    ]
    schema = "created_at STRING, polarity DOUBLE, timestamp DOUBLE"
    write_scored(make_df(spark, schema, posts), f"{tmp_path}/table")
    for table in ("table", "missing"):
        run(f"dashboard shares --table {tmp_path}/{table}")
        run(f"dashboard trend --table {tmp_path}/{table}")

    outputs = map(json.loads, capsys.readouterr().out.splitlines())
    shares, trend, empty_shares, empty_trend = (
        [(*row.values(),) for row in rows] for rows in outputs
    )
    assert shares == [
        ("Positive", 2, 0.75, 50),
        ("Neutral", 1, 0, 25),
        ("Negative", 1, -0.5, 25),
    ]
    assert [row for row in trend if row[2]] == [
        ("2025-03-03 00:00:00+00:00", "Positive", 2, 0.75, 100),
        ("2025-03-03 01:00:00+00:00", "Negative", 1, -0.5, 100),
    ]
    assert len(trend) == 6
    assert ([row[1:] for row in empty_shares], empty_trend) == (3 * [(0, None, 0)], [])


def test_learned_lexicon_classifies_held_out_posts(spark, large_dir, tmp_path):
    labeled_rows = collect_rows(
        spark.read.parquet(f"{large_dir}/labeled_posts.parquet")
    )
    held_out = {str(row[0]): row for row in labeled_rows[::5] if row[3] in LABELS}
    training_rows = [row for row in labeled_rows if str(row[0]) not in held_out]
    input_dir = ParquetInputDir(tmp_path / "topic", schemas.MESSAGE)
    input_dir.add(
        *(
            message(0, at(), id=post_id, text=row[1])
            for post_id, row in held_out.items()
        )
    )

    data_dir = write_tables(tmp_path / "data", labeled_posts=training_rows)
    run(f"run learn_word_polarity --data {data_dir} --folder {tmp_path}/learned")
    run(
        f"consume --source topic-folder --address {input_dir.path} --start oldest --drain --lexicon"
        f" {tmp_path}/learned --table {tmp_path}/table --checkpoints {tmp_path}/checkpoints"
    )
    predictions = collect_rows(
        spark.read.parquet(f"{tmp_path}/table").select("id", "sentiment")
    )
    for label in LABELS:
        assert (
            fmean(
                predicted == label
                for post_id, predicted in predictions
                if held_out[post_id][3] == label
            )
            >= 0.5
        )


def test_streaming_producer_publishes_each_file_once(spark, tmp_path):
    input_dir = ParquetInputDir(tmp_path / "fetched", schemas.SEARCH_RESULT)
    for post in (fetch(1, "tea", "de"), fetch(2, "more tea", None)):
        input_dir.add(post, fetch(3, "#AI"))
        run(
            f"produce --input {input_dir.path} --to line-folder --address {tmp_path}/wire"
            f" --keyword tea --language= --checkpoint {tmp_path}/checkpoint --drain"
        )
    assert_rows(
        spark.read.json(f"{tmp_path}/wire").select("text"), [("tea",), ("more tea",)]
    )


def test_live_view_resumes_across_runs(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", lexicon=WORDS)
    input_dir = ParquetInputDir(tmp_path / "topic", schemas.MESSAGE)
    for offset, text in enumerate(["good", "bad"]):
        input_dir.add(message(offset, at(), text=text, timestamp=offset))
        run(
            f"watch live_dashboard_metrics --data {data_dir} --folder {tmp_path}/view"
            f" --source topic-folder --address {input_dir.path} --start oldest --drain"
        )
    run(f"dashboard feed --live {tmp_path}/view")
    feed = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert [post["sentiment"] for post in feed] == ["Negative", "Positive"]


def test_run_persists_job_tables_and_writes_result(spark, odd_dir, tmp_path):
    run(
        f"run apply_lexicon_edits --data {odd_dir} --folder {tmp_path} --output {tmp_path}/result"
    )
    result_df, lexicon_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("result", "lexicon.parquet")
    )
    assert result_df.count() == lexicon_df.count() > 0
    assert "reason" in spark.read.parquet(f"{tmp_path}/rejected_edits.parquet").columns


def test_jobs_lists_every_job_with_description(capsys):
    run("jobs")
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_consume_defaults_to_latest_kafka_offset_and_one_minute_trigger():
    args = build_parser().parse_args(["consume", "--table", "t", "--checkpoints", "c"])
    assert (args.source, args.start, args.every) == ("kafka", "newest", 60)


def test_external_scorer_is_loaded_by_import_path():
    import_path = "postpulse.sources.english:strongest_word_scorer"
    command = f"consume --table t --checkpoints c --scorer {import_path}"
    assert build_parser().parse_args(command.split()).scorer()("an awful day") == (
        -1.0,
        0.9,
    )


@pytest.mark.parametrize(
    "command",
    [
        "produce --input x --to pigeon",
        "consume --table t --checkpoints c --source pigeon",
        "run no_such_job --data x",
        "run sentiment_stats --data x --folder y",
        "run compact_archive --data x --cutoff 2025-01-01",
        "dashboard trend --live x",
    ],
)
def test_invalid_arguments_are_rejected(command):
    with pytest.raises(SystemExit):
        run(command)
