"""Test that every job with an exact result matches its reference SQL."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from postpulse.plans.catalog import JOBS, jobs_taking
from postpulse.plans.live import StreamConfig
from postpulse.session import INLINE_BYTES, REPLAY_ROWS_PER_CORE, session_settings
from postpulse.sources.transport import TOPIC_FOLDER, Source
from postpulse.sources.triggers import AVAILABLE_NOW
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    physical_plan,
    get_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

STREAMS_WITH_WORD_TABLES = """
    consume_topic_to_table consume_lines consume_topic_three_outputs resume_consumer_after_stop
    search_to_dashboard lines_to_dashboard topic_to_dashboard_charts stream_running_stats
    stream_approx_distinct_posts stream_hourly_trend stream_topic_sliding_trend
    stream_hashtag_leaders stream_negative_alerts stream_author_sessions stream_negative_streaks
    stream_model_labels""".split()


def make_job_params(names, always):
    """Parametrize a test by job name, marking jobs not listed in `always` as exhaustive.

    The default run includes only the `always` jobs, which together cover every code path.
    """
    marks = {
        name: () if name in always.split() else pytest.mark.exhaustive for name in names
    }
    assert set(always.split()) <= set(marks)
    return pytest.mark.parametrize(
        "name", [pytest.param(job, marks=marks[job]) for job in marks]
    )


def check_job(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    plan = physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_sql(result, get_reference_sql(name), data_dir)
    else:
        result.collect()
    assert not spark.streams.active


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_sample_tables_with_edge_cases(spark, odd_dir, name):
    check_job(spark, name, odd_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_medium_tables(spark, medium_dir, name):
    check_job(spark, name, medium_dir)


@make_job_params(
    JOBS,
    always="""lines_to_dashboard topic_to_dashboard_charts expire_old_posts explain_negative_spikes
    hashtag_clusters collection_gaps grow_lexicon author_communities mention_influence_rank
    negative_repost_reach upsert_latest_posts discover_themes approx_topic_audience_overlap
    stream_negative_alerts stream_negative_streaks stream_repost_matches""",
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    check_job(spark, name, empty_dir)


@pytest.mark.usefixtures("as_if_huge")
@make_job_params(
    JOBS,
    always="""explain_negative_spikes hashtag_clusters collection_gaps grow_lexicon
    negative_repost_reach stream_dedupe_posts stream_repost_matches""",
)
def test_job_runs_with_large_table_strategies(spark, odd_dir, name):
    with session_settings(spark, {REPLAY_ROWS_PER_CORE.key: 30}):
        check_job(spark, name, odd_dir)


@make_job_params(
    STREAMS_WITH_WORD_TABLES,
    always="consume_lines stream_topic_sliding_trend stream_negative_alerts stream_model_labels",
)
def test_stream_handles_word_tables_too_large_to_inline(spark, odd_dir, name):
    expected = (
        None
        if name in JOBS_WITH_REFERENCE_SQL
        else collect_rows(JOBS[name](spark, odd_dir))
    )
    with session_settings(spark, {INLINE_BYTES.key: 0}):
        if expected is None:
            check_job(spark, name, odd_dir)
        else:
            assert_rows(JOBS[name](spark, odd_dir), expected)


@make_job_params(
    [name for name in jobs_taking("follow") if name in JOBS_WITH_REFERENCE_SQL],
    always="stream_dedupe_posts stream_author_sessions",
)
def test_stream_loses_no_data_when_topic_partitions_are_read_sequentially(
    spark, medium_dir, tmp_path, name
):
    messages = pq.read_table(f"{medium_dir}/topic_messages.parquet")
    (tmp_path / "topic").mkdir()
    for partition_no in pc.unique(messages["partition_no"]):
        partition = messages.filter(pc.equal(messages["partition_no"], partition_no))
        pq.write_table(partition, tmp_path / f"topic/{partition_no}.parquet")
    read_options = {"maxFilesPerTrigger": "1"}
    source = Source(
        TOPIC_FOLDER, f"{tmp_path}/topic", start="oldest", options=read_options
    )
    result = JOBS[name](
        spark, medium_dir, StreamConfig(source, f"{tmp_path}/view", AVAILABLE_NOW)
    )
    assert_matches_sql(result, get_reference_sql(name), medium_dir)


@make_job_params(
    [
        name
        for name in jobs_taking("folder")
        if not name.startswith(("publish_", "search_"))
    ],
    always="route_by_topic apply_lexicon_edits expire_old_posts train_sentiment_classifier",
)
def test_rerun_into_same_output_dir_is_idempotent(spark, odd_dir, tmp_path, name):
    first_result = collect_rows(JOBS[name](spark, odd_dir, str(tmp_path)))
    assert_rows(JOBS[name](spark, odd_dir, str(tmp_path)), first_result)
