"""Tests that results stay correct when shuffle output and cached blocks are repeatedly lost.

This simulates executor loss. A local session has no separate executor to kill, so a background
thread unregisters map outputs and evicts cached blocks instead.
"""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.plans.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql

# These jobs number rows, depend on partitioning, cache or iterate, so a retry could change results.
RETRY_SENSITIVE_JOBS = [
    "export_newest_first",
    "author_sentiment_profiles",
    "hashtag_pairs",
    "hashtag_clusters",
    "ingest_lag_by_day",
    "grow_lexicon",
    "negative_repost_reach",
    "stream_negative_streaks",
    "stream_repost_matches",
]


def keep_losing_data(spark, finished):
    """Drop one map output per completed shuffle and evict cached RDDs until `finished` is set.

    Return the number of invalidated shuffles that Spark recomputed.
    """
    jsc = spark.sparkContext._jsc
    tracker = jsc.sc().env().mapOutputTracker()
    block_manager = jsc.sc().env().blockManager()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def is_complete(shuffle_id):
        missing = tracker.findMissingPartitions(shuffle_id)
        has_outputs = (
            missing.isDefined() and tracker.getNumAvailableOutputs(shuffle_id) > 0
        )
        return has_outputs and missing.get().isEmpty()

    preexisting = get_shuffle_ids()
    invalidated = set()
    recomputed = set()
    evicted = set()
    while not finished.wait(0.005):
        for shuffle_id in filter(
            is_complete, get_shuffle_ids() - preexisting - recomputed
        ):
            if shuffle_id in invalidated:
                recomputed.add(shuffle_id)
                continue
            tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
            invalidated.add(shuffle_id)
            for rdd_id in {
                info.id() for info in jsc.sc().getRDDStorageInfo()
            } - evicted:
                block_manager.master().removeRdd(rdd_id, False)
                evicted.add(rdd_id)
    return len(recomputed)


@pytest.mark.exhaustive
@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", RETRY_SENSITIVE_JOBS)
def test_results_are_unchanged_after_simulated_executor_loss(spark, medium_dir, name):
    finished = threading.Event()
    with ThreadPoolExecutor() as pool:
        recompute_count_future = pool.submit(keep_losing_data, spark, finished)
        try:
            assert_matches_sql(
                JOBS[name](spark, medium_dir), get_reference_sql(name), medium_dir
            )
        finally:
            finished.set()
    assert recompute_count_future.result() > 0
