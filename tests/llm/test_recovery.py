"""Tests that row-numbering and iterative operators are deterministic when shuffle output is lost."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.llm import queries
from tests.support import assert_rows, collect_rows
from tests.test_recovery import keep_losing_data

RETRY_SENSITIVE_JOBS = [
    queries.stratified_shards,
    queries.source_mix,
    queries.near_duplicates,
]


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", RETRY_SENSITIVE_JOBS)
def test_recomputing_lost_shuffle_output_gives_same_result(
    spark, request, medium_dir, job
):
    expected = collect_rows(job(spark, medium_dir))
    stop_event = threading.Event()
    request.getfixturevalue("as_if_huge")
    with ThreadPoolExecutor() as pool:
        fault_injection = pool.submit(keep_losing_data, spark, stop_event)
        try:
            assert_rows(job(spark, medium_dir), expected)
        finally:
            stop_event.set()
    assert fault_injection.result() > 0
