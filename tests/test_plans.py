"""Tests for physical plan properties that determine performance on large tables."""

import re

from postpulse.operators.ordering import top_n_per_group
from postpulse.operators.scoring import score
from postpulse.plans import dashboard, trends
from postpulse.plans.inputs import Inputs
from tests.support import partition_sizes, physical_plan


def pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))


def test_scoring_avoids_shuffles_and_python_udfs(spark, odd_dir, lexicon):
    plan = physical_plan(score(Inputs(spark, odd_dir).table("search_results"), lexicon))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_filter_on_label_does_not_score_twice(spark, odd_dir, lexicon):
    scored = score(Inputs(spark, odd_dir).table("search_results"), lexicon)
    plan = physical_plan(scored.filter("sentiment = 'Negative' AND lang = 'en'"))
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(lang,en)" in pushed_filters(plan)


def test_filter_on_decoded_fields_does_not_parse_twice(spark, odd_dir):
    decoded = (
        Inputs(spark, odd_dir).messages().filter("lang = 'en' AND text IS NOT NULL")
    )
    assert physical_plan(decoded).count("from_json") == 1


def test_feed_pushes_down_time_filter_and_avoids_full_sort(spark, medium_dir):
    plan = physical_plan(dashboard.dashboard_feed(spark, medium_dir))
    assert "GreaterThanOrEqual(timestamp" in pushed_filters(plan)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "Coalesce" not in plan


def test_stats_and_trends_prune_text_column(spark, odd_dir):
    for job in (
        dashboard.sentiment_stats,
        trends.sentiment_trend_hourly,
        trends.score_histogram,
    ):
        assert "text:string" not in physical_plan(job(spark, odd_dir))


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir):
    map_side_plan = physical_plan(Inputs(spark, odd_dir).archived_posts()).split(
        "Exchange"
    )[-1]
    assert re.search(r"WindowGroupLimit .*Partial", map_side_plan)


def test_large_top_n_applies_group_limit_before_shuffle(spark, odd_dir):
    top_rows = top_n_per_group(
        Inputs(spark, odd_dir).archive(), ["lang"], ["timestamp"], 1_000
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(top_rows).split("Exchange")[-1]
    )


def test_only_unsplittable_tables_are_repartitioned(spark, large_dir, tmp_path):
    single_file_df = Inputs(spark, large_dir).texts("search_results")
    assert len(partition_sizes(single_file_df)) == spark.sparkContext.defaultParallelism
    single_file_df.write.parquet(f"{tmp_path}/search_results.parquet")
    assert "Exchange" not in physical_plan(
        Inputs(spark, str(tmp_path)).texts("search_results")
    )
