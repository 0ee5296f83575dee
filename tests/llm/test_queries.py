"""Tests for the built-in corpus jobs on the sample tables."""

import html
import re
import zlib

import pandas as pd

from postpulse.llm import queries
from postpulse.llm.__main__ import main


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_job_with_input_columns(job, spark, data_dir, *table_names):
    """Run a job, check that its row count matches the first table, and join the tables to its result."""
    result = job(spark, data_dir).toArrow().to_pandas()
    assert len(result) == len(table(data_dir, table_names[0]))
    for name in table_names:
        result = result.merge(table(data_dir, name), on=result.columns[0])
    return result


def held_out(rows, fold, of):
    fold_ids = rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % of)
    assert (rows.held_out == (fold_ids == fold)).all()
    return rows[rows.held_out]


def test_shards_are_balanced_with_correct_text_sizes_and_checksums(spark, medium_dir):
    rows = run_job_with_input_columns(
        queries.stratified_shards, spark, medium_dir, "documents"
    )
    text_bytes = rows.text.fillna("").map(str.encode)
    assert (rows["size"] == text_bytes.map(len) + 1).all()
    assert (rows.text_crc32 == text_bytes.map(zlib.crc32)).all()
    counts = rows.shard.value_counts()
    assert sorted(counts.index) == [*range(16)] and counts.max() - counts.min() <= 1


def test_source_mix_is_within_tolerance_of_targets(spark, medium_dir):
    rows = run_job_with_input_columns(
        queries.source_mix, spark, medium_dir, "documents"
    )
    sources = rows.groupby("source_x").agg({"taken": "sum", "target": "max"})
    assert abs(sources.target.sum() - rows["size"].sum()) < 1e-3
    assert (sources.taken - sources.target).abs().max() < rows["size"].max()
    assert (rows.taken <= 3 * rows["size"]).all()


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    rows = held_out(
        run_job_with_input_columns(queries.languages, spark, medium_dir, "documents"),
        0,
        of=5,
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.98
    assert rows.rejected.mean() <= 0.01


def test_flags_held_out_toxic_documents(spark, medium_dir):
    rows = run_job_with_input_columns(
        queries.toxicity_scores, spark, medium_dir, "documents", "labels"
    )
    flag_rates = held_out(rows, 2, of=4).groupby("toxic").predicted.mean()
    assert flag_rates[1] >= 0.7 and flag_rates[0] <= 0.05


def test_predicts_quality_of_held_out_documents(spark, medium_dir):
    rows = run_job_with_input_columns(
        queries.quality_scores, spark, medium_dir, "documents", "labels"
    )
    pass_rates = held_out(rows, 1, of=3).groupby("quality").predicted.mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.25


def test_page_texts_match_article_blocks(spark, medium_dir):
    for row in run_job_with_input_columns(
        queries.page_texts, spark, medium_dir, "pages"
    ).itertuples():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_flags_verbatim_contamination_with_few_false_positives(spark, medium_dir):
    rows = run_job_with_input_columns(
        queries.benchmark_contamination, spark, medium_dir, "documents"
    )
    benchmark_items = [*table(medium_dir, "benchmark").text]
    has_exact_match = rows.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert has_exact_match.any() and rows.contaminated[has_exact_match].all()
    assert rows.contaminated[~has_exact_match].mean() <= 0.005


def test_job_runs_from_cli(spark, medium_dir, tmp_path):
    main(
        [
            "embedding_duplicates",
            "--data",
            medium_dir,
            "--output",
            f"{tmp_path}/groups.parquet",
        ]
    )
    groups = table(tmp_path, "groups")
    vectors = table(medium_dir, "embeddings")
    assert sorted(groups.vec_id) == sorted(vectors.vec_id)
