import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, length

import corpus_pipeline
from helpside.llm import queries
from helpside.llm.scratch import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    preserves_extra_columns,
    split_words,
)


@pytest.fixture
def folder(tmp_path, data_dir) -> str:
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)
    return str(tmp_path)


def test_each_stage_removes_expected_low_quality_or_duplicate_text(spark, data_dir):
    sample_df = queries.read_corpus(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    high_quality_df = sample_df.join(labels_df.where("quality = 1"), "doc_id")
    source_words = (
        high_quality_df.orderBy(desc("n_chars"), "doc_id").first().text.split()
    )
    # Generate synthetic prose by reversing the words of a high-quality document.
    first, second = (
        " ".join(source_words[i + 400 : i : -1]).rstrip(".,") + "." for i in (0, 400)
    )
    injected_docs = {
        5000: first,
        5001: " ".join(f"{word}$$$" for word in first.split()),
        5002: first,
        5003: f"{first} And so on.",
        5004: f"{second}\n{' '.join(first.split()[100:170])}",
    }
    rows = [
        *map(tuple, sample_df["doc_id", "text"].collect()),
        *injected_docs.items(),
        *EDGE_CASE_ROWS,
    ]
    docs_df = store(
        make_corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )

    retained_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and preserves_extra_columns(
            output_rows
        )
        assert all(
            row.n_chars == len(row.text) and split_words(row.text)
            for row in output_rows
        )
        retained_by_stage.append(
            {row.doc_id: row.text for row in output_rows if row.doc_id in injected_docs}
        )
    assert [sorted(ids) for ids in retained_by_stage[:3]] == [
        [5000, 5002, 5003, 5004],
        [5000, 5003, 5004],
        [5000, 5004],
    ]
    assert retained_by_stage[3] == {5000: first, 5004: second} and len(
        output_rows
    ) > 0.65 * len(rows)

    pieces_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert pieces_df.where("start = 0").count() == len(output_rows)


def test_empty_corpus_passes_through_all_stages(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_intermediate_results_are_cleaned_up(spark, folder, monkeypatch):
    def copy_stage(spark, docs_df, folder):
        return store(docs_df)

    make_corpus(spark, [(1, "text")]).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 3)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/scratch-*"))
    result_df = corpus_pipeline.run(spark, folder)
    assert len(set(checkpoint_dir.glob("*/scratch-*")) - existing_dirs) == 1
    assert result_df.collect() == queries.read_corpus(spark, folder).collect()
