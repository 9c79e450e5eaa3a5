"""The stages that turn documents into tokens."""

from __future__ import annotations

import pytest

import corpus_pipeline
from daybook.sources.tables import read_table


def test_all_stages(spark, small_tables, tmp_path):
    found = corpus_pipeline.run(spark, small_tables, str(tmp_path / "out"))
    assert 0 < found.count() < read_table(spark, small_tables, "documents").count()
    assert found.where("not round_trip or doc_id is null").isEmpty()


def test_a_stopped_run_goes_on(spark, small_tables, tmp_path, monkeypatch):
    done = []

    def stage(name, fails=False):
        def run(spark, docs, tables_dir):
            done.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.limit(5)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small_tables, str(tmp_path / "out"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b")])
    assert corpus_pipeline.run(spark, small_tables, str(tmp_path / "out")).count() == 5
    assert done == ["a", "b", "b"]


def test_stages_with_odd_and_without_documents(spark, small_tables, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, small_tables).columns == docs.columns
            assert stage(spark, docs, small_tables).count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small_tables).count() == docs.count()


def test_all_documents_stay_without_toxicity_labels(spark, odd_docs, tmp_path):
    for labels in ([], [(1, None)], [(3, 1), (4, 1)]):
        tables = str(tmp_path / f"labels-{len(labels)}")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
        assert corpus_pipeline.remove_toxic(spark, odd_docs, tables).count() == odd_docs.count()
