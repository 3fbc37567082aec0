"""Tests for the pipeline stages on injected cases. The noisy text and secret are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from evenkeel.llm.quality import fit_quality_model
from evenkeel.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from evenkeel.plans.lineage import materialize
from tests.llm.corpus import document_rows, table_rows


def test_each_stage_filters_or_transforms_expected_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    items = [row["text"] for row in table_rows(sample_dir, "benchmark")]
    good_ids = {
        row["doc_id"] for row in table_rows(sample_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in table_rows(sample_dir, "documents")
        if row["doc_id"] in good_ids
    ]
    candidates = (
        t for t in texts if len(t) > 2000 and not any(s in t for s in ["=", *items])
    )
    clean_texts = list({text[:60]: text for text in candidates}.values())[:24]
    injected_texts = {
        100: clean_texts.pop().replace(" ", "$$$ "),
        101: clean_texts[0],
        102: clean_texts[1].replace("\n", " "),
        103: f"{clean_texts.pop()} {items[0]}",
        104: f"{clean_texts.pop()} password=made-up-value",
    }
    texts_with_ids = [*enumerate(clean_texts), *injected_texts.items()]
    rows = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in texts_with_ids]
    model = fit_quality_model(
        read_documents(spark, sample_dir), read_labels(spark, sample_dir)
    )
    monkeypatch.setattr(corpus_pipeline, "fit_quality_model", lambda *_: model)
    document_rows(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("benchmark.parquet", "labels.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    remaining_ids = {row[0] for row in rows}
    for docs, dropped_ids in zip(outputs, [{100}, {101, 102}, {103}, set()]):
        remaining_ids -= dropped_ids
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    assert outputs[3].filter("doc_id = 104").first().text.endswith(" password=[SECRET]")
    assert all(
        row.n_chars == len(row.text) and row.doc_id in remaining_ids for row in mixed
    )
    assert (
        len(mixed) > len(remaining_ids)
        and max(Counter(row.doc_id for row in mixed).values()) == 2
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs, stage
):
    result = stage(spark, odd_docs, sample_dir)
    assert result.drop("epoch").dtypes == no_docs.dtypes
    assert {row.doc_id for row in result.collect()} >= {None, 5, 6}
    assert stage(spark, no_docs, sample_dir).collect() == []
