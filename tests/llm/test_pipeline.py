"""The corpus pipeline over odd rows, stage by stage. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
import pytest

from corpus_texts import prose


@pytest.fixture(scope="module")
def corpus(spark, odd_texts, tmp_path_factory):
    """A data folder whose documents repeat, are null or empty, or hold an insult."""
    line = prose(70, 20)
    texts = [*odd_texts, *[f"{prose(n, 60)}\n{line}\n{prose(900 + n, 9)}" for n in range(60)]]
    texts += [f"{prose(100 + n, 50)}. you {('blarg', 'snorkig')[n % 2]} there." for n in range(30)] + [texts[20]] * 3
    docs = [(n, t, "en", None if n % 7 == 0 else f"src{n % 3}", len(t or "")) for n, t in enumerate(texts)]
    labels = [(n, 1, int("there." in (t or ""))) for n, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, line


def test_each_stage_takes_effect(spark, corpus):
    folder, docs, line = corpus
    clean = corpus_pipeline.clean_documents(spark, docs, folder)
    assert clean.columns == docs.columns
    assert clean.filter("text like '%there.'").count() == 0 and clean.count() == docs.count() - 30
    unlined = corpus_pipeline.without_shared_lines(spark, clean, folder)
    assert unlined.count() == clean.count() and unlined.filter(unlined.text.contains(line)).count() == 1
    assert unlined.filter("text is not null and n_chars != length(text)").count() == 0
    single = corpus_pipeline.one_of_each_group(spark, unlined, folder)
    assert single.columns == docs.columns and 0 < unlined.count() - single.count() <= 5
    mixed = corpus_pipeline.mixed_sources(spark, single, folder)
    assert mixed.columns == docs.columns and mixed.join(single, "doc_id", "left_anti").count() == 0
    tokens = corpus_pipeline.tokens(spark, mixed, folder)
    assert tokens.count() == mixed.count() and tokens.filter("n_tokens * 4 != octet_length(tokens)").count() == 0


def test_empty_table_passes_all_stages(spark, corpus):
    folder, docs, _ = corpus
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
