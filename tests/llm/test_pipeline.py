import pytest

import corpus_pipeline
from tests.llm.rows import prose, table


def test_stages_keep_clean_documents_and_act(spark, tmp_path):
    good = [(i, prose(i, 150)) for i in range(300)]
    rows = good + [(400, good[5][1]), (401, "too short"), (402, None), (403, prose(900, 100) + " password=abcdef123 " + prose(901, 50))]
    docs = table(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        docs = results[name] = spark.read.parquet(path)
    ids = {name: sorted(r.doc_id for r in df.select("doc_id").distinct().collect()) for name, df in results.items()}
    assert ids["quality rules"] == [*range(300), 400, 403]
    assert len(ids["near duplicates"]) == 301
    assert ids["packing"] == ids["secrets"] == ids["repeated passages"] == ids["near duplicates"]
    clean = {r.doc_id: r for r in results["secrets"].collect()}
    assert "<secret>" in clean[403].text and "abcdef123" not in clean[403].text
    assert clean[7].text == good[7][1] and clean[7].n_chars == len(good[7][1])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, stage):
    docs = table(spark)
    got = stage(spark, docs, "")
    last = stage is corpus_pipeline.STAGES[-1][1]
    ids = {r.doc_id for r in got.select("doc_id").collect()}
    assert ids <= {r.doc_id for r in docs.collect()}
    assert last or got.columns == docs.columns
    assert stage(spark, docs.limit(0), "").count() == 0
