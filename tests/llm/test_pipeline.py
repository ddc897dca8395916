import pytest

import corpus_pipeline
from cohortscope.llm import queries


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        after = docs.count()
        assert 0.8 * before < after <= before, name
        before = after
    assert corpus_pipeline.run(spark, root).count() == before


def test_stages_take_odd_tables(spark, data_dir, prose):
    """Null and repeated ids, repeated rows and columns named like results.  All texts are made up."""
    root = str(data_dir / "sf0.001")
    known = spark.read.parquet(f"{root}/documents.parquet").where("lang = 'en'").select("text").limit(40).collect()
    texts = [f"{r.text}\n{prose(60)}" for r in known]
    rows = [(i if i % 4 else None, t, "en", None, len(t), 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    rows += rows[:8] + [(None, None, None, None, None, 1, 2, 3, 4, 5), (7, "", "en", None, 0, 1, 2, 3, 4, 5)]
    shape = "doc_id long, text string, lang string, source string, n_chars long, score int, rejected int, items int, n_words int, n_lines int"
    docs = spark.createDataFrame(rows, shape).repartition(3).checkpoint()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.columns == docs.columns and stage(spark, docs.limit(0), root).count() == 0
        result = found.collect()
        assert all(tuple(r)[5:] == (1, 2, 3, 4, 5) for r in result)
        kept[name] = [r.text for r in result]
    assert sorted(kept["language identification"]) == sorted(texts + texts[:8])
    assert len(kept["line deduplication"]) == len(rows)
    distinct = corpus_pipeline.simhash.near_duplicates(docs, id_col="text").select("component_id").distinct().count()
    near = kept["near-duplicate removal"]
    assert len(near) == len(set(near)) == distinct >= 30
    assert None in kept["benchmark decontamination"] and "" in kept["benchmark decontamination"]
    assert corpus_pipeline.tokenize(spark, docs, root).count() == len(rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.documents_without_template_lines, queries.near_duplicate_documents, queries.document_languages,
        queries.document_tokens, queries.contaminated_documents, queries.document_licenses,
        queries.documents_without_repeated_substrings,
    ],
)
def test_document_queries_return_every_document(spark, data_dir, query):
    root = str(data_dir / "sf0.001")
    assert query(spark, root).select("doc_id").distinct().count() == spark.read.parquet(f"{root}/documents.parquet").count()
