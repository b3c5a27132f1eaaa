import os

import corpus_pipeline
from pulsekit.sources.tables import read_table


def test_stages_keep_the_columns_and_drop_only_what_they_decide(spark, sf_small):
    documents = read_table(spark, sf_small, "documents")
    columns, left = documents.columns, documents
    before = documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf_small)
        assert left.columns == columns, name
    after = left.count()
    assert 0.3 * before < after < before
    encoded = corpus_pipeline.run(spark, sf_small)
    assert encoded.count() == after
    assert encoded.where("decoded_sha256 is null or size(token_ids) <> n_tokens").count() == 0


def test_odd_and_empty_documents(spark, sf_tiny, tmp_path):
    """Made-up rows: nulls, repeated ids and rows, and an empty table."""
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (1, "some words", None, None, 10), (2, "x" * 100_000, "en", "b", 100_000)]
    schema = read_table(spark, sf_tiny, "documents").schema
    for name in ("labels", "benchmark"):
        os.symlink(os.path.join(sf_tiny, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    by_name = [dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row)) for row in rows]
    for given in (by_name, []):
        left = spark.createDataFrame([tuple(row[name] for name in schema.fieldNames()) for row in given], schema)
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, str(tmp_path))
        assert left.count() == (5 if given else 0)
