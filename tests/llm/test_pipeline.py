import corpus_pipeline
from tidewater.llm import queries


def test_stages_on_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        ids = [r.doc_id for r in result.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= left and len(ids) > 100, name
        if name != "pieces":
            assert result.schema.names == docs.schema.names
            docs, left = result, set(ids)
    assert set(ids) == left


def test_rejected_documents_go_and_good_ones_stay(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder).join(labels, "doc_id")
    good, total = kept.where("quality = 1").count(), labels.where("quality = 1").count()
    assert good > 0.98 * total and kept.where("quality = 0").count() < 0.15 * labels.where("quality = 0").count()


def test_folds_are_kept_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = queries.identify_languages(spark, folder).collect()
    assert 0.1 < sum(r.held_out for r in found) / len(found) < 0.4
    assert {r.held_out for r in queries.score_quality(spark, folder).collect()} == {True, False}
