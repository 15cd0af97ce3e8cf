import corpus_pipeline
from eventide.llm import packing


def test_every_stage_acts_and_keeps_clean_documents(spark, sf001, scratch):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    docs, ids = documents, [{r.doc_id for r in documents.select("doc_id").collect()}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{number}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        assert docs.schema == documents.schema
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2]
    rejected = {i for i in ids[0] - ids[2] if i in labels}
    assert all(i not in ids[2] for i, quality in labels.items() if quality == 0)
    long = {r.doc_id for r in documents.where("size(split(text, ' ')) > 80").collect()}
    assert sum(labels[i] for i in rejected & long) <= 0.02 * len(labels)
    assert len(ids[3]) < len(ids[2]) and len(ids[4]) == len(ids[3])
    length = {r.doc_id: r.n_chars for r in before.collect()}
    assert any(r.n_chars < length[r.doc_id] for r in docs.collect())


def test_run_returns_packed_pieces(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.columns == [field.split()[0] for field in packing.PIECE_SCHEMA.split(", ")]
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0 < pieces.count()
