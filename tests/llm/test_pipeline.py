import random

import corpus_pipeline
from odd_rows import documents


def write_tables(spark, folder, empty=False):
    """Made-up documents with one of each kind that a stage has to drop."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(6000)]
    texts = [" ".join(rng.choices(words, k=70)) for _ in range(240)]
    for i in range(0, 200, 4):
        texts[i] += " snotface"
    texts[201] = "short"
    texts[203] = texts[202]
    leak = " ".join(rng.choices(words, k=12))
    texts[205] += " " + leak
    docs = documents(spark, texts, empty).drop("score", "Fingerprint")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_its_own_kind(spark, tmp_path):
    write_tables(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {row["doc_id"] for row in packed.select("doc_id").collect()}
    clean = {100 + i for i in range(240) if not (i < 200 and i % 4 == 0)} - {301, 303, 305}
    assert ids - {4, 5, None} == clean
    assert packed.count() == packed.select("sequence_id", "offset").distinct().count()


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, empty=True)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
