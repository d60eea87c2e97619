"""The whole corpus pipeline over one small table. All texts are made up."""

import random

import corpus_pipeline


def test_decisions_take_effect(spark, scratch):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice("aeiou") for _ in range(n))
    item = "A farmer sells 3 baskets of pears and then 5 baskets of plums at the market. How many baskets were sold?"
    texts = [prose(60) for _ in range(120)]
    texts[::4] = [f"{t} vilebrute scumling" for t in texts[::4]]
    texts[1], texts[2], texts[3] = texts[5] + " more", f"{prose(30)} {item}", f"{prose(30)} write to ann.b@mail.example now"
    rows = [(i, t, "a", 1, 2.5, "b") for i, t in enumerate([*texts, None, ""])]
    # Columns whose names the stages also use inside
    spark.createDataFrame(rows, "doc_id long, text string, score string, base int, spans double, _row string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, scratch)
        assert documents.columns == ["doc_id", "text", "score", "base", "spans", "_row"]
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    assert kept == {i for i in range(122) if i >= 120 or i % 4 and i not in (2, 5)}
    text = next(r.text for r in documents.where("doc_id = 3").collect())
    assert text.endswith("write to <email> now")
