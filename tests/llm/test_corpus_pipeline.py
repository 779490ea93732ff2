"""Every stage of the corpus pipeline drops what it should and keeps the rest."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string"


def _text(i: int) -> str:
    """Made-up text in an order of its own; every third with an insult, every fourth with junk."""
    words = " ".join(f"w{n}" for n in random.Random(i).choices(range(100), k=40))
    return f"{words}. calm words here. " + ("you grobnik. " if i % 3 == 0 else "kind day. ") + ("@@ ## " * 5 if i % 4 == 1 else "")


def test_stages_drop_planted_documents_and_keep_clean_ones(spark, scratch):
    rows = [(i, _text(i), "en", "web") for i in range(1200)]
    rows += [(5000, _text(2) + "end", "en", "web"), (5001, _text(4), "en", "web"), (5001, _text(9002), "en", "web"), (7, _text(7), "en", "web")]
    rows += [(5002, "kind day. " + " ".join(f"leak{j}" for j in range(30)), "en", "web"), (None, _text(8), "en", "web")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.range(1200).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic", "int(id % 4 != 1) AS quality")
    labels.write.parquet(f"{scratch}/labels.parquet")
    leak = " ".join(f"LEAK{j}" for j in range(5, 20))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = lambda df: sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())
    of = lambda numbers: sorted((i is None, i or 0) for i in numbers)
    extra = [5000, 5001, 5001, 7, 5002, None]

    calm = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert ids(calm) == of([i for i in range(1200) if i % 3] + extra)
    good = corpus_pipeline.drop_low_quality(spark, docs, scratch)
    assert ids(good) == of([i for i in range(1200) if i % 4 != 1] + extra)
    # 5000 and one text of 5001 copy 2 and 4; 7 is there twice; 8 copies the row without an id.
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert ids(single) == of([i for i in range(1200) if i != 8] + [5001, 5002, None])
    assert single.columns == docs.columns
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == of([*range(1200), 5000, 5001, 5001, 7, None])

    final = corpus_pipeline.run(spark, scratch)
    assert ids(final) == of([i for i in range(1200) if i % 3 and i % 4 != 1 and i != 8] + [5001, None])
