"""The corpus pipeline on small tables made up for the test."""

import corpus_pipeline


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    """Made-up documents, a third of them marked toxic by one word; some are
    copies, and some have no text or source."""
    rows = []
    for i in range(300):
        words = [f"w{(i * 7 + j * j) % 211}" for j in range(30)] + (["vile"] * 3 if i % 3 == 0 else [])
        rows.append((i, " ".join(words), "en", ["a", "b", None][i % 5 % 3], 100))
    rows += [(300 + i, rows[1][1], "en", "a", 100) for i in range(20)] + [(400, None, None, None, None), (401, "", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "ids", "n_tokens"]
    found = encoded.collect()
    kept = {r.doc_id for r in found}
    assert not any(i < 300 and i % 3 == 0 for i in kept)
    assert len(kept & {1, *range(300, 320)}) <= 1 and len(kept) > 100
    assert all(r.n_tokens == len(r.ids) for r in found)
