"""All stages in a row over rows made up for the test, with columns whose names the operators use too."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    words = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [words, words, words + " end", "mail me@example.org now please", None, "123", ""] + [f"other text {chr(97 + i)} with some words {chr(98 + i)}" for i in range(12)]
    rows = [(i, t, "en", "s", len(t or ""), 0.5, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, copy int, spans string")
    columns, seen = docs.columns, []
    for i, (_, function) in enumerate(corpus_pipeline.STAGES):
        function(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        seen.append({r.doc_id: r for r in docs.collect()})
        assert i == 4 or docs.columns == columns
    assert set(seen[0]) == set(range(19)) - {4, 5, 6}
    assert set(seen[1]) == set(seen[0]) - {1, 2}
    assert seen[2][3].text == "mail <EMAIL> now please" and seen[2][3].n_chars == 23
    assert all(r.score == 0.5 and r.copy == i and r.spans == "x" for i, r in seen[3].items())
    assert set(seen[4]) == set(seen[3]) and all(r.restored for r in seen[4].values())


def test_documents_without_language_labels_stay(spark, tmp_path):
    texts = ["some words", "été", None, "", "123 !?", "more words here"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.with_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 5}


def test_one_of_each_group_stays_whatever_its_id(spark, tmp_path):
    words = [" ".join(f"{start}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)) for start in ("one", "two", "six")]
    rows = [(1, words[0]), (1, words[0]), (1, words[1]), (None, words[1]), (None, words[1] + " end"), (None, words[2]), (7, words[2]), (8, "short text"), (8, "another text"), (9, None), (9, None)]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    texts = sorted((r.text or "").removesuffix(" end") for r in kept.collect())
    assert kept.columns == ["doc_id", "text"] and texts == sorted([*words, "short text", "another text", ""])
