"""The corpus pipeline on rows with odd ids. All texts are made up, insults and
addresses included."""

import random

import corpus_pipeline
from shuffles import shuffled


def test_one_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "a text that nobody else has"), (7, "said twice under one id"), (7, "said twice under one id"),
            (None, "copied from a numbered row"), (9, "copied from a numbered row"), (3, "the first of two"), (3, "another text with that id"),
            (None, "copied without any id"), (None, "copied without any id")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[1], rows[4], rows[5], rows[6], rows[7]], key=str)


def test_texts_without_a_copy_are_not_shuffled(spark):
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(30))) for i in range(80)]
    rows += [(100 + i, rows[i][1]) for i in range(3)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    moved = shuffled(kept)
    assert moved and max(n for _, n in moved) < 40
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_the_whole_pipeline_with_nulls_and_repeated_ids(spark, scratch):
    draw = random.Random(8)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))

    toxic = [f"{prose(30)} you blithering dunderhead {prose(5)}." for _ in range(40)]
    clean = [f"{prose(40)}." for _ in range(80)]
    passage, copied = prose(60), prose(50)
    rows = [(i, t) for i, t in enumerate(toxic + clean)]
    rows += [(500, f"{prose(40)}\n{passage}"), (501, f"{passage}\n{prose(40)}"), (None, copied), (502, copied), (502, copied), (None, None),
             (503, ""), (504, f"Write to anna@mail.example.org, {prose(20)}")]
    rows = [(i, t, "en", None, len(t or "")) for i, t in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(120)] + [(None, 1), (503, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).select("doc_id", "length").collect()
    kept = {r["doc_id"] for r in pieces}
    assert not kept & set(range(40)) and set(range(40, 120)) | {500, 501, 502, 504} <= kept
    words = {i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in (500, 501, 502)}
    assert words[501] < 0.7 * words[500]  # the passage stays in one of the two
    assert sum(r["length"] for r in pieces if r["doc_id"] is None) <= 1  # of the copies, one with an id stays
