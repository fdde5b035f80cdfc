"""Operators on tables: small rows with nulls, copies, ties, empty texts and
columns with clashing names. Insults are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from litscreen import workspace
from litscreen.llm import bit_filter, bpe, language, line_templates, packing, personal_data, simhash, toxicity, vectors
from litscreen.operators import components
from shuffles import shuffled

DOCS = "doc_id long, text string, k string, gone string, score double, dropped_lines int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "k", "g", 0.5, 9) for i, t in enumerate(texts)], DOCS)


def roots_by_search(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)]
    edges += [tuple(sorted(draw.sample(range(300, 400), 2))) for _ in range(60)]
    got = {r["node"]: r["root"] for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == roots_by_search({n for e in edges for n in e}, edges)
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(7)
    texts = [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(12):
        words = [f"w{draw.randint(0, 999)}" for _ in range(120)]
        for _ in range(4):
            words[draw.randrange(120)] = "edit"
            texts.append(" ".join(words))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in rows}
    assert prints == {i: simhash.fingerprint_of(t or "") & (2**64 - 1) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == roots_by_search(prints, pairs)
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_every_close_pair_of_fingerprints_is_linked_once(spark):
    draw = random.Random(9)
    base = [draw.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << k for k in draw.sample(range(64), n)) for b in base for n in range(5)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = [tuple(r) for r in simhash.links(spark.createDataFrame(list(enumerate(signed)), "k long, v long"), key="k", value="v").collect()]
    assert sorted(got) == [(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if (values[i] ^ values[j]).bit_count() <= 3]


@pytest.mark.parametrize("notice", [
    "Posted in the section on travel by {}, read our terms before you copy any of it",
    "Posted by {} in the section on travel, read our terms before you copy any of it",
])
def test_recurring_lines_go_and_the_first_stays(spark, notice):
    texts = [f"Only text number {'abcdefghij'[i]} has this line\n{notice.format(name)}" for i, name in enumerate(
        ["Ann", "Bob", "Cem", "Dora", "Eve", "Finn", "Gus", "Hal"])]
    texts += ["the same copy\nof one text"] * 9 + [None, "", "\n\n"]
    source = documents(spark, texts)
    rows = sorted(line_templates.drop_recurring_lines(source).collect(), key=lambda r: r["doc_id"])
    assert rows[0]["text"] == texts[0] and rows[0]["dropped_lines"] == 0
    for i in range(1, 8):
        assert rows[i]["text"] == texts[i].split("\n")[0] and rows[i]["dropped_lines"] == 1
    assert [r["text"] for r in rows[8:]] == texts[8:]
    assert all(r["k"] == "k" and r["gone"] == "g" for r in rows)
    assert line_templates.drop_recurring_lines(source.limit(0)).count() == 0


def made_up_words(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def without_recurring_lines(spark, texts):
    rows = line_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    return [r["text"] for r in rows]


def test_a_long_passage_in_two_texts_recurs(spark):
    draw = random.Random(11)
    for words in (14, 51):
        passage, first, second = made_up_words(draw, words), made_up_words(draw, 60), made_up_words(draw, 70)
        assert without_recurring_lines(spark, [f"{first}\n{passage}", f"{passage}\n{second}"]) == [f"{first}\n{passage}", second]
    figures = " ".join("1234567890" * 2)
    texts = [f"{first}\n{figures}", f"{second}\n{figures}"]
    assert without_recurring_lines(spark, texts) == texts


def test_copies_and_near_copies_keep_the_same_lines(spark):
    draw = random.Random(12)
    passage = made_up_words(draw, 40)
    body = [made_up_words(draw, 50) for _ in range(6)]
    near = ["\n".join([*body[:i % 6], body[i % 6] + f" edit{'abcdefgh'[i]}", *body[i % 6 + 1:], passage]) for i in range(8)]
    others = [f"{made_up_words(draw, 60)}\n{passage}" for _ in range(7)]
    texts = [near[0], near[0], *near, *others]
    assert without_recurring_lines(spark, texts) == [near[0], near[0], *near, *(t.split("\n")[0] for t in others)]


def test_a_short_line_with_another_name_in_many_texts_recurs(spark):
    draw = random.Random(13)
    bodies = [made_up_words(draw, 30) for _ in range(40)]
    texts = [f"{b}\nPosted by {made_up_words(draw, 1)} in travel" for b in bodies]
    assert without_recurring_lines(spark, texts) == [texts[0], *bodies[1:]]


def test_texts_that_lose_no_line_are_not_shuffled(spark):
    draw = random.Random(14)
    passage = made_up_words(draw, 40)
    texts = [made_up_words(draw, 30) for _ in range(80)] + [f"{made_up_words(draw, 30)}\n{passage}" for _ in range(8)]
    moved = shuffled(line_templates.drop_recurring_lines(documents(spark, texts)))
    assert moved and max(rows for _, rows in moved) < 40


def test_texts_that_lose_all_recurring_lines_are_not_shuffled(spark):
    draw = random.Random(16)
    passage = made_up_words(draw, 40)
    bodies = [made_up_words(draw, 30) for _ in range(40)]
    result = line_templates.drop_recurring_lines(documents(spark, [f"{b}\n{passage}" for b in bodies]))
    moved = shuffled(result)
    assert moved and max(rows for _, rows in moved) < 5
    rows = result.orderBy("doc_id").collect()
    assert [(r["text"], r["dropped_lines"]) for r in rows] == [(f"{bodies[0]}\n{passage}", 0), *((b, 1) for b in bodies[1:])]


def test_lines_that_pass_the_filter_of_contents_by_chance_stay(spark, monkeypatch):
    # A filter this small lets most lines pass.
    monkeypatch.setattr(bit_filter, "SLOT_BITS", 1)
    draw = random.Random(17)
    passages = [made_up_words(draw, 40) for _ in range(60)]
    bodies = [f"{made_up_words(draw, 30)}\n\n{made_up_words(draw, 5)}" for _ in range(60)]
    texts = [f"{b}\n{passages[i]}\n{passages[i - 1]}" for i, b in enumerate(bodies)]
    assert without_recurring_lines(spark, texts) == [f"{bodies[0]}\n{passages[0]}\n{passages[-1]}", *(f"{b}\n{p}" for b, p in zip(bodies[1:-1], passages[1:-1])), bodies[-1]]


def test_short_lines_with_an_open_word_in_either_half_recur(spark):
    draw = random.Random(15)
    for line in ("{} wrote this in travel", "Filed under travel by {}", "Posted {} now ok"):
        bodies = [made_up_words(draw, 30) for _ in range(30)]
        texts = [f"{b}\n{line.format(made_up_words(draw, 1))}" for b in bodies]
        assert without_recurring_lines(spark, texts) == [texts[0], *bodies[1:]]


def test_pieces_cover_every_token_once(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Short. " * 3, "A sentence of some words. " * 400, "word " * 3000, "x" * 5000]
    rows = packing.pack(documents(spark, texts), vocabulary, width=64, with_ids=True).collect()
    codec = bpe.Codec(vocabulary)
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [t for r in mine for t in r["ids"]]
        assert ids == np.frombuffer(codec.encode(text or ""), "<u4").tolist() + [0]
        assert [r["start"] for r in mine] == np.cumsum([0, *(r["length"] for r in mine)]).tolist()[:-1]
    for sequence in {r["sequence_id"] for r in rows}:
        parts = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)]).tolist()[:-1]
        assert sum(n for _, n in parts) <= 64


def test_packing_leaves_no_words_with_idle_workers(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def remembered(batches):
        for batch in batches:
            yield batch.set_column(0, "n", pa.array([len(bpe.codec(vocabulary)._words)] * len(batch), pa.int64()))

    assert packing.pack(documents(spark, [f"some words {i}" for i in range(40)]), vocabulary).count() == 40
    assert {r["n"] for r in spark.range(0, 64, 1, 16).mapInArrow(remembered, "n long").collect()} == {0}


def test_toxicity_of_more_texts_than_are_held_at_once(spark):
    chains = [(["you", "zorkhead", "."], [0, 1, 0]), (["you", "friend", "."], [0, 0, 0])] * 20
    model = toxicity.Chain(["clean", "toxic"], toxicity.word_features, (-1, 0, 1)).fit(chains)
    texts = ["you zorkhead." if i % 7 == 3 else None if i % 7 == 5 else "you friend. " * (i % 3) for i in range(600)]
    rows = documents(spark, texts).coalesce(1).select("doc_id", toxicity.toxicity(model, "text").alias("r")).orderBy("doc_id").collect()
    scores, spans = toxicity.tag(model, [t or "" for t in texts])
    assert [r["r"]["score"] for r in rows] == pytest.approx(scores.tolist())
    assert [[tuple(s) for s in r["r"]["spans"]] for r in rows] == spans and spans[3] == [(4, 12)]


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_VECTORS", 16)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.17 * rng.standard_normal(24)).tolist(), i % 3) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, [2 * x for x in rows[0][1]], 0), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 24, 0),
             (305, [None] * 24, 0), (306, [float("nan")] * 24, 0), (307, [], 0), (308, [1.0, 2.0], 0)]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and len(v) == 24 and None not in v and np.linalg.norm(v) > 0}
    labels = {i: label for i, _, label in rows}
    pairs = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and usable[a] @ usable[b] >= 0.98]
    assert len(pairs) > 100
    roots = roots_by_search(labels, pairs)
    for i in labels:
        assert got[i]["n_links"] == sum(i in p for p in pairs)
        assert got[i]["component_id"] == roots[i] and got[i]["kept"] == (roots[i] == i)


def test_links_of_short_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = [(100 * dims + i, rng.standard_normal(dims).tolist(), 0) for dims in range(2, 7) for i in range(60)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    near = {a: sum(a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98 for b in unit) for a in unit}
    assert {r["vec_id"]: r["n_links"] for r in got} == near


def test_linking_vectors_writes_each_vector_once(spark, monkeypatch, scratch):
    monkeypatch.setattr(vectors, "staged", lambda rows, label: workspace.staged(rows, f"{os.path.basename(scratch)}-{label}"))
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(64).tolist(), 0) for i in range(3000)]
    assert vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).count() == 3000
    folder = Path(workspace.new_folder(spark, "x").removeprefix("file:")).parent
    written = sum(f.stat().st_size for f in folder.glob(f"{os.path.basename(scratch)}-*/*.parquet"))
    assert 3000 * 64 * 8 < written < 1.5 * 3000 * 64 * 8


@pytest.fixture(scope="module")
def corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


def test_language_is_right_on_documents_it_has_not_seen(corpus):
    docs, _ = corpus
    held = F.col("doc_id") % 5 == 0
    model = language.train(docs.where(~held))
    named = docs.where(held & F.col("lang").isNotNull()).select("lang", language.language(model, "text")["lang"].alias("named"))
    assert named.where("lang = named").count() >= 0.97 * named.count()


def test_toxicity_training_passes_over_nulls_and_needs_both_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (None, "no id"), (1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 0), (3, None)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = toxicity.train(docs, some)
        assert [r[0] for r in docs.select(toxicity.toxicity(model, "text")["score"]).collect()] == pytest.approx([0] * 4, abs=0.01)


def test_toxicity_on_documents_it_has_not_seen(corpus):
    docs, labels = corpus
    both = docs.join(labels, "doc_id")
    held = F.col("doc_id") % 3 == 1
    model = toxicity.train(docs, labels.where(~held))
    rows = both.where(held).select("toxic", toxicity.toxicity(model, "text")["score"].alias("s")).collect()
    toxic, clean = ([r["s"] for r in rows if r["toxic"] == y] for y in (1, 0))
    assert np.mean(np.array(toxic) >= 0.7) >= 0.6 and np.mean(np.array(clean) >= 0.7) <= 0.02


def test_redaction_keeps_nulls_and_clean_texts(spark):
    texts = [None, "", "nothing here", "write to jo@ex.org or 10.0.0.1"]
    got = documents(spark, texts).select("doc_id", personal_data.redacted("text").alias("t")).orderBy("doc_id").collect()
    assert [r["t"] for r in got] == [None, "", "nothing here", "write to <email> or <ip>"]
