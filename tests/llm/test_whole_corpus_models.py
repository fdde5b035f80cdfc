"""The conversation trie, whitening and text scores against brute force. All
conversations and texts are made up for the tests."""

import hashlib
import math
import mmap
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litscreen.llm import prefix_trie, text_score, whitening
from litscreen.llm.elias_fano import Growing, PairTrie, probability
from shuffles import shuffled

TURNS = "conv_id long, turn long, role string, text string, node string, part string, depth int"


def trie_by_search(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, convs in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(convs) - 1) * len(k[-1][1].encode()) if k else 0
    return Counter(
        (min(convs), len(k), min(members[k[:-1]]) if k else None, len(convs), children[k], leaves[k], saved[k],
         hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(k)))).encode()).hexdigest())
        for k, convs in members.items())


def random_conversations(seed, many, longest):
    draw = random.Random(seed)
    told = {}
    for c in range(many):
        lent = told[draw.randrange(c)] if c else []
        told[c] = lent[: draw.randint(0, longest)] + [
            (draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "né", "why?"])) for _ in range(draw.randint(0, longest // 3))]
    told[many] = [("user", "on and on")] * 70
    return told


@pytest.mark.parametrize("band", [4, 8])
def test_trie_equals_search_at_any_band_height(spark, band):
    told = random_conversations(band, 60, 12)
    rows = [(c, i or None, r or None, t or None, "n", "p", 0) for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to no conversation", "n", "p", 0))
    ids = spark.createDataFrame([(c,) for c in [*told, None]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids, band=band)
    assert Counter(map(tuple, got.collect())) == trie_by_search(told)


def test_trie_of_repeated_turns_and_of_nothing(spark):
    rows = [(1, 3, "user", "again", "n", "p", 0)] * 2 + [(2, 3, "user", "again", "n", "p", 0)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert Counter(map(tuple, got.collect())) == trie_by_search({1: [("user", "again")] * 2, 2: [("user", "again")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_ids_of_one_node_are_digested_in_order_over_many_pieces(spark):
    ids = spark.range(20_000).select((F.col("id") * 3).alias("conv_id"))
    root = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), ids).collect()
    wanted = hashlib.sha256(",".join(str(3 * i) for i in range(20_000)).encode()).hexdigest()
    assert [(r["n_convs"], r["ends_sha256"]) for r in root] == [(20_000, wanted)]


def test_whitening_equals_a_symmetric_eigensolver_far_from_the_origin(spark):
    draw = np.random.default_rng(5)
    values = draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) + 1e6
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(values)]
    unusable = [(900, None, 0.5), (901, [], 0.5), (902, [float("nan")] * 12, 0.5), (903, [None] * 12, 0.5), (904, [float("inf")] * 12, 0.5)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, component double")
    got = whitening.whiten(table, components=3).toPandas()
    variances, directions = np.linalg.eigh(np.cov(values.T, bias=True))
    wanted = (values - values.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-6) and len(got) == 900
    assert np.allclose(np.sort(got["explained"].unique())[::-1], variances[::-1][:3] / variances.sum())
    assert got["identity_error"].max() < 1e-6 and set(got["n"]) == {300}


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema))
    assert same.count() == 0 and same.columns == whitening.whiten(spark.createDataFrame([], schema)).columns
    one_way = whitening.whiten(spark.createDataFrame([(None, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted(round(abs(r["whitened"]), 9) for r in one_way) == [1, 1] and {r["component"] for r in one_way} == {1}
    with pytest.raises(ValueError, match="from 1 to 2"):
        whitening.fit(spark.createDataFrame([(1, [1.0]), (2, [3.0, 2.0])], schema))


def test_factor_and_rotation_of_a_singular_matrix():
    base = np.random.default_rng(2).standard_normal((9, 4))
    factor = whitening.pivoted_cholesky(base @ base.T)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, base @ base.T)
    columns = whitening.orthogonal_columns(factor)
    products = columns.T @ columns
    assert np.allclose(products, np.diag(np.diag(products))) and np.allclose(columns @ columns.T, base @ base.T)


@pytest.mark.parametrize("top", [1, 5, 3000, 2**40, 2**64 - 1])
@pytest.mark.parametrize("many", [1, 4, 3000])
def test_growing_numbers_are_read_back_anywhere(top, many):
    numbers = np.sort(np.random.default_rng(top % 97).integers(0, top, many, dtype=np.uint64, endpoint=True))
    at = np.random.default_rng(1).permutation(many)
    assert (Growing.of(numbers)[at] == numbers[at]).all()


def test_pair_trie_on_a_mapped_file(tmp_path):
    draw = np.random.default_rng(3)
    pairs = np.unique(np.stack([draw.zipf(1.5, 20_000) % 500 * 2**50, draw.integers(0, 2**32, 20_000)], 1), axis=0).astype(np.uint64)
    chances = draw.random(len(pairs)) * 0.99 + 0.01
    (tmp_path / "pairs").write_bytes(PairTrie.build(pairs[:, 0], pairs[:, 1], chances))
    with open(tmp_path / "pairs", "rb") as file:
        trie = PairTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        assert np.allclose(probability(trie.find(pairs[:, 0], pairs[:, 1])), chances, rtol=1e-3)
        known = {tuple(p) for p in pairs.tolist()}
        others = np.stack([pairs[:, 0], pairs[:, 1] ^ np.uint64(1)], 1)
        others = np.array([p for p in others.tolist() if tuple(p) not in known], np.uint64)
        assert not probability(trie.find(others[:, 0], others[:, 1])).any()
        assert not probability(trie.find(pairs[:, 0] + np.uint64(7), pairs[:, 1])).any()
    assert not probability(PairTrie(PairTrie.build(*pairs[:0].T, chances[:0])).find(*pairs[:5].T)).any()


def expected_scores(texts, teaches):
    words = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    alone, pairs = Counter(), Counter()
    for w, learn in zip(words, teaches):
        if learn:
            alone.update(w)
            pairs.update(zip([b"\n"] + w, w))
    total, prior = alone.total(), text_score.PRIOR_WORDS
    for i, w in enumerate(words):
        chance = {x: (alone[x] + 1) / (total + len(alone) + 1) for x in w}
        mixed = [(pairs[a, b] + prior * chance[b]) / (alone[a] + prior) for a, b in zip([b"\n"] + w, w)]
        yield i, len(w), sum(x in alone for x in w), total, sum(math.log10(chance[x]) for x in w), sum(map(math.log10, mixed))


@pytest.mark.parametrize("sizes", [{}, {"block_words": 300, "shard_words": 500}])
def test_text_scores_equal_plain_counting(spark, sizes):
    draw = random.Random(1)
    texts = [None, "", " \t\n", "The THE the", "É é\x0b x", "one two " * 900]
    texts += [" ".join(draw.choice(["the", "of", "a", f"w{draw.randint(0, 300)}"]) for _ in range(draw.randint(0, 80))) for _ in range(120)]
    rows = [(i, t, i % 7 != 2, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    got = {r["doc_id"]: tuple(r) for r in text_score.score(docs, F.col("learn"), **sizes).collect()}
    assert len(got) == len(texts)
    for row in expected_scores(texts, [r[2] for r in rows]):
        mine = got[row[0]]
        assert mine[:4] == row[:4] and math.isclose(mine[4], row[4]) and abs(mine[5] - row[5]) < 2e-4 * row[1]


def test_text_scores_move_few_bytes_a_word(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 50_000}" for _ in range(400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    moved = shuffled(text_score.score(docs, F.lit(True), shard_words=20_000))
    assert 0 < sum(size for size, _ in moved) < 80_000 * 2.4


def test_text_scores_without_a_lesson_and_without_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None), (1, "some words")], "doc_id long, text string")
    got = text_score.score(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in got) == [
        (1, 0, 0, 0, 0), (3, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert text_score.score(docs.limit(0), F.lit(True)).count() == 0
