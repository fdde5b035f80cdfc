"""Operators on single texts, against brute force and exact round trips. All
personal data, credentials and insults in these rows are made up."""

import json
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from litscreen.llm import bpe, crf, language, licences, minhash, packing, personal_data, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "\n\n", "a", "  two  spaces \n and\ttabs ", "it's 12,000 “quotes” — ok?", "日本語のテキスト", "😀" * 50, "x" * 40_000, " " * 9_000 + "end", "<|endoftext|>"]


def mixed_texts(n, seed=3):
    draw = random.Random(seed)
    parts = ["a", "b", "the", "  ", " ", "\n", "\t", "'s", "é", "日本", "1", "23", "!!", "...", "ing", "aaaa", "\x1c", "😀"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def test_tree_encoding_equals_direct_encoding(ranks, monkeypatch):
    direct = tiktoken.Encoding("direct", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks_of(ranks), special_tokens={})
    for chars, size in ((1 << 14, 1 << 10), (8, 6)):  # whole leaves, then joins everywhere
        monkeypatch.setattr(bpe, "LEAF_CHARS", chars)
        monkeypatch.setattr(bpe, "LEAF_BYTES", size)
        codec = bpe.Codec(ranks)
        for text in [*mixed_texts(1500), *(t for t in ODD if len(t) < 10_000)]:
            ids = codec.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == direct.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_json_vocabulary_gives_the_tokenizers_ids():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    codec = bpe.Codec(bpe.read_vocabulary(path))
    for text in [*mixed_texts(500), *ODD]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def plan_cost(places, costs, cuts, width):
    price, last = 0, 0
    by_place = dict(zip(places, costs))
    for cut in cuts:
        assert 0 < cut - last <= width
        price += width - (cut - last) + by_place[cut]
        last = cut
    assert last == places[-1]
    return price


def test_window_plan_is_the_cheapest():
    draw = random.Random(1)
    for _ in range(300):
        width = draw.randint(3, 12)
        places = np.cumsum([draw.randint(1, min(width, 5)) for _ in range(draw.randint(1, 12))]).tolist()
        costs = [draw.choice([0, 2, 5]) for _ in places]
        best = {0: 0}
        for place, cost in zip(places, costs):
            best[place] = min(best[p] + width - (place - p) + cost for p in best if place - p <= width)
        assert plan_cost(places, costs, packing.plan_windows(places, costs, width), width) == best[places[-1]]


def spans_by_search(text):
    found = []
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(digits[::-1])]
            if {
                "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]():
                found.append((kind, *m.span()))
    return found


def test_exact_personal_data_equals_pattern_search():
    draw = random.Random(5)
    parts = ["a", ".", "@", "1", "25", "255", "300", "+", "-", " ", "(", "b.c", "_", "%", "4111111111111111", "é", "+1"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 22)))
        assert personal_data.exact_spans(text) == spans_by_search(text)
    assert personal_data.exact_spans("1" * 200_000) == []


def test_trained_field_finds_credentials_and_leaves_numbers_alone():
    model = personal_data.train()
    texts = ['we saw token = "9fbc0d4415aa90de1122aabbccddeeff00112233" there', "password=be81aa00c3d4e5f6a7 here",
             "In 2014 some 300 people bought 12 boats.", "", "no digits at all"]
    kinds = [[(k, t[a:b]) for k, a, b in spans] for t, spans in zip(texts, personal_data.all_spans(model, texts))]
    assert kinds[0] == [("secret", "9fbc0d4415aa90de1122aabbccddeeff00112233")]
    assert kinds[1] == [("secret", "be81aa00c3d4e5f6a7")]
    assert kinds[2:] == [[], [], []]


def test_redaction_joins_overlapping_spans():
    assert personal_data._replace("ab cd ef", [("email", 0, 5), ("phone", 3, 8)]) == "<email>"
    assert personal_data._replace("to x@y.z now", [("email", 3, 8)]) == "to <email> now"


def test_fingerprint_likeness_follows_jaccard():
    draw = random.Random(2)
    words = [f"w{draw.randint(0, 10**6)}" for _ in range(900)]
    for kept in (900, 700, 450, 0):
        other = words[:kept] + [f"v{i}" for i in range(900 - kept)]
        a, b = ({tuple(w[i : i + 5]) for i in range(896)} for w in (words, other))
        got = minhash.likeness_of(minhash.fingerprint_of(" ".join(words)), minhash.fingerprint_of(" ".join(other)))
        assert abs(got - len(a & b) / len(a | b)) < 0.12
    for text in ODD:
        assert minhash.fingerprint_of(text) == minhash.fingerprint_of(text)
        assert minhash.likeness_of(minhash.fingerprint_of(text), minhash.fingerprint_of(text)) == 1.0


def test_licence_notices_are_found_anywhere_in_a_line():
    find = licences.scanner(licences.TEMPLATES, licences.THRESHOLD).find
    text = "some words before. Licensed under the Apache License, Version 2.0. And after\nreleased under the mit license"
    assert [f[0] for f in find(text)] == ["Apache-2.0", "MIT"]
    assert find("") == [] and find("the license was lost under the table") == []


def test_licences_are_told_from_their_other_versions_and_relatives():
    find = licences.scanner(licences.TEMPLATES, licences.THRESHOLD).find
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under CC0 1.0.": "CC0-1.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
    }
    for notice, name in notices.items():
        assert [(f[0], f[1]) for f in find(f"Some words. {notice} More words.")] == [(name, 1.0)]


def test_language_model_on_two_small_languages():
    model = language.LanguageModel(["left", "right"]).fit(
        {("left", "abba"): 5, ("left", "baba"): 5, ("right", "xyxy"): 5, ("right", "yxxy"): 5}
    )
    named = model.predict(["baba abba", "xyxy", "", "12 34", "ab " * 5000])
    assert named["lang"].tolist() == ["left", "right", "und", "und", "left"]
    assert named["score"].between(0, 1).all()
    sums = 2.0 ** -model.word_costs(["abba"])
    assert (sums <= 1).all()


@pytest.mark.parametrize("before", [100, 125, 127, 128, 129, 131, 300])
def test_a_secret_is_found_wherever_a_long_line_is_parted(before):
    line = "word " * before + 'token = "c0ffee12deadbeef34abad1dea" in it'
    assert [(k, line[a:b]) for k, a, b in personal_data.all_spans(personal_data.train(), [line])[0]] == [("secret", "c0ffee12deadbeef34abad1dea")]


def test_passwords_of_letters_are_found_and_talk_of_passwords_is_not():
    lines = ["password: bluewhale now", "the password is sesame", "Forgot the password again", "The password is too short."]
    found = personal_data.all_spans(personal_data.train(), lines)
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(lines, found)] == [["bluewhale"], ["sesame"], [], []]


def test_parts_of_chains_label_each_word_once():
    starts = np.array([0, 5, 300, 301, 900])
    read, begins, own = crf._parts(starts, 1200)
    assert read[own].tolist() == list(range(1200)) and np.diff(np.append(begins, len(read))).max() <= crf.CHAIN_WORDS + 2 * crf.OVERLAP_WORDS
    assert [a.tolist() for a in crf._parts(np.zeros(0, int), 0)] == [[], [], []]


def test_toxicity_without_training_rows_is_low():
    model = toxicity.Chain(["clean", "toxic"], toxicity.word_features, (-1, 0, 1)).fit([])
    scores, spans = toxicity.tag(model, ["", "any text. at all", "word " * 3000])
    assert (scores < 0.5).all() and spans == [[], [], []]


def test_labelled_lines_name_known_kinds():
    for line in personal_data.LABELLED_LINES:
        words, labels = personal_data.labelled_line(line, ["none", *personal_data.LEARNED_KINDS])
        assert len(words) == len(labels) and "[[" not in json.dumps(words)
