"""Find personal data and credentials in text.

Four kinds have an exact form: e-mail addresses, IPv4 addresses, card numbers
(checked by their check digit) and international phone numbers. What has no
fixed form, such as a local phone number, an identity number, a bank account
or a password, shows in the shapes of words and the words around them. A
linear-chain conditional random field over such shapes, trained from a small
table of labelled lines, finds those by its best path.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from litscreen.llm.crf import TOKEN, Chain, chain_starts
from litscreen.llm.personal_data_examples import LABELLED_LINES

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the trained field finds.
LEARNED_KINDS = ("account", "identity", "local_phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits starts a match at its first digit or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Lines that the trained field reads: a value needs a digit or such a word.
_TELLING = re.compile(r"(?i)[0-9]|passw|passphrase|passcode")
_MARKED = re.compile(r"\[\[(\w+)\|(.*?)\]\]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ sign back over the characters of a mailbox name, but not
    into the address before."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of the four kinds with an exact form, by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def word_features(word: str) -> list[str]:
    """The shape of a word: its kinds of characters and its length. Short
    words without digits also count as themselves, for context."""
    if word.isalpha():
        low = word.lower()
        return ["alpha", "word:" + low] if len(low) <= 12 else ["alpha"]
    digits = sum(c.isdigit() for c in word)
    if not digits:
        return ["mark:" + word]
    if digits == len(word):
        return ["digits", f"digits:{min(digits, 12)}"]
    mixed = "hex" if re.fullmatch(r"[0-9a-fA-F]+", word) else "mixed"
    return [mixed, f"{mixed}:{min(len(word) // 4, 6)}", f"starts:{'d' if word[0].isdigit() else 'a'}"]


def labelled_line(line: str, labels: Sequence[str]) -> tuple[list[str], list[int]]:
    """Words and label numbers of a line in which ``[[kind|text]]`` marks data."""
    words, numbers, done = [], [], 0
    for m in [*_MARKED.finditer(line), None]:
        plain = TOKEN.findall(line[done : m.start() if m else len(line)])
        inside = TOKEN.findall(m[2]) if m else []
        words += plain + inside
        numbers += [0] * len(plain) + [labels.index(m[1])] * len(inside) if m else [0] * len(plain)
        done = m.end() if m else done
    return words, numbers


@functools.lru_cache(maxsize=2)
def train(lines: tuple[str, ...] = LABELLED_LINES) -> Chain:
    """Train the field on labelled lines."""
    labels = ["none", *LEARNED_KINDS]
    chains = [labelled_line(line, labels) for line in lines]
    return Chain(labels, word_features, (-3, -2, -1, 0, 1, 2)).fit(chains, rounds=150, penalty=0.05)


def _telling_lines(text: str) -> Iterator[tuple[int, int]]:
    hint = _TELLING.search(text)
    while hint:
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.end())
        end = len(text) if end < 0 else end
        yield start, end
        hint = _TELLING.search(text, end)


def learned_spans(model: Chain, texts: list[str]) -> list[list[Span]]:
    """Runs of words that the best path gives one kind. All but a secret need a
    digit. Each line is a chain, so lines without a hint need no path."""
    lines = [(d, a, t[a:b]) for d, t in enumerate(texts) for a, b in _telling_lines(t)]
    words = [TOKEN.findall(line) for _, _, line in lines]
    flat = [w for ws in words for w in ws]
    spans: list[list[Span]] = [[] for _ in texts]
    if not flat:
        return spans
    firsts = np.cumsum([0, *(len(w) for w in words)])
    rows = model.rows_of(flat, fresh=True)
    starts = chain_starts(np.zeros(len(flat), bool), firsts[:-1])
    labels, secret = model.best(model.potentials(rows, starts), starts), model.labels.index("secret")
    for (d, base, line), first, end in zip(lines, firsts, firsts[1:]):
        if not labels[first:end].any():
            continue
        run: list[int] = []  # label, start, end
        for label, m in [*zip(labels[first:end].tolist(), TOKEN.finditer(line)), (0, None)]:
            if run and label == run[0]:
                run[2] = m.end()
                continue
            if run and (run[0] == secret or _DIGIT.search(line, run[1], run[2])):
                spans[d].append((model.labels[run[0]], base + run[1], base + run[2]))
            run = [label, m.start(), m.end()] if label else []
    return spans


def all_spans(model: Chain, texts: list[str]) -> list[list[Span]]:
    """Exact spans, then learned ones that touch none of them."""
    result = []
    for text, learned in zip(texts, learned_spans(model, texts)):
        exact = exact_spans(text)
        free = [s for s in learned if all(s[2] <= a or b <= s[1] for _, a, b in exact)]
        result.append(exact + sorted(free))
    return result


SPANS = "array<struct<kind: string, start: int, end: int>>"


def personal_data(text: Column | str, lines: tuple[str, ...] = LABELLED_LINES) -> Column:
    """Spans of personal data in a text column: kind, start and end in
    characters, end exclusive; the exact kinds first, each by start. Null and
    empty texts have none."""
    model = train(lines)

    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([
                [{"kind": k, "start": a, "end": b} for k, a, b in spans]
                for i in range(0, len(batch), 256)
                for spans in all_spans(model, [t or "" for t in batch[i : i + 256]])
            ], dtype=object)
        model.forget()

    return found.asNondeterministic()(text)


def redacted(text: Column | str, lines: tuple[str, ...] = LABELLED_LINES) -> Column:
    """The text with each span replaced by its kind in angle brackets. Of
    spans that overlap, the union is replaced by the kind of the first. Null
    stays null."""
    model = train(lines)

    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out: list[str | None] = []
            for i in range(0, len(batch), 256):
                part = list(batch[i : i + 256])
                for text, spans in zip(part, all_spans(model, [t or "" for t in part])):
                    out.append(text if not spans else _replace(text, spans))
            yield pd.Series(out, dtype=object)
        model.forget()

    return replaced.asNondeterministic()(text)


def _replace(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
