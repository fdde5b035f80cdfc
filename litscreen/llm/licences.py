"""Find licence notices in documents.

Text and templates are reduced to lower-case words. A passage is compared to
a template by the Dice coefficient of their word bigrams. Passages may start
and end anywhere, but the best one starts and ends with a bigram of the
template, and the coefficient bounds its size, so few passages of few
templates are ever compared.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

_GNU = (
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
)
_GNU_NOTICES = (
    "This work is licensed under the GNU {} Public License, version {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))

#: Licence names and the notices by which texts declare them.
TEMPLATES = (
    *((f"{short}-{v if '.' in v else v + '.0'}", notice.format(name, v)) for short, name, versions in _GNU for v in versions for notice in _GNU_NOTICES),
    *((f"CC-{short}-{v}", notice) for short, name in _CREATIVE_COMMONS for v, kind in _CREATIVE_COMMONS_VERSIONS for notice in (
        f"Licensed under CC {short} {v}.", f"This work is licensed under a Creative Commons {name} {v} {kind} License.")),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
)
THRESHOLD = 0.8
FOUND = "array<struct<licence: string, dice: double, start: int, end: int>>"
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Scanner:
    """Compares texts to templates, given as (licence, notice) pairs."""

    def __init__(self, templates: tuple[tuple[str, str], ...], threshold: float):
        self.threshold = threshold
        self.words: dict[str, int] = {}
        self.templates = []
        for name, notice in templates:
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(notice)]
            pairs = frozenset(zip(numbers, numbers[1:]))
            if pairs:
                self.templates.append((name, pairs))
        self.all_pairs = {p for _, pairs in self.templates for p in pairs}

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Best passage of each place and licence: name, Dice coefficient,
        first word and word after the last, by place."""
        known = self.words.get
        numbers = np.fromiter((known(w, 0) for w in words_of(text)), np.int64)
        near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        hits = [(i, p) for i, p in zip(near.tolist(), zip(numbers[near].tolist(), numbers[near + 1].tolist())) if p in self.all_pairs]
        if not hits:
            return []
        passages = []
        for name, pairs in self.templates:
            mine = [(i, p) for i, p in hits if p in pairs]
            # Dice >= t needs passages of t / (2 - t) to (2 - t) / t times the size.
            least, most = len(pairs) * self.threshold / (2 - self.threshold), len(pairs) * (2 - self.threshold) / self.threshold
            places = [i for i, _ in mine]
            for first, (start, _) in enumerate(mine):
                last = bisect_right(places, start + most - 1)
                if last - first < least:
                    continue
                shared: set = set()
                for place, pair in mine[first:last]:
                    shared.add(pair)
                    dice = 2 * len(shared) / (len(pairs) + place - start + 1)
                    if dice >= self.threshold:
                        passages.append((-dice, start, place + 2, name))
        chosen: list[tuple[str, float, int, int]] = []
        for dice, start, end, name in sorted(passages):
            if all(end <= a or b <= start for _, _, a, b in chosen):
                chosen.append((name, -dice, start, end))
        return sorted(chosen, key=lambda c: c[2])


@functools.lru_cache(maxsize=4)
def scanner(templates: tuple[tuple[str, str], ...], threshold: float) -> Scanner:
    return Scanner(templates, threshold)


def licences(text: Column | str, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> Column:
    """Licence notices in a text column: name, Dice coefficient, and the range
    of words (end exclusive). Passages do not overlap; of those that would,
    the most similar stays, then the first. Null and empty texts have none."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = scanner(templates, threshold).find
        for batch in batches:
            yield pd.Series([
                [{"licence": n, "dice": d, "start": a, "end": b} for n, d, a, b in find(t or "")] for t in batch
            ], dtype=object)

    return found.asNondeterministic()(text)
