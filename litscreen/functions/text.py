"""Text expressions: white-space trimming and whole-word phrase matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter or digit of any script; a phrase match may not touch one.
WORD_CHAR = r"[\p{L}\p{N}]"


def strip_ws(text: Column) -> Column:
    """Remove surrounding Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def phrase_regex(phrases: Iterable[str]) -> str:
    """One Java regex that finds any of the (already lower-cased) phrases as a
    whole word: no letter or digit directly before or after it.

    Phrases are literal text; regex characters in them have no meaning.
    """
    alts = [p.replace("\\E", "\\E\\\\E\\Q") for p in phrases]
    if not alts:
        raise ValueError("phrase_regex needs at least one phrase")
    body = "|".join(r"\Q" + a + r"\E" for a in sorted(set(alts), key=len, reverse=True))
    return r"(?<!" + WORD_CHAR + r")(?:" + body + r")(?!" + WORD_CHAR + r")"


def matches_any(columns: Iterable[Column], phrases: Iterable[str]) -> Column:
    """True when any of the lower-cased columns holds any phrase as a whole
    word. A phrase never spans two columns; NULL columns never match."""
    pattern = phrase_regex(phrases)
    tests = [F.lower(c).rlike(pattern) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))
