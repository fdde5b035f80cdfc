"""Drop lines that recur across documents with other values filled in.

Lines are parsed by a tree of fixed depth: the number of words, then the
leading words, then the rest in four parts. Words with digits count as
variable. A line belongs to several templates, each leaving the leading words
or one part open, so lines that differ in one region, such as a name or a
title, share a template. In short lines a single word is left open.

A template that occurs in enough different texts is boilerplate. Passages too
long to be repeated by chance need two texts, other lines more, and short ones
with an open word most, as that word may be all they have to say. Copies and
near copies of one text count once and are treated alike, so a document is not
stripped merely because it was copied, and its copies remain copies.

Only built-in column functions are used, and only hashes cross the shuffle
that counts templates. Lines with a template in common also agree in one of their
halves, so the halves are counted first: templates are counted where a half recurs.
Most texts lose every line that is dropped anywhere, so they are shortened where
they are read. Only texts that keep such a line are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from litscreen.llm.bit_filter import may_hold, packed, parted_by_partner, with_likely_partner
from litscreen.operators.components import connected
from litscreen.workspace import staged

#: Levels of the tree below the word count.
LEADING_WORDS = 3
PARTS = 4
#: Lines with fewer words than this have at most one open word, and none if
#: they have fewer than ``OPEN_LINE``: what is left would say too little.
LONG_LINE = 12
OPEN_LINE = 4
#: Different texts from which a template is boilerplate, and from which one of
#: a short line with an open word is.
MIN_TEXTS = 6
OPEN_WORD_TEXTS = 24
#: Two texts are enough for a long line repeated word for word, and from this
#: many words on for one with an open part, if it fixes so many different
#: words without digits. Rows of figures and rulers do not.
PASSAGE_WORDS = 50
TELLING_WORDS = 8
#: Jaccard similarity of near copies, by the smallest hashes of their shingles.
COPIED = 0.65
SHINGLE = 3
SKETCH = 64

#: How often a template must recur, kept in the last two bits of its hash.
_USUAL, _PASSAGE, _OPEN_WORD = range(3)
_HALVES = "array<struct<half:bigint,templates:array<bigint>>>"


def _templates(line: Column) -> Column:
    """Hashes of the templates of a line, each under the hash of a half of the
    line that it leaves closed, or none for a blank one."""
    # Patterns are slow over a whole corpus: they run on the lines that need them.
    spaced = F.when(line.rlike(r"[\t\r\f\x0B]|  |^ | $"), F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line)
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(spaced, r"[^ ]*[0-9][^ ]*", "#")).otherwise(spaced)
    words = F.split(masked, " ")

    def marked(template: Column, kind: Column) -> Column:
        return F.shiftleft(template, 2).bitwiseOR(kind.cast("bigint"))

    def under(half: Column, templates: Column) -> Column:
        return F.struct(half.alias("half"), templates.alias("templates"))

    def hashed(w: Column) -> Column:
        size = F.size(w)
        middle = F.floor(size / 2).cast("int")
        step = F.ceil((size - LEADING_WORDS) / F.lit(PARTS)).cast("int")
        parts = [F.xxhash64(F.slice(w, 1, LEADING_WORDS))]
        parts += [F.xxhash64(F.slice(w, LEADING_WORDS + 1 + step * i, step)) for i in range(PARTS)]
        telling = F.size(F.array_remove(F.array_distinct(w), "#"))

        def long_line(b: Column) -> Column:
            part, told = [b["parts"][i] for i in range(PARTS + 1)], b["telling"]
            passage = F.when((size >= PASSAGE_WORDS) & (told - step >= TELLING_WORDS), _PASSAGE).otherwise(_USUAL)
            closed = marked(F.xxhash64(F.lit(-1), size, *part), F.when(told >= TELLING_WORDS, _PASSAGE).otherwise(_USUAL))
            opened = [marked(F.xxhash64(F.lit(i), size, *(p for j, p in enumerate(part) if j != i)), passage) for i in range(PARTS + 1)]
            return F.array(
                under(F.xxhash64(size, *part[:2]), F.array(closed, *opened[2:])), under(F.xxhash64(size, *part[2:]), F.array(*opened[:2])))

        def open_words(start: Column, end: Column) -> Column:
            return F.transform(F.sequence(start, end), lambda i: marked(
                F.xxhash64(i, size, F.slice(w, F.lit(1), i - 1), F.slice(w, i + 1, size)), F.lit(_OPEN_WORD)))

        closed = F.array(marked(F.xxhash64(F.lit(-1), w), F.lit(_USUAL)))
        return (
            F.when((size == 1) & (w[0] == ""), F.array().cast(_HALVES))
            .when(size < OPEN_LINE, F.array(under(closed[0], closed)))
            .when(size < LONG_LINE, F.array(
                under(F.xxhash64(size, F.slice(w, F.lit(1), middle)), F.concat(closed, open_words(middle + 1, size))),
                under(F.xxhash64(size, F.slice(w, middle + 1, size)), open_words(F.lit(1), middle))))
            .otherwise(F.transform(F.array(F.struct(F.array(*parts).alias("parts"), telling.alias("telling"))), long_line)[0])
        )

    # One element: the words are worked out once and then used many times.
    return F.flatten(F.transform(F.array(words), hashed))


def _sketch(text: Column) -> Column:
    """The smallest hashes of the word shingles of a text, by their first 32 bits."""
    def smallest(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1)))
        least = F.slice(F.sort_array(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))), 1, SKETCH)
        return F.transform(least, lambda h: F.shiftright(h, 32).cast("int"))

    return F.transform(F.array(F.split(text, r"\s+")), smallest)[0]


def _near_copies(docs: DataFrame, key: str, text: str, shared: DataFrame) -> DataFrame:
    """``(node, root)`` for texts that are near copies of others. Each text is
    compared to the first ones that have its lines. One copy of each such text
    is sketched where it is read; only sketches are shuffled."""
    telling = F.col("template").bitwiseAND(F.lit(3)) != _OPEN_WORD
    pairs = staged(shared.where((F.col("whole") != F.col("owner")) & telling).select("whole", "owner").distinct(), "pairs")
    compared = pairs.select(F.explode(F.array("whole", "owner")).alias("whole")).distinct()
    first = shared.groupBy("whole").agg(F.min("k").alias("k")).join(compared, "whole", "left_semi")
    first = staged(first.select("whole", F.xxhash64("whole", "k").alias("copy")), "compared")
    copies = docs.select(F.xxhash64(text).alias("whole"), F.col(key).alias("k"), F.col(text).alias("t")).withColumn("copy", F.xxhash64("whole", "k"))
    sketches = staged(
        with_likely_partner(copies, first, "copy").select("whole", _sketch(F.col("t")).alias("a"))
        .join(first, "whole", "left_semi").groupBy("whole").agg(F.first("a").alias("a")), "sketches")
    both = pairs.join(sketches, "whole").join(sketches.select(F.col("whole").alias("owner"), F.col("a").alias("b")), "owner")
    union = F.slice(F.sort_array(F.array_union("a", "b")), 1, SKETCH)
    alike = F.size(F.array_intersect(F.array_intersect("a", "b"), union)) >= COPIED * F.size(union)
    return connected(both.where(alike).select(F.least("whole", "owner").alias("a"), F.greatest("whole", "owner").alias("b")).distinct())


def _shortened(docs: DataFrame, text: str, lines: DataFrame, candidates: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ``dropped`` lines. A filter of their contents tells in
    place which lines to take out. Texts for which it is wrong, as they keep such
    a line or another one passes, are found first and joined to their own list."""
    contents = with_likely_partner(candidates.select(F.col("whole").alias("__text"), "at", "content"), dropped, "__text")
    contents = contents.join(dropped, "__text").where(F.array_contains("__gone", F.col("at")))
    bits = staged(packed(contents, "content"), "contents")
    passing = lines.where(may_hold(bits.scalar(), F.col("content"))).groupBy(F.col("whole").alias("__text")).agg(F.collect_set("at").alias("at"))
    own = F.coalesce("__gone", F.array().cast("array<int>"))
    exceptions = staged(
        passing.join(dropped, "__text", "left").where(F.size("at") != F.size(own)).select("__text", own.alias("__gone")), "exceptions")

    moved, others = parted_by_partner(docs.withColumn("__text", F.xxhash64(text)), exceptions, "__text")
    placed = moved.join(exceptions, "__text", "left").unionByName(others.withColumn("__gone", F.lit(None).cast("array<int>")))
    split = F.split(text, "\n")
    in_place = F.transform(F.array("__bits"), lambda b: F.filter(split, lambda line: ~may_hold(b, F.xxhash64(line))))[0]
    listed = F.filter(split, lambda line, i: ~F.array_contains("__gone", i))
    # Used once, the filter is looked up where it lies and not copied to each row.
    # A subquery may not be written inside the function that uses it.
    kept = placed.withColumn("__bits", bits.scalar()).withColumn("__kept", F.when(F.col("__gone").isNull(), in_place).otherwise(listed))
    columns = [F.array_join("__kept", "\n").alias(text) if c == text else F.col(c) for c in docs.columns if c != "dropped_lines"]
    return kept.select(*columns, F.when(F.col(text).isNull(), 0).otherwise(F.size(split) - F.size("__kept")).alias("dropped_lines"))


def drop_recurring_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, all other
    columns as they were, and ``dropped_lines`` (int) added or replaced.

    The text with the smallest key among those that share a template keeps
    its line, and so do its copies and near copies, so no passage is lost to
    the corpus. Lines are separated by newlines and the order of the kept ones
    stays. Null texts stay null and empty ones empty; a text that loses all
    lines becomes empty. Keys only decide which text comes first: they may be
    null, which comes last, or repeated.
    """
    lines = docs.select(
        F.col(key).alias("k"), F.xxhash64(text).alias("whole"), F.posexplode(F.split(text, "\n")).alias("at", "line"),
    )
    lines = staged(
        lines.select("k", "whole", "at", F.xxhash64("line").alias("content"), _templates(F.col("line")).alias("halves")), "templates")
    halves = lines.select("k", "whole", "at", "content", F.inline("halves"))
    met = halves.groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low <> high")
    candidates = staged(with_likely_partner(halves, met, "half").drop("half"), "candidates")
    marks = candidates.select("k", "whole", "at", F.explode("templates").alias("template"))
    kind = F.col("template").bitwiseAND(F.lit(3))
    several = (F.col("low") != F.col("high")) & ((kind != _OPEN_WORD) | (F.col("n") >= max(OPEN_WORD_TEXTS, min_texts)))
    recurring = staged(
        marks.groupBy("template")
        .agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.min_by("whole", "k").alias("owner"))
        .where(several).select("template", F.coalesce("owner", "low").alias("owner")), "recurring")
    shared = staged(with_likely_partner(marks, recurring, "template").join(recurring, "template"), "shared")
    copies = _near_copies(docs, key, text, shared).select(F.col("node").alias("whole"), "root")
    grouped = staged(
        shared.join(copies, "whole", "left").select("template", "whole", "at", "owner", F.coalesce("root", "whole").alias("group")), "grouped")
    needed = (
        F.when(kind == _PASSAGE, min(2, min_texts)).when(kind == _OPEN_WORD, max(OPEN_WORD_TEXTS, min_texts)).otherwise(min_texts)
    )
    boilerplate = (
        grouped.groupBy("template", "group").agg(F.max(F.col("whole") == F.col("owner")).alias("first"))
        .groupBy("template").agg(F.count("*").alias("n"), F.max(F.when(F.col("first"), F.col("group"))).alias("home"))
        .where(F.col("n") >= needed)
    )
    dropped = staged(
        grouped.join(boilerplate, "template").where(F.col("group") != F.col("home"))
        .groupBy(F.col("whole").alias("__text")).agg(F.collect_set("at").alias("__gone")), "dropped")
    return _shortened(docs, text, lines, candidates, dropped)
