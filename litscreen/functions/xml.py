"""Column expressions over raw XML export pages and records.

All of these run inside the JVM (regular expressions and ``from_xml``), so a
page is split, counted and parsed without leaving whole-stage code generation.
Patterns use ``.*?`` rather than repeated groups: Java's regex engine recurses
once per group repetition, and records with 20,000-character abstracts would
otherwise overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TAG = "PubmedArticle"
ROOT_TAG = "PubmedArticleSet"

# A record's start tag: <PubmedArticle> with optional attributes. The [\s>]
# guard keeps <PubmedArticleSet> and <PubmedData> out.
START_TAG = r"<PubmedArticle(?:\s[^<>]*)?>"
END_TAG = "</PubmedArticle>"

# One complete record, from its start tag to the first end tag after it.
RECORD_PATTERN = r"(?s)" + START_TAG + r".*?" + END_TAG

# Inline markup that carries text inside titles and abstracts: italic, bold,
# underline, sub- and superscript, and MathML elements. Removed with the text
# kept, before the XML parser sees the record.
INLINE_TAG_PATTERN = r"</?(?:i|b|u|sub|sup|mml:[A-Za-z0-9_.-]+)(?:\s[^<>]*)?/?>"


def complete_records(content: Column) -> Column:
    """Array of every complete record in a page, in page order."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0)


def record_count(content: Column) -> Column:
    """Number of complete records in a page (0 for NULL content)."""
    return F.coalesce(F.regexp_count(content, F.lit(RECORD_PATTERN)), F.lit(0)).cast("long")


def open_fragment(content: Column) -> Column:
    """Text from the first record that never closes to the end of the page;
    NULL when all records close. A record is open when the page ends or the
    next record starts before its end tag."""
    # Every part but a leading one without a record begins with a start tag.
    parts = F.split(content, "(?=" + START_TAG + ")")
    is_open = F.transform(parts, lambda p: p.rlike("^" + START_TAG) & ~p.contains(END_TAG))
    first = F.array_position(is_open, True)
    return F.when(first > 0, F.array_join(F.slice(parts, first.cast("int"), F.size(parts)), ""))


def has_root_start(content: Column) -> Column:
    return content.rlike("<" + ROOT_TAG + r"[\s>/]")


def has_root_end(content: Column) -> Column:
    return content.contains("</" + ROOT_TAG + ">")


def is_blank(content: Column) -> Column:
    return F.coalesce(content.rlike(r"^\s*$"), F.lit(True))


def last_record(record: Column) -> Column:
    """A matched record that swallowed an unclosed start tag keeps only its
    last start tag onward, so every record holds exactly one start tag."""
    return F.when(
        F.regexp_count(record, F.lit(START_TAG)) > 1,
        F.regexp_extract(record, r"(?s)^.*(" + START_TAG + r".*)$", 1),
    ).otherwise(record)


def record_texts(content: Column) -> Column:
    """Array of the complete records of a page, each with one start tag."""
    return F.transform(complete_records(content), last_record)


def strip_inline_markup(record: Column) -> Column:
    return F.regexp_replace(record, INLINE_TAG_PATTERN, "")
