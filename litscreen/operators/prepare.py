"""Shape citations into papers and the classifier's feature frame."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.schemas import FEATURES, PAPER_FIELDS_RAW, PAPER_RENAMES


def to_papers(citations: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Sixteen paper columns in fixed order, ``authors`` -> ``author`` and
    ``affiliations`` -> ``affiliation``, ``pmid`` cast to a 32-bit integer.

    Every other value passes unchanged; a row whose id cannot be cast keeps
    a NULL ``pmid`` and stays. A single projection: it fuses into the scan's
    code-generated stage. Columns named in ``keep`` are carried after them.
    """
    cols = []
    for c in PAPER_FIELDS_RAW:
        if c == "pmid":
            cols.append(pmid_to_int(F.col("pmid")).alias("pmid"))
        else:
            cols.append(F.col(c).alias(PAPER_RENAMES.get(c, c)))
    return citations.select(*cols, *keep)


def invalid_keys(citations: DataFrame) -> DataFrame:
    """Distinct id texts that :func:`to_papers` turns into NULL, with the
    number of rows carrying each (``pmid_text, n_rows``). Texts are compared
    exactly. Partial counts are combined before the shuffle."""
    bad = citations.where(pmid_to_int(F.col("pmid")).isNull())
    return bad.groupBy(F.col("pmid").alias("pmid_text")).agg(F.count(F.lit(1)).alias("n_rows"))


def feature_frame(papers: DataFrame, features: list[str] | None = None) -> DataFrame:
    """The classifier's input: the feature columns in the order the model
    expects, values unchanged (no trimming, case change or NULL filling)."""
    return papers.select(*(features or FEATURES))
