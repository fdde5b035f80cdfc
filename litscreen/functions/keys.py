"""Expressions for the paper id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from litscreen.functions.text import strip_ws

# A base-10 number with an optional sign and an optional fractional part.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def pmid_to_int(pmid: Column) -> Column:
    """Citation id text to a 32-bit paper id.

    Surrounding white space is removed, leading zeros are allowed and a
    fractional part is dropped (``' 0123.0'`` becomes 123). Empty text, text
    that is not a base-10 number and values outside the signed 32-bit range
    become NULL; the row itself is kept by every caller.
    """
    text = strip_ws(pmid)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(NUMBER), whole.try_cast("int"))
