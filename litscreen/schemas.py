"""Column names, orders and Spark schemas shared by every job.

A *citation* is one parsed record of an XML export page (19 columns, ids kept
as text). A *paper* is a citation shaped for scoring (16 columns, ``pmid`` as
a 32-bit integer). The *main table* holds papers plus their ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 citation text fields, in the order the main table stores them.
PAPER_FIELDS_RAW = [
    "pmid", "pmc", "title", "medline_ta", "pubdate", "authors", "affiliations",
    "publication_types", "mesh_terms", "keywords", "chemical_list", "abstract",
    "country", "other_id", "doi", "nlm_unique_id",
]

# Citation table: the 16 fields, the page name and the two service dates.
CITATION_COLUMNS = PAPER_FIELDS_RAW + ["file_name", "added_date", "modified_date"]

# Renames applied when a citation becomes a paper.
PAPER_RENAMES = {"authors": "author", "affiliations": "affiliation"}

PAPER_COLUMNS = [PAPER_RENAMES.get(c, c) for c in PAPER_FIELDS_RAW]

# The classifier's input frame, in the order the model expects it.
FEATURES = [
    "abstract", "title", "medline_ta", "keywords", "publication_types",
    "chemical_list", "country", "author", "mesh_terms",
]

PREDICTION = "prediction"
RELEVANT = "Relevant"
IRRELEVANT = "Irrelevant"

MAIN_COLUMNS = PAPER_COLUMNS + [PREDICTION]

_S = T.StringType()

CITATION_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in PAPER_FIELDS_RAW]
    + [
        T.StructField("file_name", _S),
        T.StructField("added_date", T.DateType()),
        T.StructField("modified_date", T.DateType()),
    ]
)

PAPER_SCHEMA = T.StructType(
    [T.StructField("pmid", T.IntegerType())]
    + [T.StructField(c, _S) for c in PAPER_COLUMNS[1:]]
)

MAIN_SCHEMA = T.StructType(PAPER_SCHEMA.fields + [T.StructField(PREDICTION, _S)])

# A landed export page, as the landing table stores it.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", _S),
    ]
)

# One row per published run of the main table.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("kind", _S),
        T.StructField("as_of", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

# Export page size of the citation service: records per XML page.
PAGE_SIZE = 10000
