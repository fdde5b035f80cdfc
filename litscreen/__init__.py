"""Screen biomedical literature at scale with PySpark.

Subpackages: ``sources`` (pages, parsing, export), ``functions`` (column
expressions), ``operators`` (shaping, scoring, merging, searching, checks,
learning), ``plans`` (table store and jobs) and ``streaming``.
"""
