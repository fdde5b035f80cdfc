"""The order in which reviewers should read papers that nobody has judged."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.operators.learn import PROBABILITY, latest_papers, relevance_pipeline, training_frame, usable_labels
from litscreen.workspace import staged


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``position``, counted from 1 in the given order, which must
    leave no ties. Rows are sorted in ranges; each range then counts on from the
    size of those before it, so that no task holds them all."""
    ranges = staged(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # one row per range
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranges.withColumn("_place", place).join(starts, "_range")
    return placed.select(*rows.columns, (F.col("_start") + F.col("_place")).cast("long").alias("position"))


def review_queue(labels: DataFrame, citations: DataFrame) -> DataFrame:
    """Papers without a usable judgement: ``pmid`` and ``position``, 1 for the one
    to read first. The likeliest relevant ones come first, as a classifier trained
    on the judgements so far sees their newest version; equals come by id, and so
    do all papers as long as no judged paper is known."""
    judged = usable_labels(labels).select(F.col("pmid").alias("_id")).distinct()
    waiting = latest_papers(citations.withColumn("_id", pmid_to_int(F.col("pmid"))).join(judged, "_id", "left_anti"))
    examples = training_frame(labels, citations)
    if examples.isEmpty():
        rated = waiting.select("pmid", F.lit(0.0).alias("chance"))
    else:
        model = relevance_pipeline().fit(examples)
        rated = model.transform(waiting).select("pmid", vector_to_array(PROBABILITY)[1].alias("chance"))
    return numbered(rated, F.col("chance").desc(), F.col("pmid")).select("pmid", "position")
