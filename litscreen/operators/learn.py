"""Train a relevance classifier from reviewer labels with Spark ML.

The model is a ``pyspark.ml`` pipeline: a SQL stage that tokenises each of the
nine feature columns separately (tokens keep their case and are prefixed with
their column, so a word in an abstract and in a title, or capitalised and
not, are different features), a binary hashing term-frequency stage and an
L1-regularised logistic regression. Reviewer labels are few and noisy next
to the vocabulary; the L1 penalty keeps the handful of words that carry the
decision instead of spreading weight over every word of every labelled
paper. Training and scoring run in the JVM on the executors; the fitted
pipeline is saved with Spark ML's own writer and loaded back with
``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.functions.text import strip_ws
from litscreen.operators.prepare import to_papers
from litscreen.schemas import FEATURES, IRRELEVANT, PAPER_COLUMNS, PREDICTION, RELEVANT

LABEL = "_label"
ML_PREDICTION = "_ml_prediction"
PROBABILITY = "_ml_probability"


def _token_sql(features: list[str]) -> str:
    parts = [
        f"transform(filter(split(coalesce({c}, ''), '[^\\\\p{{L}}\\\\p{{N}}]+'), t -> t != ''), "
        f"t -> concat('{c}:', t))"
        for c in features
    ]
    return f"SELECT *, concat({', '.join(parts)}) AS _tokens FROM __THIS__"


def relevance_pipeline(features: list[str] | None = None, num_features: int = 1 << 18,
                       reg_param: float = 0.03, max_iter: int = 30) -> Pipeline:
    feats = list(features or FEATURES)
    return Pipeline(stages=[
        SQLTransformer(statement=_token_sql(feats)),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features, binary=True),
        LogisticRegression(featuresCol="_tf", labelCol=LABEL, predictionCol=ML_PREDICTION,
                           probabilityCol=PROBABILITY, rawPredictionCol="_ml_raw",
                           regParam=reg_param, elasticNetParam=1.0, maxIter=max_iter),
    ])


def latest_papers(citations: DataFrame, key: str = "pmid") -> DataFrame:
    """One paper per non-null cast id: the citation row with the latest
    ``modified_date`` (NULL oldest); ties go to the greatest row."""
    papers = to_papers(citations, keep=["modified_date"]).where(F.col(key).isNotNull())
    rest = [c for c in PAPER_COLUMNS if c != key]
    best = F.max(F.struct("modified_date", *rest)).alias("_b")
    return papers.groupBy(key).agg(best).select(key, *[F.col("_b")[c].alias(c) for c in rest])


def usable_labels(labels: DataFrame) -> DataFrame:
    """Label rows with a paper id whose label, trimmed and case-folded, is
    ``relevant`` or ``irrelevant``: ``pmid, is_relevant``."""
    norm = F.lower(strip_ws(F.col("label")))
    return labels.where(F.col("pmid").isNotNull() & norm.isin("relevant", "irrelevant")).select(
        "pmid", (norm == "relevant").alias("is_relevant")
    )


def training_frame(labels: DataFrame, citations: DataFrame) -> DataFrame:
    """Each usable label joined to the features of its paper's latest
    citation row. Only judged papers are looked up."""
    usable = usable_labels(labels)
    judged = usable.select(F.col("pmid").alias("_id")).distinct()
    known = citations.withColumn("_id", pmid_to_int(F.col("pmid"))).join(judged, "_id", "left_semi")
    return usable.join(latest_papers(known), "pmid").withColumn(LABEL, F.col("is_relevant").cast("double"))


def train(labels: DataFrame, citations: DataFrame, features: list[str] | None = None) -> PipelineModel:
    """Fit the relevance pipeline on reviewer labels.

    The copy drops the regression's training summary, which holds the
    session and would otherwise be shipped to executors with the model."""
    return relevance_pipeline(features).fit(training_frame(labels, citations)).copy()


def ml_score(df: DataFrame, model: Transformer, output: str = PREDICTION,
             positive: str = RELEVANT, negative: str = IRRELEVANT) -> DataFrame:
    """Apply a fitted Spark ML model and append its label as a string; the
    model's working columns are dropped."""
    out = model.transform(df)
    pred = F.col(ML_PREDICTION)
    label = F.when(pred == 1.0, F.lit(positive)).otherwise(F.lit(negative))
    return out.select(*[F.col(c) for c in df.columns if c != output], label.alias(output))


def save(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline to a new folder; scoring jobs load it with
    :func:`load`."""
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Papers whose usable reviewer labels disagree: ``pmid, n_labels,
    n_relevant, n_irrelevant, reviewers`` (distinct reviewers, sorted, joined
    with ``'; '``). These need adjudication before they can train a model.
    One aggregation on ``pmid`` with map-side partial counts."""
    per = labels.where(F.col("pmid").isNotNull()).select(
        "pmid", "reviewer", F.lower(strip_ws(F.col("label"))).alias("_l")
    ).where(F.col("_l").isin("relevant", "irrelevant"))
    out = per.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("_l") == "relevant").alias("n_relevant"),
        F.count_if(F.col("_l") == "irrelevant").alias("n_irrelevant"),
        F.array_join(F.array_sort(F.collect_set("reviewer")), "; ").alias("reviewers"),
    )
    return out.where((F.col("n_relevant") > 0) & (F.col("n_irrelevant") > 0))
