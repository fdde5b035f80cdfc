"""The classifier interface: feature names and order, NULLs, label counts,
batch independence, one evaluation per row, saved models."""

import os

import pytest
from pyspark.sql import functions as F

from litscreen import catalog
from litscreen.operators import learn, prepare
from litscreen.operators.scoring import ModelFile, PythonOnly, SubstringRule, keep_label, save_model, score
from litscreen.schemas import FEATURES

RULE = SubstringRule("cohort")


class Strict:
    """Refuses any frame whose columns are not exactly the features, in order."""

    def predict(self, frame):
        if list(frame.columns) != FEATURES:
            raise ValueError(f"unexpected columns {list(frame.columns)}")
        return ["Relevant" if isinstance(a, str) and "cohort" in a else "Irrelevant" for a in frame["abstract"]]


class Broken:
    """Returns one label too few."""

    def predict(self, frame):
        return ["Relevant"] * (len(frame) - 1)


def papers(spark, root):
    return prepare.to_papers(catalog.table(spark, root, "citations"))


def labels(df):
    return sorted((r["pmid"], r["title"], r["prediction"]) for r in df.collect())


def test_python_model_sees_features_in_order_and_agrees_with_expression(spark, sf_small):
    p = papers(spark, sf_small)
    assert labels(score(p, Strict())) == labels(score(p, RULE))
    assert labels(score(p, PythonOnly(RULE))) == labels(score(p, RULE))


def test_null_features_reach_the_model(spark):
    df = spark.createDataFrame([(1, None, "t")], "pmid int, abstract string, title string")
    for c in FEATURES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    assert score(df, PythonOnly(RULE)).collect()[0]["prediction"] == "Irrelevant"


def test_wrong_label_count_fails_clearly(spark, sf_small):
    with pytest.raises(Exception, match="labels for"):
        score(papers(spark, sf_small), Broken()).collect()


def test_result_does_not_depend_on_batch_size(spark, sf_small):
    p = papers(spark, sf_small)
    base = labels(score(p, PythonOnly(RULE)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert labels(score(p.repartition(5), PythonOnly(RULE))) == base
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_each_row_is_scored_once(spark, sf_small):
    plan = keep_label(score(papers(spark, sf_small), PythonOnly(RULE)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_expression_model_stays_in_the_jvm(spark, sf_small):
    plan = keep_label(score(papers(spark, sf_small), RULE))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and plan.startswith("*(")


def test_saved_model_file_is_loaded_on_workers(spark, sf_small, scratch):
    mf = save_model(RULE, os.path.join(scratch, "rule.pkl"))
    assert isinstance(mf, ModelFile)
    p = papers(spark, sf_small)
    assert labels(score(p, mf)) == labels(score(p, RULE))


def test_trained_model_agrees_with_reviewers(spark, sf_mid, scratch):
    cit, lab = catalog.table(spark, sf_mid, "citations"), catalog.table(spark, sf_mid, "relevance_labels")
    model = learn.load(learn.save(learn.train(lab, cit), os.path.join(scratch, "model")))
    pred = score(learn.latest_papers(cit), model).select("pmid", "prediction")
    usable = learn.usable_labels(lab).groupBy("pmid").agg(
        F.min(F.col("is_relevant").cast("int")).alias("lo"), F.max(F.col("is_relevant").cast("int")).alias("hi"))
    agreed = usable.where(F.col("lo") == F.col("hi")).join(pred, "pmid")
    hits = agreed.where((F.col("prediction") == "Relevant") == (F.col("hi") == 1)).count()
    assert hits >= 0.8 * agreed.count()
    assert pred.count() == pred.select("pmid").distinct().count()


def test_learned_classifier_matches_screening_rule_on_setup_batch(spark, sf_mid, scratch):
    from litscreen.plans import jobs
    from litscreen.schemas import PAPER_COLUMNS

    cit, lab = catalog.table(spark, sf_mid, "citations"), catalog.table(spark, sf_mid, "relevance_labels")
    model = learn.train(lab, cit)
    papers = jobs.arrival_papers(catalog.landing(spark, sf_mid, 1)).select(*PAPER_COLUMNS)
    both = score(score(papers, model).withColumnRenamed("prediction", "learned"), RULE)
    n = both.count()
    assert both.where(F.col("learned") != F.col("prediction")).count() <= 0.15 * n
