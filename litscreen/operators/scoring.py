"""Score papers with a classifier and keep the relevant ones.

Three kinds of classifier are accepted, fastest first:

* an **expression model**: any object with ``to_column(features)`` that
  returns a Spark ``Column`` (a rule such as :class:`SubstringRule`). It is
  evaluated inside whole-stage code generation, with no Python worker.
* a **Spark ML model** (a fitted ``pyspark.ml`` Transformer such as a
  ``PipelineModel``) that writes a string label column; see
  :mod:`litscreen.operators.learn`.
* a **Python model**: any object with ``predict(frame) -> labels`` (for
  example a scikit-learn pipeline), or a :class:`ModelFile` that loads one.
  It runs in an iterator pandas UDF: Arrow batches, the model loaded once per
  Python worker, the nine features handed over as a pandas frame with
  their names and order.

In every case each row is scored exactly once: the Python path is marked
non-deterministic so a later filter on ``prediction`` cannot make Spark
evaluate the model twice.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscreen.schemas import FEATURES, IRRELEVANT, PREDICTION, RELEVANT


@dataclass(frozen=True)
class SubstringRule:
    """Label ``positive`` when ``column`` contains ``needle`` (case-sensitive,
    anywhere), else ``negative``; a NULL value is ``negative``.

    Works both as an expression model and as a Python model, so the same rule
    can check either scoring path.
    """

    needle: str
    column: str = "abstract"
    positive: str = RELEVANT
    negative: str = IRRELEVANT

    def to_column(self, features: dict[str, Column]) -> Column:
        hit = F.coalesce(features[self.column].contains(self.needle), F.lit(False))
        return F.when(hit, F.lit(self.positive)).otherwise(F.lit(self.negative))

    def predict(self, frame: pd.DataFrame) -> list[str]:
        vals = frame[self.column]
        return [self.positive if isinstance(v, str) and self.needle in v else self.negative for v in vals]


@dataclass(frozen=True)
class PythonOnly:
    """Wraps a model so that only its ``predict`` method is visible: forces
    the pandas UDF path even for models that also offer an expression."""

    model: Any

    def predict(self, frame: pd.DataFrame):
        return self.model.predict(frame)


@dataclass(frozen=True)
class ModelFile:
    """A fitted Python model saved at ``path`` (pickle or joblib), any path
    that Spark can read. Its bytes are broadcast and unpickled once per Python
    worker. Loading a pickle runs code: give only trusted paths."""

    path: str
    loader: str = "pickle"

    def read(self, spark: SparkSession) -> SavedModel:
        return SavedModel(bytes(spark.read.format("binaryFile").load(self.path).first()["content"]), self.loader)


@dataclass(frozen=True)
class SavedModel:
    """The bytes of a saved model, which becomes the model when unpickled."""

    content: bytes
    loader: str

    def __reduce__(self) -> tuple:
        return _unpickled, (self.content, self.loader)


def _unpickled(content: bytes, loader: str) -> Any:
    if loader == "joblib":
        import joblib

        return joblib.load(io.BytesIO(content))
    return pickle.loads(content)


def save_model(model: Any, path: str) -> ModelFile:
    """Pickle a Python model to ``path``, anywhere that Spark can write."""
    spark = SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(pickle.dumps(model)))
    finally:
        out.close()
    return ModelFile(path)


class LabelCountError(ValueError):
    """The classifier returned a different number of labels than rows."""


def _python_column(spark, model: Any, features: list[str]) -> Column:
    shared = spark.sparkContext.broadcast(model.read(spark) if isinstance(model, ModelFile) else model)

    names = list(features)

    @F.pandas_udf("string")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        clf = shared.value
        for frame in batches:
            frame.columns = names
            labels = list(clf.predict(frame))
            if len(labels) != len(frame):
                raise LabelCountError(
                    f"classifier returned {len(labels)} labels for {len(frame)} rows"
                )
            yield pd.Series([None if v is None else str(v) for v in labels], dtype=object)

    return predict.asNondeterministic()(F.struct(*[F.col(c) for c in names]))


def _is_spark_ml(model: Any) -> bool:
    try:
        from pyspark.ml import Transformer
    except ImportError:
        return False
    return isinstance(model, Transformer)


def score(df: DataFrame, model: Any, features: list[str] | None = None,
          output: str = PREDICTION) -> DataFrame:
    """Append ``output``: the model's string label for each row's features.

    No row is filtered and every input column is kept.
    """
    feats = list(features or FEATURES)
    if hasattr(model, "to_column"):
        col = model.to_column({c: F.col(c) for c in feats})
        return df.withColumn(output, col.cast("string"))
    if _is_spark_ml(model):
        from litscreen.operators.learn import ml_score

        return ml_score(df, model, output=output)
    if hasattr(model, "predict") or isinstance(model, ModelFile):
        return df.withColumn(output, _python_column(df.sparkSession, model, feats))
    raise TypeError(f"cannot score with {type(model).__name__}: no to_column, predict or transform")


def keep_label(df: DataFrame, label: str = RELEVANT, column: str = PREDICTION) -> DataFrame:
    """Rows whose label is exactly ``label``: case-sensitive and untrimmed;
    NULL and every variant spelling are dropped. The column stays."""
    return df.where(F.col(column) == F.lit(label))
