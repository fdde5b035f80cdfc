"""What a query moved between tasks, read from its plan after it ran."""

import contextlib
import io
import re

from pyspark.sql import DataFrame

UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


def shuffled(frame: DataFrame) -> list[tuple[float, int]]:
    """Bytes and rows of each shuffle, with no join turned into a broadcast for
    being small, as in a large corpus."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = frame.sparkSession.conf.get(setting)
    frame.sparkSession.conf.set(setting, "-1")
    try:
        frame.collect()
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            frame.explain("formatted")
    finally:
        frame.sparkSession.conf.set(setting, before)
    final = plan.getvalue().split("== Initial Plan ==")[0]
    stages = re.findall(r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)", final)
    return [(float(n) * UNITS[unit], int(float(rows))) for n, unit, rows in stages]
