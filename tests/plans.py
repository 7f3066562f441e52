"""Helpers for inspecting Spark physical plans."""

import io
import re
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

_FORBIDDEN_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python on the executors": r"EvalPython|InPandas|InArrow",
    "a window over all rows": r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))",
}


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


def assert_distributed(df: DataFrame) -> None:
    plan = get_plan(df)
    assert not [
        violation
        for violation, pattern in _FORBIDDEN_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ], plan


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
