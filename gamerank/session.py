"""SparkSession setup for the CLI and tests, and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows the building of iterative plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_job_session: ContextVar[SparkSession | None] = ContextVar("job_session", default=None)


def get_session(
    app_name: str = "gamerank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. The master and resource settings are supplied at submit time."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Use a cloned session with the given settings for DataFrames materialized within a `with` block."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in values.items():
        session.conf.set(key, value)
    token = _job_session.set(session)
    try:
        yield
    finally:
        _job_session.reset(token)


def bind_to_job_session(df: DataFrame) -> DataFrame:
    """Bind `df` to the session of the enclosing `job_settings` block, or return it unchanged if there is none."""
    if (session := _job_session.get()) is None:
        return df
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )
