"""SparkSession setup for the CLI, and temporary configuration overrides."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # A single micro-batch generates more classes than the default codegen cache holds, and isolated
    # class loaders would prevent streaming queries from sharing them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "spillgate", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `DEFAULTS`, overridden by `settings`.

    The defaults are for tuning only, and jobs do not depend on them. They take precedence over `spark-submit`
    options. The master, resources and `spark.checkpoint.dir` are left to `spark-submit`.
    """
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
