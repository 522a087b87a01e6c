"""SparkSession setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The four bridge tables and iterative jobs generate identical code; cache it to avoid recompiling.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods above this size, so skipping whole-stage codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
