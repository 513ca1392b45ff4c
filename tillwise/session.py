"""SparkSession configuration for the jobs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and a class loader per session slows down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs, streams and concurrent reports reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE coalesce small partitions in cached plans too, so that writes from a cache produce fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state on disk, so that it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs run unattended; use the event log to inspect a run.
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tillwise", hive: bool = False, **settings: str
) -> SparkSession:
    """Master, memory and `spark.checkpoint.dir` come from spark-submit, unless `settings` name them.

    With `hive`, catalog tables are those of the metastore that the installation is configured for.
    """
    builder = SparkSession.builder.appName(name).config(map=_SETTINGS | settings)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()
