"""Read corpus tables from the directory layout that the predefined jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from lastknown.sources.folders import Folder

# Tables in this size range benefit from parallelism but may have too few row groups to use all cores.
MIN_REPARTITION_BYTES = 2**20
MAX_REPARTITION_BYTES = 2**26

# Arrow batches sent to Python are copied several times off-heap, so small batches greatly reduce memory usage.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, repartitioning small tables because each row is expensive to process.

    Also sets a small Arrow batch size on the session, unless one is already configured.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    location = Folder(spark, data_dir) / f"{table_name}.parquet"
    df = spark.read.parquet(location.path)
    if (
        location.is_file()
        and MIN_REPARTITION_BYTES <= location.size() <= MAX_REPARTITION_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
