"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.session import new_run_dir

#: Whether a query's shuffle files are removed when it ends, not when the Spark driver collects its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Column that tells rows apart where ids may be null or repeated.
ROW = "_row"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name``, a Parquet file or folder in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as compressed Parquet to the shared folder and read back.

    Later steps reread the files instead of repeating the work behind ``df``,
    also after executors are lost. Columnar files take a fraction of the
    space of a row checkpoint, and the shuffle files behind them go as soon as
    they are written.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, job: str) -> DataFrame:
    """``df`` with a number of its own for each row in the column :data:`ROW`.

    Stored, since the same rows could get other numbers when ``df`` is evaluated again.
    """
    return saved(df.withColumn(ROW, F.monotonically_increasing_id()), job)


class Workbench:
    """Intermediate tables of one run, which it may drop once they are used up."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        table = saved(df, name)
        self.paths[name] = table.inputFiles()[0].rpartition("/")[0]
        return table

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
