"""The stored tables: one Parquet folder per table, partitioned by load.

Each load writes its accepted rows into the partition ``load_no=<n>`` of every
table, with dynamic partition overwrite. A row of nulls marks every partition it
writes, so one that has no accepted rows any more is replaced too; reading skips
these marks. Rerunning load ``n`` after a stop
therefore replaces exactly what the stopped run may have left, and never
touches rows of other loads, so reruns and restarts end with the same tables
as one uninterrupted run. Checks against "rows stored by earlier loads" read
the partitions below ``n``, which partition pruning keeps cheap.

Beside the nine tables the store keeps:

* ``_reject_log``: one row per rejected input row (table, line_no, rule,
  column) and never any row values, so card numbers cannot leak;
* ``_load_log``: rows read and accepted per table and load, written last, so a
  load is complete exactly when it appears there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.spec import TABLES, TABLES_BY_NAME

REJECT_LOG = "_reject_log"
LOAD_LOG = "_load_log"
ROWS_A_FILE = 250_000

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_accepted", T.LongType()),
    ]
)


class TableStore:
    """Stored tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        if name == REJECT_LOG:
            # Partitioned by load and table, so each table's rejects of a load
            # are replaced on their own.
            fields = [f for f in REJECT_SCHEMA.fields if f.name != "table_name"]
            return T.StructType(
                fields + [T.StructField("load_no", T.IntegerType()), T.StructField("table_name", T.StringType())]
            )
        elif name == LOAD_LOG:
            base = LOAD_LOG_SCHEMA
        else:
            base = TABLES_BY_NAME[name].schema
        return T.StructType(base.fields + [T.StructField("load_no", T.IntegerType())])

    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, name: str) -> bool:
        p, fs = self._fs_path(name)
        return fs.exists(p)

    def create_tables(self) -> None:
        """Creates every stored table that is absent as an empty folder.

        Tables are always read with their declared schema, so an empty folder
        reads as an empty table and each load only adds ``load_no`` partitions.
        """
        self.create_folders([t.name for t in TABLES] + [REJECT_LOG, LOAD_LOG])

    def create_folders(self, names: list[str]) -> None:
        """Creates the folders that are absent."""
        for name in names:
            p, fs = self._fs_path(name)
            if not fs.exists(p):
                fs.mkdirs(p)

    def read(self, name: str, before: int | None = None, upto: int | None = None, with_load: bool = False) -> DataFrame:
        """A stored table; ``before``/``upto`` keep loads below / up to that number."""
        schema = self.schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name)).where(F.col(schema[0].name).isNotNull())
        if before is not None:
            df = df.where(F.col("load_no") < before)
        if upto is not None:
            df = df.where(F.col("load_no") <= upto)
        return df if with_load else df.drop("load_no")

    @staticmethod
    def partition_columns(name: str) -> list[str]:
        return ["load_no", "table_name"] if name == REJECT_LOG else ["load_no"]

    def write(self, name: str, df: DataFrame, loads: list[int], table: str | None = None, n_rows: int | None = None) -> None:
        """Replaces the partitions of ``loads``; ``table`` names the reject log's table whose rows ``df`` holds.

        The rebalance hint lets adaptive execution shuffle rows by partition
        value into evenly sized tasks, splitting a large drop over several
        tasks and packing small ones together, so a load of many drops writes
        a few files per partition instead of one per task and partition. Rows of one
        load are not shuffled when their number ``n_rows`` is given: it sets how many
        tasks write them.
        """
        cols = self.partition_columns(name)
        marks = self.spark.createDataFrame([(n, table) for n in loads], "load_no int, table_name string")
        marks = marks if name == REJECT_LOG else marks.drop("table_name")
        rows = df.unionByName(marks, allowMissingColumns=True)
        in_place = len(loads) == 1 and n_rows is not None
        rows = rows.coalesce(n_rows // ROWS_A_FILE + 1) if in_place else rows.hint("rebalance", *cols)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(self.path(name))
        )

    def completed_loads(self) -> list[int]:
        """Load numbers recorded as complete, ascending."""
        rows = self.read(LOAD_LOG, with_load=True).select("load_no").distinct().collect()
        return sorted(r["load_no"] for r in rows)

    def list_tables(self) -> list[str]:
        """The nine stored table names, in load order."""
        return [t.name for t in TABLES if self._exists(t.name)]
