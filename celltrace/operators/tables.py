"""Writing and publishing tables: partitioned Parquet registered in the catalog.

* ``write_table`` replaces a whole table (insert semantics: repeated keys are
  kept, nothing is merged) and publishes it with its partitions.
* ``replace_partitions`` replaces only the given partitions of a table and
  leaves every other partition as it is; a listed partition for which the new
  data has no rows is emptied and unpublished, so reruns never leave stale
  rows behind.
* ``declare_table`` puts a typed catalog entry over files that already exist.

Tables are external: their files live at a location chosen by the caller, so
a new session can find and replace them.  Reading back always reselects the
declared column order, since the catalog puts partition columns last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel


# Folder name of an empty text: Spark would file it with NULL.
EMPTY_FOLDER = "__EMPTY__"


def to_folder(column: str) -> Column:
    """A partition column as it is filed: the empty text has a folder of its own."""
    return F.when(F.col(column) == "", EMPTY_FOLDER).otherwise(F.col(column)).alias(column)


def from_folder(column: str) -> Column:
    """A partition column's values as they were before ``to_folder``; filters on it still prune folders."""
    return F.when(F.col(column) == EMPTY_FOLDER, "").otherwise(F.col(column)).alias(column)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("NULL partition values cannot be named in a partition spec")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def sub_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders (``column=value``) ``depth`` levels below a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jvm.org.apache.hadoop.fs.Path(path + "/*=*" * depth))
    return [f.getPath().toString() for f in found or []]


def sql_value(folder: str) -> str:
    """The value of a partition folder's name as SQL."""
    value = unquote(folder.partition("=")[2])
    return "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else _sql_literal(value)


def cluster_by(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by ``key`` and sort each partition by it.

    Joins and aggregations get this layout from the planner; it is useful
    before a write, so each file holds whole keys in order and its min/max
    statistics let readers skip files when filtering on the key.
    """
    parts = df.repartition(partitions, key) if partitions else df.repartition(key)
    return parts.sortWithinPartitions(key)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalogued table by name, in the declared column order when given."""
    df = spark.table(name)
    filed = {c.name for c in spark.catalog.listColumns(name) if c.isPartition and c.dataType == "string"}
    return df.select(*(from_folder(c) if c in filed else c for c in columns or df.columns))


@contextmanager
def written_as_joined(spark: SparkSession):
    """Write a join's rows from the tasks that join them (see ``parts`` of ``range_join``).

    Joins then stay where their inputs were dealt by some of the join's columns,
    and a task keeps a file open for each of its partitions instead of sorting.
    """
    wanted = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.maxConcurrentOutputFileWriters": "32"}
    previous = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def write_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
                columns: Sequence[str] | None = None, rebalance: bool = True) -> DataFrame:
    """Replace the table ``name`` at ``path`` with ``df``, partitioned, and publish it.

    ``rebalance`` groups rows by the partition columns before writing, with
    adaptive execution splitting large groups into files of the advisory
    size.  Without it every task writes a small file into every partition it
    holds.  Returns the table read back by name.  Read it with ``read_table``
    wherever a text partition column may be empty.
    """
    spark = df.sparkSession
    cols = list(columns or df.columns)
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    filed = {f.name for f in df.schema if f.name in partition_by and isinstance(f.dataType, T.StringType)}
    (df.select(*(to_folder(c) if c in filed else c for c in cols)).write.format("parquet").mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).option("path", path).saveAsTable(name))
    return read_table(spark, name, cols)


def declare_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                  partition_by: Sequence[str] = (), replace: bool = True) -> DataFrame:
    """Declare a typed external table over existing files, without copying them.

    Partition directories already present are published with ``RECOVER PARTITIONS``.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet{parts} "
              f"LOCATION {_sql_literal(path)}")
    if partition_by and path_exists(spark, path):
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    return read_table(spark, name, schema.fieldNames())


def ensure_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Declare the table if the session's catalog does not have it yet."""
    if not spark.catalog.tableExists(name):
        declare_table(spark, name, path, schema, partition_by, replace=False)


def replace_partitions(df: DataFrame, name: str, path: str, schema: T.StructType,
                       partition_col: str, values: Iterable[str] | None = None,
                       rebalance: bool = True, filled: DataFrame | None = None) -> None:
    """Replace the partitions of one partition column that ``df`` has, and clear ``values`` it lacks.

    ``df`` must only hold rows of partitions listed in ``values`` when
    ``values`` is given; every other partition of the table stays untouched.
    ``filled`` may give, as a one-column DataFrame, exactly the partition
    values ``df`` has rows for, when the caller can find them more cheaply
    than by keeping ``df``.
    """
    spark = df.sparkSession
    ensure_table(spark, name, path, schema, [partition_col])
    stale = None
    if values is not None:
        # Only partitions the catalog already publishes can hold stale rows;
        # asking the catalog is metadata only.  On a first run nothing needs
        # clearing and the rows are written in a single pass.
        stale = set(values) & set(published_values(spark, name, partition_col))
    if stale and filled is None:
        # The rows are needed twice: once for the write, once to see which
        # partitions they filled.  Keep them rather than recompute the plan.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if rebalance:
        df = df.hint("rebalance", partition_col)
    cols = schema.fieldNames()
    data_cols = [c for c in cols if c != partition_col]
    view = f"_replace_{abs(hash((name, partition_col))) % 10**9}"
    df.select(*data_cols, partition_col).createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (`{partition_col}`) "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols)}, `{partition_col}` FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if not stale:
        return
    if filled is not None:
        _clear_missing(spark, filled.toDF(partition_col), name, schema, partition_col, data_cols, sorted(stale))
        return
    try:
        _clear_missing(spark, df, name, schema, partition_col, data_cols, sorted(stale))
    finally:
        df.unpersist()


def _clear_missing(spark, df, name, schema, partition_col, data_cols, values) -> None:
    wanted = [v for v in values if v is not None]
    present = {r[0] for r in df.select(partition_col).distinct()
               .where(F.col(partition_col).isin(wanted)).collect()}
    missing = [v for v in wanted if v not in present]
    if not missing:
        return
    empty_select = ", ".join(
        f"CAST(NULL AS {schema[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
    for v in missing:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (`{partition_col}` = {_sql_literal(v)}) "
                  f"SELECT {empty_select} WHERE false")
    specs = ", ".join(f"PARTITION (`{partition_col}` = {_sql_literal(v)})" for v in missing)
    spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {specs}")


def published_values(spark: SparkSession, name: str, partition_col: str) -> list[str]:
    """Values of a single partition column that the catalog publishes for a table."""
    prefix = f"{partition_col}="
    return [p[len(prefix):] for p in list_partitions(spark, name) if p.startswith(prefix)]


def list_partitions(spark: SparkSession, name: str) -> list[str]:
    """Partition specs the catalog publishes for a table, as ``col=value/...`` strings."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()]
