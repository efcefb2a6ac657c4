"""Readers and writers for source extracts and layer tables.

A layer is a folder of Parquet tables (``<root>/<layer>/<table>``). Parquet is the
default format; ``fmt`` accepts any format Spark can write, such as ``delta`` where the
Delta Lake package is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import schemas


_RECORD = "__record"


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source extract with its declared schema.

    ``fmt="csv"`` reads ``<root>/<name>.csv`` (a file or a folder of files) as headed CSV
    with empty fields as NULL, CR/LF line ends and all white space kept; any other
    format reads ``<root>/<name>.<fmt>``.
    """
    _, schema = schemas.SOURCES[name]
    return read_with_schema(spark, f"{root.rstrip('/')}/{name}.{fmt}", schema, fmt)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; CSV keeps white space and treats empty as NULL."""
    if fmt == "csv":
        return read_headed_csv(spark, path, schema)[0]
    return spark.read.schema(schema).format(fmt).load(path)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows, and rejected ones as text with a ``reject_reason``.

    Columns are found by their names in the header, in any order; a missing one is an error.
    A row is rejected if it has more or fewer fields than the header ('field_count') or a
    value that does not convert; ``record`` keeps the whole line of the former.
    """
    reader = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("escape", '"'))
    names = reader.csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    # Rows are only compared with the header if every column is parsed.
    text = (reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*names, _RECORD]]))
            .option("columnNameOfCorruptRecord", _RECORD).option("columnPruning", False).csv(path))
    good, rejected = enforce_schema(text.where(F.col(_RECORD).isNull()).select(*schema.fieldNames()), schema)
    uneven = text.where(F.col(_RECORD).isNotNull()).select(
        *schema.fieldNames(), F.lit("field_count").alias("reject_reason"), F.col(_RECORD).alias("record"))
    return good, rejected.unionByName(uneven, allowMissingColumns=True)


def read_sources(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several source extracts lazily, keyed by source name."""
    return {n: read_source(spark, root, n, fmt) for n in (names or schemas.SOURCES)}


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open a stored table lazily with all its columns."""
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by=None) -> int:
    """Write ``df`` in full and return the number of rows written.

    The row count is collected by an ``Observation`` during the write itself, so the
    table is not scanned a second time.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV; with no schema the types are inferred (an extra pass over the file)."""
    if schema is not None:
        return read_with_schema(spark, path, schema, "csv")
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').csv(path))


def ingest_manifest(spark: SparkSession, root: str, manifest: dict[str, list[str]], fmt: str = "csv",
                    schemas_by_entity: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Map each ``<root>/<system>/<entity>.<fmt>`` to a table ``<system>_<entity>`` (lower case).

    Rows are unchanged; declared schemas are used where given, else CSV types are inferred.
    """
    out = {}
    for system, entities in manifest.items():
        for entity in entities:
            path = f"{root.rstrip('/')}/{system}/{entity}.{fmt}"
            schema = (schemas_by_entity or {}).get(entity.lower())
            if fmt == "csv":
                df = read_csv(spark, path, schema)
            else:
                df = read_with_schema(spark, path, schema, fmt) if schema else spark.read.format(fmt).load(path)
            out[f"{system}_{entity}".lower()] = df
    return out


def read_layer(spark: SparkSession, warehouse: str, layer: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Open the named tables of a layer lazily; a missing table raises at once."""
    return {n: spark.read.format(fmt).load(f"{warehouse.rstrip('/')}/{layer}/{n}") for n in names}


def promote(spark: SparkSession, warehouse: str, name: str, from_layer: str, to_layer: str,
            fmt: str = "parquet") -> int:
    """Copy a table unchanged from one layer to the next; returns the rows written."""
    src = read_layer(spark, warehouse, from_layer, [name], fmt)[name]
    return write_table(src, f"{warehouse.rstrip('/')}/{to_layer}/{name}", fmt)


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL where ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(text, **frames)


def enforce_schema(df: DataFrame, schema: T.StructType, reject_column: str = "reject_reason"):
    """Split text rows into rows that convert to ``schema`` and rejected rows with a reason.

    ``df`` holds the columns of ``schema`` as text. A non-empty value that does not
    convert rejects its row; the reason names the first such column. Returns
    ``(good, rejected)``; ``rejected`` keeps the original text and adds ``reject_column``.
    """
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    reason = None
    for f in schema.fields:
        bad = F.col(f.name).isNotNull() & (F.trim(F.col(f.name)) != "") & typed[f.name].isNull()
        expr = F.lit(f"bad_value:{f.name}")
        reason = F.when(bad, expr) if reason is None else reason.when(bad, expr)
    checked = df.withColumn(reject_column, reason)
    good = checked.where(F.col(reject_column).isNull()).select(
        *[F.col(f.name) if isinstance(f.dataType, T.StringType) else typed[f.name].alias(f.name)
          for f in schema.fields])
    rejected = checked.where(F.col(reject_column).isNotNull())
    return good, rejected


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest committed version of a versioned table, or None before the first commit."""
    log = f"{table_dir.rstrip('/')}/_versions"
    if not _path_exists(spark, log):
        return None
    return spark.read.schema("version long").parquet(log).agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a versioned table (empty with ``schema`` before any)."""
    v = current_version(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{table_dir.rstrip('/')}/v{v:08d}")


def commit_version(spark: SparkSession, table_dir: str, df: DataFrame, fmt: str = "parquet") -> int:
    """Write ``df`` as the next version of a versioned table and commit it.

    The data goes to a new folder first; the version number is then appended to the
    table's commit log in one small write. Readers see only committed versions, so a stop
    between the two steps leaves the previous version current, and a rerun overwrites the
    unfinished folder.
    """
    v, folder = next_version(spark, table_dir)
    df.write.format(fmt).mode("overwrite").save(folder)
    record_version(spark, table_dir, v)
    return v


def next_version(spark: SparkSession, table_dir: str) -> tuple[int, str]:
    """The number after the newest committed version, and its folder."""
    v = (current_version(spark, table_dir) or 0) + 1
    return v, f"{table_dir.rstrip('/')}/v{v:08d}"


def record_version(spark: SparkSession, table_dir: str, version: int) -> None:
    """Make a version that is written in full the current one."""
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{table_dir.rstrip('/')}/_versions")


_BUCKET_LOG = "version long, bucket int, source long"


def bucket_versions(spark: SparkSession, table_dir: str, until: int | None = None) -> dict[int, int]:
    """Newest committed version of each bucket, or the newest up to version ``until``."""
    if current_version(spark, table_dir) is None:
        return {}
    log = spark.read.schema(_BUCKET_LOG).parquet(f"{table_dir.rstrip('/')}/_versions").where("bucket is not null")
    if until is not None:
        log = log.where(F.col("version") <= until)
    return dict(log.groupBy("bucket").agg(F.max("version")).collect())  # one row per bucket


def applied_source(spark: SparkSession, table_dir: str) -> int:
    """The newest ``source`` that a commit of the table named; 0 before any."""
    if current_version(spark, table_dir) is None:
        return 0
    log = spark.read.schema(_BUCKET_LOG).parquet(f"{table_dir.rstrip('/')}/_versions")
    return log.agg(F.max("source")).first()[0] or 0


def read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType,
                 only: Collection[int] | None = None, until: int | None = None) -> DataFrame:
    """The committed rows of a table that ``merge_buckets`` keeps, or of some of its buckets.

    ``until`` reads the table as it was after that version.
    """
    folders = [f"{table_dir.rstrip('/')}/v{v:08d}/bucket={b}"
               for b, v in bucket_versions(spark, table_dir, until).items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(spark: SparkSession, table_dir: str, rows: DataFrame, bucket: Column, touched: Collection[int],
                  source: int | None = None) -> None:
    """Replace the ``touched`` buckets of a table by ``rows`` and commit them together.

    New folders are written first and committed in one small write, so a stop in between
    leaves the table as it was. A touched bucket without rows is empty from then on.
    ``source`` notes what the rows were derived from, in the same commit, also if no
    bucket is touched.
    """
    version, folder = next_version(spark, table_dir)
    (rows.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
     .write.mode("overwrite").partitionBy("bucket").parquet(folder))
    for b in touched:  # a bucket that lost all its rows still needs a folder to read
        _make_folder(spark, f"{folder}/bucket={b}")
    (spark.createDataFrame([(version, b, source) for b in touched] or [(version, None, source)], _BUCKET_LOG).coalesce(1)
     .write.mode("append").parquet(f"{table_dir.rstrip('/')}/_versions"))


def _make_folder(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def merge_buckets(spark: SparkSession, table_dir: str, batch: DataFrame, schema: T.StructType, key: str,
                  keep: Callable[[DataFrame], DataFrame], buckets: int = 32) -> None:
    """Merge ``batch`` into a table split by a hash of ``key``; only the buckets it touches are rewritten.

    ``keep`` picks the rows that stay from the stored and the new rows of a bucket. A
    table keeps its number of ``buckets``.
    """
    batch = batch.to(schema)
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        stored = read_buckets(spark, table_dir, schema, touched)
        write_buckets(spark, table_dir, keep(stored.unionByName(batch)), bucket, touched)
