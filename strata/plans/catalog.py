"""Publish the layers as named tables, ``bronze.…``, ``silver.…`` and ``gold.…``, and describe them.

Each run writes all layers to a new release folder and then points the table names to it.
A query by name therefore reads whole tables, and a run that stops halfway changes none
of them. Names live in the session's catalog: with a metastore they outlast the session.
Older releases stay on storage until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import profile
from strata.plans import loads
from strata.plans.increments import state_for
from strata.sources.tables import next_version, record_version

LAYERS = {"bronze": loads.BRONZE_TABLES, "silver": loads.BRONZE_TABLES, "gold": loads.GOLD_TABLES}
#: Run date of the registered job.
RUN_DATE = dt.date(2030, 1, 1)


def name_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Let the table ``name`` (``database.table``) read the folder ``path`` from now on.

    Its data stay where they are. A table of that name whose data the catalog itself
    manages is not replaced, since dropping it would delete them.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table of another kind and is not replaced")
        if spark.table(name).schema == spark.read.format(fmt).load(path).schema:
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, fmt)


def publish_layers(spark: SparkSession, source_root: str, releases: str, run_date: dt.date, fmt: str = "parquet",
                   out_fmt: str = "parquet", stamped: bool = True, require_unique_keys: bool = False) -> str:
    """Load all layers as of ``run_date`` below ``releases`` and publish their tables by name.

    With ``stamped`` all tables end with the load date. If any table fails, or duplicate keys are
    found under ``require_unique_keys``, nothing is published and the reasons are raised.
    Returns the folder of the release.
    """
    version, warehouse = next_version(spark, releases)
    status = loads.run_full_refresh(spark, source_root, warehouse, run_date, fmt, out_fmt,
                                    run_date if stamped else None, require_unique_keys)
    failed = [f"{layer}.{table}: {error or state}" for layer, table, state, _, error in status if state != "ok"]
    if failed:
        raise RuntimeError("nothing was published; " + "; ".join(failed))
    for layer, names in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for name in names:
            name_table(spark, f"{layer}.{name}", loads.table_path(warehouse, layer, name), out_fmt)
    record_version(spark, releases, version)
    return warehouse


def data_dictionary(spark: SparkSession) -> DataFrame:
    """One row per column of every published table, read by name."""
    parts = [profile.column_dictionary(spark.table(f"{layer}.{name}"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
             for layer, names in LAYERS.items() for name in names]
    return reduce(DataFrame.unionByName, parts)


def profile_table(spark: SparkSession, table: str, column: str | None = None) -> DataFrame:
    """Profile of a table given by name or, with a slash in it, by its Parquet folder.

    Types, counts and statistics per column; with ``column`` also how many of its values repeat.
    """
    df = spark.read.parquet(table) if "/" in table else spark.table(table)
    return profile.quality_profile(df, column)


def publish_catalog_tables(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Load all layers as of a run date, publish them as named tables and return their data dictionary."""
    publish_layers(spark, root, state_for(spark, "catalog", root), run_date)
    return data_dictionary(spark)
