"""Layer loads: sources to bronze, bronze to silver, silver to gold, and the full refresh.

A warehouse is a folder with one sub-folder per layer and one table folder per table
(``<warehouse>/<layer>/<table>``). Every load fully replaces its tables and returns one
status row per table. A failing table is reported and the layer goes on with the other
tables; the full refresh starts a layer only after every table of the previous layer
succeeded, so no later layer is ever newer than a failed earlier one.

Row counts come from an ``Observation`` on the write itself, so no table is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.profile import LOAD_DATE, stamp_load_date
from strata.plans import silver
from strata.plans.gold import build_dim_customer, build_dim_product, fact_from_dimensions
from strata.plans.quality import natural_key_gate_from
from strata.session import work_dir
from strata.sources import schemas
from strata.sources.tables import read_headed_csv, read_source, read_table, write_table

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("error", T.StringType()),
])

LAYER_STATUS_SCHEMA = T.StructType([T.StructField("layer", T.StringType())] + STATUS_SCHEMA.fields)

BRONZE_TABLES = [schemas.bronze_name(s) for s in schemas.SOURCES]
# Tables of one layer written at the same time.
PUBLISH_PARALLELISM = 4
GOLD_TABLES = ["dim_customer", "dim_product", "fact_sales"]


def table_path(warehouse: str, layer: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{table}"


def _ok(name: str, rows: int) -> tuple:
    return (name, "ok", int(rows), None)


def _failed(name: str, err: BaseException | str) -> tuple:
    return (name, "failed", None, err if isinstance(err, str) else f"{type(err).__name__}: {err}")


def _require(upstream: Iterable[tuple], names: Iterable[str]) -> None:
    """Refuse to build from a table whose own load failed: an older version of it may still be there."""
    for name, status, _, error in upstream:
        if name in names and status != "ok":
            raise RuntimeError(f"input {name} {status}: {error}")


def _status_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _write_one(name: str, build: Callable[[], DataFrame], warehouse: str, layer: str, fmt: str) -> tuple:
    try:
        return _ok(name, write_table(build(), table_path(warehouse, layer, name), fmt))
    except Exception as err:  # one failing table must not stop the others
        return _failed(name, err)


def publish(tables: dict[str, Callable[[], DataFrame]], warehouse: str, layer: str,
            fmt: str = "parquet", parallelism: int = PUBLISH_PARALLELISM,
            load_date: dt.date | None = None) -> list[tuple]:
    """Write each table of a layer in full, isolating failures; with ``load_date`` every row is stamped.

    ``tables`` maps a table name to a function building its DataFrame, so a failure while
    reading or planning a table is caught like a failure while writing it. The tables of
    a layer are independent, so up to ``parallelism`` of them are written as concurrent
    Spark jobs. Returns one (table_name, status, rows_written, error) tuple per table, in
    the order given.
    """
    if load_date:
        tables = {n: (lambda build=build: stamp_load_date(build(), load_date)) for n, build in tables.items()}
    items = list(tables.items())
    if parallelism <= 1 or len(items) <= 1:
        return [_write_one(n, b, warehouse, layer, fmt) for n, b in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        futures = [pool.submit(_write_one, n, b, warehouse, layer, fmt) for n, b in items]
        return [f.result() for f in futures]


def run_bronze(spark: SparkSession, source_root: str, warehouse: str, fmt: str = "parquet",
               out_fmt: str = "parquet", load_date: dt.date | None = None) -> list[tuple]:
    """Land every source unchanged; return (table_name, status, rows_written, error) tuples."""
    builders = {schemas.bronze_name(s): (lambda s=s: read_source(spark, source_root, s, fmt)) for s in schemas.SOURCES}
    landed = publish(builders, warehouse, "bronze", out_fmt, load_date=load_date)
    if fmt == "csv":  # rows with values that do not convert are kept as text, with the reason
        def rejected(source: str) -> DataFrame:
            return read_headed_csv(spark, f"{source_root.rstrip('/')}/{source}.csv", schemas.SOURCES[source][1])[1]
        fine = {r[0] for r in landed if r[1] == "ok"}
        aside = publish({schemas.bronze_name(s): (lambda s=s: rejected(s)) for s in schemas.SOURCES
                         if schemas.bronze_name(s) in fine}, warehouse, "rejected", out_fmt)
        failed = {r[0]: r for r in aside if r[1] != "ok"}
        landed = [failed.get(r[0], r) for r in landed]
    return landed


def run_silver(spark: SparkSession, warehouse: str, as_of: dt.date = silver.DEFAULT_AS_OF,
               fmt: str = "parquet", upstream: Iterable[tuple] = (), load_date: dt.date | None = None) -> list[tuple]:
    """Clean every bronze table into the silver table of the same name.

    ``upstream`` holds the status rows of the bronze load; a table that failed there fails here.
    """
    cleaners = {
        "cust_info": silver.clean_customers,
        "prd_info": silver.clean_products,
        "sales_details": silver.clean_sales,
        "cust_az12": lambda df: silver.clean_demographics(df, as_of),
        "loc_a101": silver.clean_locations,
        "px_cat_g1v2": lambda df: df,
    }
    def build(source: str) -> DataFrame:
        name = schemas.bronze_name(source)
        _require(upstream, [name])
        return cleaners[source](read_table(spark, table_path(warehouse, "bronze", name), fmt).drop(LOAD_DATE))

    builders = {schemas.bronze_name(source): (lambda source=source: build(source)) for source in cleaners}
    return publish(builders, warehouse, "silver", fmt, load_date=load_date)


def _silver_tables(spark: SparkSession, warehouse: str, fmt: str) -> dict[str, DataFrame]:
    return {s: read_table(spark, table_path(warehouse, "silver", schemas.bronze_name(s)), fmt).drop(LOAD_DATE)
            for s in schemas.SOURCES}


def run_gold(spark: SparkSession, warehouse: str, fmt: str = "parquet", require_unique_keys: bool = False,
             upstream: Iterable[tuple] = (), load_date: dt.date | None = None) -> list[tuple]:
    """Write both dimensions, then the fact built from the dimensions just written.

    ``upstream`` holds the status rows of the silver load; what reads a failed table fails.

    With ``require_unique_keys`` the natural-key gate runs first and any duplicate key
    fails the whole layer before a table is written.
    """
    try:
        tables = _silver_tables(spark, warehouse, fmt)
    except Exception as err:
        return [_failed(t, err) for t in GOLD_TABLES]
    if require_unique_keys:
        dups = natural_key_gate_from(tables).limit(1).count()
        if dups:
            return [_failed(t, "natural key gate found duplicate keys") for t in GOLD_TABLES]
    def dimension(build, *sources: str):
        def checked() -> DataFrame:
            _require(upstream, [schemas.bronze_name(s) for s in sources])
            return build(tables)[0]
        return checked

    dims = publish({"dim_customer": dimension(build_dim_customer, "cust_info", "cust_az12", "loc_a101"),
                    "dim_product": dimension(build_dim_product, "prd_info", "px_cat_g1v2")}, warehouse, "gold", fmt,
                   load_date=load_date)
    out = {r[0]: r for r in dims}
    if all(out[d][1] == "ok" for d in ("dim_customer", "dim_product")):
        try:
            _require(upstream, [schemas.bronze_name("sales_details")])
            dim_c = read_table(spark, table_path(warehouse, "gold", "dim_customer"), fmt)
            dim_p = read_table(spark, table_path(warehouse, "gold", "dim_product"), fmt)
            fact = fact_from_dimensions(tables["sales_details"], dim_p, dim_c,
                                        out["dim_product"][2], out["dim_customer"][2])
            out["fact_sales"] = publish({"fact_sales": lambda: fact}, warehouse, "gold", fmt, load_date=load_date)[0]
        except Exception as err:
            out["fact_sales"] = _failed("fact_sales", err)
    else:
        out["fact_sales"] = _failed("fact_sales", "a dimension failed; the fact was not written")
    return [out[t] for t in GOLD_TABLES]


def run_full_refresh(spark: SparkSession, source_root: str, warehouse: str, as_of: dt.date = silver.DEFAULT_AS_OF,
                     fmt: str = "parquet", out_fmt: str = "parquet", load_date: dt.date | None = None,
                     require_unique_keys: bool = False) -> list[tuple]:
    """Bronze, silver and gold in order; a layer after a failed one is reported as skipped.

    With ``load_date`` every table of the run ends with a column that holds it. With
    ``require_unique_keys`` gold is refused if a natural key would multiply rows.
    """
    layers = [
        ("bronze", BRONZE_TABLES, lambda: run_bronze(spark, source_root, warehouse, fmt, out_fmt, load_date)),
        ("silver", BRONZE_TABLES, lambda: run_silver(spark, warehouse, as_of, out_fmt, load_date=load_date)),
        ("gold", GOLD_TABLES, lambda: run_gold(spark, warehouse, out_fmt, require_unique_keys, load_date=load_date)),
    ]
    rows, healthy = [], True
    for layer, names, run in layers:
        if not healthy:
            rows += [(layer, n, "skipped", None, None) for n in names]
            continue
        result = run()
        rows += [(layer, *r) for r in result]
        healthy = all(r[1] == "ok" for r in result)
    return rows


def _warehouse_for(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return work_dir(spark, f"warehouse/{tag}")


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the six source extracts under ``root`` as bronze tables; one status row per table."""
    return _status_frame(spark, run_bronze(spark, root, _warehouse_for(spark, root)))


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the bronze tables into six silver tables; one status row per table."""
    warehouse = _warehouse_for(spark, root)
    landed = run_bronze(spark, root, warehouse)
    return _status_frame(spark, run_silver(spark, warehouse, upstream=landed))


def load_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the two dimensions and the fact from silver; one status row per table."""
    warehouse = _warehouse_for(spark, root)
    landed = run_bronze(spark, root, warehouse)
    cleaned = run_silver(spark, warehouse, upstream=landed)
    return _status_frame(spark, run_gold(spark, warehouse, upstream=cleaned))


def full_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver and gold in order; 15 status rows, later layers skipped after a failure."""
    rows = run_full_refresh(spark, root, _warehouse_for(spark, root))
    return spark.createDataFrame(rows, LAYER_STATUS_SCHEMA)
