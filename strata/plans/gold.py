"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys from ``operators.keys.dense_key`` (no single-task
window). The fact swaps natural keys for surrogate keys with two left lookups; each
dimension's exact row count, known from numbering, decides whether it is broadcast.
Fact rows are never dropped: unmatched lines keep a NULL key, and a natural key that
occurs twice in a dimension multiplies its lines, as in the source star model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators.keys import dense_key
from strata.operators.lookup import lookup
from strata.plans import silver
from strata.sources.tables import read_sources

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birth_date", "create_date",
                        "dwh_valid_birth_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category_name", "subcategory_name", "requires_maintenance", "unit_cost",
                       "product_line", "start_date", "dwh_valid_dates"]
FACT_SALES_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "ship_date",
                      "due_date", "sales_amount", "quantity", "unit_price", "dwh_valid_date_sequence"]

# Sort orders that assign surrogate keys; all ascending with NULLs first.
CUSTOMER_KEY_ORDER = ["customer_id", "country", "birth_date", "gender", "dwh_valid_birth_date"]
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"]


def _ascending_nulls_first(names):
    return [F.col(c).asc_nulls_first() for c in names]


def customer_attributes(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned CRM customers with ERP birth date, gender and country, before numbering.

    Both lookups join on ``cst_key``, so the second reuses the first one's partitioning.
    """
    demo = demographics.select(F.col("CID").alias("__d_cid"), "BDATE", F.col("GEN").alias("__erp_gen"),
                               "is_valid_BDATE")
    loc = locations.select(F.col("CID").alias("__l_cid"), "CNTRY")
    joined = (customers
              .join(demo, customers["cst_key"] == demo["__d_cid"], "left")
              .join(loc, customers["cst_key"] == loc["__l_cid"], "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("CNTRY").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        rules.first_known(["cst_gndr", "__erp_gen"]).alias("gender"),
        F.col("BDATE").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
        F.col("is_valid_BDATE").alias("dwh_valid_birth_date"),
    )


def product_attributes(products: DataFrame, categories: DataFrame, category_rows: int | None = None) -> DataFrame:
    """Open versions of cleaned products with their ERP category, before numbering."""
    current = products.where(rules.is_open("prd_end_dt"))
    cats = categories.select("ID", "CAT", "SUBCAT", "MAINTENANCE")
    joined = lookup(current, cats, "cat_id", "ID", ["CAT", "SUBCAT", "MAINTENANCE"], right_rows=category_rows)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("CAT").alias("category_name"),
        F.col("SUBCAT").alias("subcategory_name"),
        F.col("MAINTENANCE").alias("requires_maintenance"),
        F.col("prd_cost").alias("unit_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("is_valid_dates").alias("dwh_valid_dates"),
    )


def build_dim_customer(silver_tables: dict[str, DataFrame]):
    """The numbered customer dimension and its row count."""
    attrs = customer_attributes(silver_tables["cust_info"], silver_tables["cust_az12"],
                                silver_tables["loc_a101"])
    keyed = dense_key(attrs, "customer_key", _ascending_nulls_first(CUSTOMER_KEY_ORDER))
    return keyed.df.select(*DIM_CUSTOMER_COLUMNS), keyed.rows


def build_dim_product(silver_tables: dict[str, DataFrame]):
    """The numbered product dimension and its row count."""
    categories = silver_tables["px_cat_g1v2"]
    attrs = product_attributes(silver_tables["prd_info"], categories, category_rows=categories.count())
    keyed = dense_key(attrs, "product_key", _ascending_nulls_first(PRODUCT_KEY_ORDER))
    return keyed.df.select(*DIM_PRODUCT_COLUMNS), keyed.rows


def fact_from_dimensions(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                         product_rows: int | None = None, customer_rows: int | None = None,
                         product_columns: Sequence[str] = (), customer_columns: Sequence[str] = (),
                         product_key: bool = True, customer_key: bool = True) -> DataFrame:
    """Cleaned sales lines with natural keys swapped for surrogate keys of the given dimensions."""
    p_cols = (["product_key"] if product_key else []) + list(product_columns)
    c_cols = (["customer_key"] if customer_key else []) + list(customer_columns)
    with_product = lookup(sales, dim_product, "sls_prd_key", "product_number", p_cols, right_rows=product_rows)
    with_customer = lookup(with_product, dim_customer, "sls_cust_id", "customer_id", c_cols,
                           right_rows=customer_rows)
    keys = (["product_key"] if product_key else []) + (["customer_key"] if customer_key else [])
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("unit_price"),
        F.col("is_valid_date_sequence").alias("dwh_valid_date_sequence"),
        *product_columns, *customer_columns,
    )


def multiplying_rows(dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``dim`` whose non-NULL ``key`` occurs more than once.

    A left lookup against these rows multiplies exactly the lines that a lookup against
    the whole of ``dim`` multiplies, and leaves every other line single.
    """
    repeated = (dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(key))
    return dim.join(repeated, key, "left_semi")


class Star:
    """The star over one set of cleaned sources; each dimension is numbered on first use.

    Reports that need only product attributes never pay for numbering customers.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables
        self._customer = None
        self._product = None

    @property
    def sales(self) -> DataFrame:
        return self.tables["sales_details"]

    def _customers(self):
        if self._customer is None:
            self._customer = build_dim_customer(self.tables)
        return self._customer

    def _products(self):
        if self._product is None:
            self._product = build_dim_product(self.tables)
        return self._product

    @property
    def dim_customer(self) -> DataFrame:
        return self._customers()[0]

    @property
    def customer_rows(self) -> int:
        return self._customers()[1]

    @property
    def dim_product(self) -> DataFrame:
        return self._products()[0]

    @property
    def product_rows(self) -> int:
        return self._products()[1]

    def _product_side(self, keyed: bool, columns: Sequence[str] = ()):
        if keyed:
            return self.dim_product, self.product_rows
        categories = self.tables["px_cat_g1v2"]
        attrs = product_attributes(self.tables["prd_info"], categories, category_rows=categories.count())
        if not columns:
            attrs = multiplying_rows(attrs, "product_number")
        return attrs, attrs.count()

    def _customer_side(self, keyed: bool, columns: Sequence[str] = ()):
        if keyed:
            return self.dim_customer, self.customer_rows
        attrs = customer_attributes(self.tables["cust_info"], self.tables["cust_az12"], self.tables["loc_a101"])
        if not columns:
            attrs = multiplying_rows(attrs, "customer_id")
        return attrs, attrs.count()

    def product_lines(self) -> DataFrame:
        """Cleaned sales lines repeated as the product lookup of the fact repeats them.

        Only product numbers with several open versions multiply lines, so only those
        dimension rows are joined.
        """
        products, rows = self._product_side(False)
        return lookup(self.sales, products, "sls_prd_key", "product_number", [], right_rows=rows)

    def customer_lines(self) -> DataFrame:
        """Cleaned sales lines repeated as the customer lookup of the fact repeats them.

        Only customer ids with several dimension rows multiply lines, so only those rows
        are joined.
        """
        customers, rows = self._customer_side(False)
        return lookup(self.sales, customers, "sls_cust_id", "customer_id", [], right_rows=rows)

    def fact(self, product_columns: Sequence[str] = (), customer_columns: Sequence[str] = (),
             product_keys: bool = True, customer_keys: bool = True) -> DataFrame:
        """The sales fact, optionally carrying dimension attributes looked up in the same joins.

        With ``product_keys`` or ``customer_keys`` off, that dimension is joined without
        numbering and its key column is left out. Lines meet the same dimension rows
        either way (open product versions by number, customers by id), so row counts,
        sums and attribute groupings are those of the fact; reports that never read a
        surrogate key skip the numbering. When no attribute of a dimension is read
        either, only its rows whose natural key repeats are joined: a line matching one
        row or none stays one line, so the result is unchanged, and the repeated rows
        form a small table that can be broadcast even when the dimension cannot.
        """
        products, p_rows = self._product_side(product_keys, product_columns)
        customers, c_rows = self._customer_side(customer_keys, customer_columns)
        return fact_from_dimensions(self.sales, products, customers, p_rows, c_rows,
                                    product_columns, customer_columns,
                                    product_key=product_keys, customer_key=customer_keys)


def build_star(spark: SparkSession, root: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> Star:
    """Clean the sources under ``root``; dimensions are numbered when first used."""
    return Star(silver.silver_tables(read_sources(spark, root), as_of))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension: CRM customers enriched with ERP data, keyed 1..N."""
    return build_star(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: open product versions with their category, keyed 1..N."""
    src = read_sources(spark, root, ["prd_info", "px_cat_g1v2"])
    tables = {"prd_info": silver.clean_products(src["prd_info"]), "px_cat_g1v2": src["px_cat_g1v2"]}
    return build_dim_product(tables)[0]


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact: every cleaned sales line with product and customer surrogate keys."""
    return build_star(spark, root).fact()


def catalog_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension under its documented names, with 'n/a' for unknown gender."""
    d = dim_customer(spark, root)
    return d.select("customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status",
                    F.when(F.col("gender") == rules.UNKNOWN, F.lit("n/a")).otherwise(F.col("gender")).alias("gender"),
                    F.col("birth_date").alias("birthdate"), "create_date")


def catalog_dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension under its documented names."""
    d = dim_product(spark, root)
    return d.select("product_key", "product_id", "product_number", "product_name", "category_id",
                    F.col("category_name").alias("category"), F.col("subcategory_name").alias("subcategory"),
                    F.col("requires_maintenance").alias("maintenance_required"), F.col("unit_cost").alias("cost"),
                    "product_line", "start_date")


def catalog_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact under its documented names."""
    f = fact_sales(spark, root)
    return f.select("order_number", "product_key", "customer_key", "order_date",
                    F.col("ship_date").alias("shipping_date"), "due_date", "sales_amount", "quantity",
                    F.col("unit_price").alias("price"))
