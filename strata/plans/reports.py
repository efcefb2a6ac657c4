"""Business reports over the gold star.

Every report is an aggregation over the sales fact (or the cleaned sales lines) plus
dimension attributes looked up in the fact's own joins. Aggregates are partial-then-
final, so a hot product or customer is combined inside each map task before the
shuffle. Reports that never read a surrogate key skip dimension numbering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators.ordering import position, running_sum, running_sum_and_total, top_k, top_k_per_group
from strata.operators.lookup import fits_broadcast, lookup
from strata.plans.gold import build_star, product_attributes
from strata.plans.silver import DEFAULT_AS_OF, silver_sales
from strata.session import ensure_checkpoint_dir

# Upper age bounds (exclusive) and names of the customer age bands.
AGE_BANDS = [(18, "under 18"), (30, "18-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69")]
OLDEST_BAND = "70+"
PIVOT_YEARS = [2019, 2020, 2021, 2022, 2023, 2024]


def _revenue(col: str = "sales_amount") -> Column:
    """Sum of amounts ignoring NULLs, 0 when there are none, as BIGINT."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def _lines() -> Column:
    return F.count(F.lit(1)).cast("long")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def revenue_by_product_number(star, *by: Column) -> DataFrame:
    """Lines and revenue per product number and ``by`` (NULL revenue when every amount is NULL).

    Lines are repeated only where a customer id has several dimension rows, as in the fact,
    and are combined inside each task before the shuffle, so the result has one row per
    product number however many lines there are.
    """
    return (star.customer_lines().groupBy("sls_prd_key", *by)
            .agg(F.sum("sls_sales").alias("revenue"), _lines().alias("lines")))


def by_product_attributes(star, columns, *by: Column) -> DataFrame:
    """Per-number revenue and lines joined to the open product versions' attributes.

    A product number with several open versions contributes once per version, and an
    unknown number once with NULL attributes, exactly as its lines do in the fact.
    """
    categories = star.tables["px_cat_g1v2"]
    attrs = product_attributes(star.tables["prd_info"], categories, category_rows=categories.count())
    return lookup(revenue_by_product_number(star, *by), attrs, "sls_prd_key", "product_number", list(columns),
                  right_rows=attrs.count())


def revenue_by_category_line(spark: SparkSession, root: str) -> DataFrame:
    """Total repaired sales amount and line count per product category and product line.

    Lines whose product has no open version (or is unknown) fall in the group where both
    category and line are NULL. ``revenue`` is NULL when every amount in a group is.
    """
    per_number = by_product_attributes(build_star(spark, root), ["category_name", "product_line"])
    return (per_number.groupBy("category_name", "product_line")
            .agg(F.sum("revenue").cast("long").alias("revenue"), F.sum("lines").cast("long").alias("lines")))


def yearly_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and order year, with the change against the category's previous year."""
    ensure_checkpoint_dir(spark)
    per_number = by_product_attributes(build_star(spark, root), ["category_name"],
                                       F.year("sls_order_dt").alias("order_year"))
    # Small (categories x years); checkpointed so the self-join does not read the sales twice.
    yearly = (per_number.where(F.col("order_year").isNotNull()).groupBy("category_name", "order_year")
              .agg(_revenue("revenue").alias("revenue"))).checkpoint(eager=True)
    prev = yearly.select(F.col("category_name").alias("__c"), (F.col("order_year") + 1).alias("__y"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, yearly["category_name"].eqNullSafe(prev["__c"]) & (yearly["order_year"] == prev["__y"]),
                         "left")
    return joined.select("category_name", F.col("order_year").cast("int"), "revenue", "prev_revenue",
                         (F.col("revenue") - F.col("prev_revenue")).alias("yoy_change"))


def _product_revenue(spark: SparkSession, root: str, product_columns=()) -> DataFrame:
    """Revenue and lines per product surrogate key (lines without a product are left out).

    Every line of a product number meets the same dimension rows, so the lines (repeated
    only where a customer id has several dimension rows) are aggregated per product number
    first, inside each task before the shuffle, and the small per-number result is then
    joined to the product dimension.
    """
    star = build_star(spark, root)
    per_number = (star.customer_lines().where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key")
                  .agg(F.sum("sls_sales").alias("__revenue"), _lines().alias("lines")))
    extra = [c for c in product_columns if c not in ("product_key", "product_number")]
    dim = star.dim_product.select("product_key", "product_number", *extra)
    joined = dim.join(per_number, dim["product_number"] == per_number["sls_prd_key"])
    return joined.select("product_key", *product_columns,
                         F.coalesce(F.col("__revenue"), F.lit(0)).cast("long").alias("revenue"),
                         F.col("lines").cast("long"))


def product_share_of_category(spark: SparkSession, root: str) -> DataFrame:
    """Each sold product's revenue and its share of its category's revenue."""
    per_product = _product_revenue(spark, root, ["category_name"])
    totals = per_product.groupBy(F.col("category_name").alias("__category")).agg(
        F.sum("revenue").cast("long").alias("category_revenue"))
    with_total = per_product.join(totals, F.col("category_name").eqNullSafe(F.col("__category")))
    return with_total.select("product_key", "category_name", "revenue", "category_revenue",
                             _ratio(F.col("revenue"), F.col("category_revenue")).alias("share"))


def abc_product_classification(spark: SparkSession, root: str) -> DataFrame:
    """Class A, B or C for each sold product by its cumulative share of total revenue."""
    per_product = _product_revenue(spark, root).select("product_key", "revenue")
    ordered, total = running_sum_and_total(per_product, "revenue", "__cum",
                                           [F.col("revenue").desc(), F.col("product_key").asc()])
    share = F.when(F.lit(total) != 0, F.col("__cum").cast("double") / F.lit(float(total)))
    out = ordered.withColumn("cumulative_share", share)
    return out.select("product_key", "revenue", "cumulative_share",
                      F.when(F.col("cumulative_share") <= 0.8, "A")
                      .when(F.col("cumulative_share") <= 0.95, "B").otherwise("C").alias("abc_class"))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by product key."""
    per_product = _product_revenue(spark, root, ["product_number", "product_name"])
    top = top_k(per_product, k, [F.col("revenue").desc(), F.col("product_key").asc()])
    return top.select("rank", "product_key", "product_number", "product_name", "revenue", "lines")


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products within each category (NULL category is a group)."""
    per_product = _product_revenue(spark, root, ["category_name", "product_name"])
    top = top_k_per_group(per_product, ["category_name"], k, [F.col("revenue").desc(), F.col("product_key").asc()])
    return top.select("category_name", "rank", "product_key", "product_name", "revenue")


def _customer_fact(spark: SparkSession, root: str, customer_columns=()) -> DataFrame:
    return build_star(spark, root).fact(customer_columns=list(customer_columns), product_keys=False)


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, with their country and order count."""
    orders = customer_orders(spark, root, ["customer_number", "country"]).where(F.col("customer_key").isNotNull())
    per_customer = orders.groupBy("customer_key", "customer_number", "country").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
        F.countDistinct("order_number").alias("orders"))
    top = top_k(per_customer, k, [F.col("revenue").desc(), F.col("customer_key").asc()])
    return top.select("rank", "customer_key", "customer_number", "country", "revenue", "orders")


def customer_orders(spark: SparkSession, root: str, customer_columns, by_month: bool = False) -> DataFrame:
    """Fact measures per (customer key, order number) with the requested customer attributes.

    Columns: ``customer_key``, ``order_number``, the attributes, ``order_month`` when
    ``by_month`` is set, and ``lines``, ``revenue`` and ``quantity`` (sums are NULL when every
    value is NULL). Rows of the fact with the same customer key and order number (and month)
    are combined, so customer reports read one row per order instead of one per line.

    When the customer dimension fits the broadcast limit, the lines meet it in a map-side
    join and are combined afterwards. When it does not, the lines are first combined per
    (customer id, order number) inside each task and only those rows are shuffled into the
    join with the dimension; line counts and sums are unchanged because every line of a
    customer id meets the same dimension rows.
    """
    star = build_star(spark, root)
    cols = list(customer_columns)

    def measures(amount: str, qty: str):
        return [_lines().alias("lines"), F.sum(amount).alias("revenue"),
                F.sum(F.col(qty).cast("long")).alias("quantity")]

    if fits_broadcast(star.dim_customer.select("customer_id", "customer_key", *cols), star.customer_rows):
        fact = star.fact(customer_columns=cols, product_keys=False)
        month = [_month("order_date").alias("order_month")] if by_month else []
        return fact.groupBy("customer_key", "order_number", *cols, *month).agg(*measures("sales_amount", "quantity"))
    month = [_month("sls_order_dt").alias("order_month")] if by_month else []
    pre = (star.product_lines().groupBy("sls_cust_id", "sls_ord_num", *month)
           .agg(*measures("sls_sales", "sls_quantity")))
    joined = lookup(pre, star.dim_customer, "sls_cust_id", "customer_id", ["customer_key", *cols],
                    right_rows=star.customer_rows)
    return joined.select("customer_key", F.col("sls_ord_num").alias("order_number"), *cols,
                         *(["order_month"] if by_month else []), "lines", "revenue", "quantity")


def _by_customer_attributes(orders: DataFrame, groups) -> DataFrame:
    return orders.groupBy(*groups).agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, lines and buying customers per customer country (exact text)."""
    out = _by_customer_attributes(customer_orders(spark, root, ["country"]), ["country"])
    return out.select("country", "customers", "orders", "lines", "revenue")


def sales_by_gender_marital(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and buying customers per gender and marital status."""
    orders = customer_orders(spark, root, ["gender", "marital_status"])
    out = _by_customer_attributes(orders, ["gender", "marital_status"])
    return out.select("gender", "marital_status", "customers", "lines", "revenue")


def age_band(birth: Column, as_of: dt.date) -> Column:
    """The age band of a birth date at ``as_of``; 'unknown' without a birth date."""
    age = rules.age_years(birth, as_of)
    expr = F.when(birth.isNull(), F.lit("unknown"))
    for upper, name in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(name))
    return expr.otherwise(F.lit(OLDEST_BAND))


def sales_by_age_band(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, lines and buying customers per customer age band at ``as_of``."""
    orders = customer_orders(spark, root, ["birth_date"]).withColumn("age_band", age_band(F.col("birth_date"), as_of))
    return _by_customer_attributes(orders, ["age_band"]).select("age_band", "customers", "lines", "revenue")


def revenue_rollup_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by category, subcategory and line with subtotals at each level and a grand total.

    ``level`` counts the rolled-up columns (0 = detail, 3 = grand total), so a subtotal's
    NULL is told apart from a data NULL.
    """
    per_number = by_product_attributes(build_star(spark, root),
                                       ["category_name", "subcategory_name", "product_line"])
    rolled = (per_number.rollup("category_name", "subcategory_name", "product_line")
              .agg(F.grouping_id().alias("__gid"), F.sum("lines").cast("long").alias("lines"),
                   F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))
    level = F.bit_count(F.col("__gid")).cast("int")
    return rolled.select(level.alias("level"), "category_name", "subcategory_name", "product_line",
                         "lines", "revenue")


def revenue_pivot_line_year(spark: SparkSession, root: str, years=tuple(PIVOT_YEARS)) -> DataFrame:
    """Revenue per product line with one column per order year; other years count nowhere.

    Lines are first combined per (product number, order year), then joined to the product
    attributes and spread into one column per year.
    """
    star = build_star(spark, root)
    per_year = (star.customer_lines().groupBy("sls_prd_key", F.year("sls_order_dt").alias("__year"))
                .agg(F.sum("sls_sales").alias("__revenue")))
    categories = star.tables["px_cat_g1v2"]
    attrs = product_attributes(star.tables["prd_info"], categories, category_rows=categories.count())
    lined = lookup(per_year, attrs, "sls_prd_key", "product_number", ["product_line"], right_rows=attrs.count())
    cols = [F.coalesce(F.sum(F.when(F.col("__year") == y, F.col("__revenue"))), F.lit(0)).cast("long")
            .alias(f"revenue_{y}") for y in years]
    return lined.groupBy("product_line").agg(*cols)


def _monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    fact = build_star(spark, root).fact(product_keys=False, customer_keys=False)
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(_month("order_date").alias("order_month"))
            .agg(_lines().alias("lines"), _revenue().alias("revenue")))


def monthly_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and its running total from the first month of sales."""
    monthly = _monthly_revenue(spark, root)
    out = running_sum(monthly, "revenue", "running_revenue", [F.col("order_month").asc()])
    return out.select("order_month", "lines", "revenue", F.col("running_revenue").cast("long"))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth; no previous month with sales gives NULL growth."""
    ensure_checkpoint_dir(spark)
    # Small (one row per month); checkpointed so the self-join does not read the fact twice.
    monthly = _monthly_revenue(spark, root).checkpoint(eager=True)
    prev = monthly.select(F.add_months("order_month", 1).alias("__m"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, monthly["order_month"] == prev["__m"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return joined.select("order_month", "revenue", "prev_revenue", growth.alias("growth"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month that buy in each later month, and the share of the cohort."""
    fact = _customer_fact(spark, root)
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", _month("order_date").alias("month")).distinct())
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    since = (F.months_between("month", "cohort_month")).cast("int")
    counts = (with_cohort.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"))).checkpoint(eager=True)
    sizes = counts.where(F.col("months_since") == 0).select(
        F.col("cohort_month").alias("__cm"), F.col("active_customers").alias("cohort_size"))
    joined = counts.join(sizes, counts["cohort_month"] == sizes["__cm"])
    return joined.select("cohort_month", "months_since", "active_customers", "cohort_size",
                         _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per first-order year, the share of customers who placed at least two orders."""
    fact = _customer_fact(spark, root)
    per_customer = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.year(F.min("order_date")).alias("first_year"),
                         F.countDistinct("order_number").alias("orders")))
    agg = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"))
    return agg.select(F.col("first_year").cast("int"), "customers", "repeat_customers",
                      _ratio(F.col("repeat_customers"), F.col("customers")).alias("rate"))


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the dimension that appear in no sales line.

    A dimension row's key occurs in the fact exactly when its customer id occurs among
    the sales lines, so the anti-join runs against the cleaned lines directly.
    """
    star = build_star(spark, root)
    sold = star.sales.select(F.col("sls_cust_id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    return (star.dim_customer.join(sold, "customer_id", "left_anti")
            .select("customer_key", "customer_id", "customer_number", "country", "create_date"))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Current products of the dimension that appear in no sales line."""
    star = build_star(spark, root)
    sold = star.sales.select(F.col("sls_prd_key").alias("product_number")).distinct()
    return (star.dim_product.join(sold, "product_number", "left_anti")
            .select("product_key", "product_number", "product_name", "category_name", "start_date"))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of goods at current unit cost, and margin per product category.

    Lines are first combined per product number (revenue, line count and the quantity of
    lines with a quantity); each open version then contributes its unit cost times that
    quantity.
    """
    star = build_star(spark, root)
    per_number = (star.customer_lines().groupBy("sls_prd_key")
                  .agg(F.sum("sls_sales").alias("__revenue"), _lines().alias("__lines"),
                       F.sum(F.col("sls_quantity").cast("long")).alias("__qty")))
    categories = star.tables["px_cat_g1v2"]
    attrs = product_attributes(star.tables["prd_info"], categories, category_rows=categories.count())
    matched = per_number.join(attrs.select("product_number", "category_name", "unit_cost"),
                              per_number["sls_prd_key"] == attrs["product_number"])
    cost = F.col("unit_cost").cast("long") * F.col("__qty")
    agg = matched.groupBy("category_name").agg(
        F.sum("__lines").cast("long").alias("lines"),
        F.coalesce(F.sum("__revenue"), F.lit(0)).cast("long").alias("revenue"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("long").alias("cost"))
    return agg.select("category_name", "lines", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"))


def rfm_inputs(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency in days, frequency and monetary value per buying customer key."""
    fact = _customer_fact(spark, root)
    return (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_key")
            .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                 F.countDistinct("order_number").alias("frequency"),
                 _revenue().alias("monetary")))


def _score(pos: str, n: int) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(pos) - 1) / F.lit(max(n, 1)))).cast("int")


def rfm_scores(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per buying customer; 5 is best."""
    base = rfm_inputs(spark, root, as_of).checkpoint(eager=True)
    key = F.col("customer_key").asc()
    r, n = position(base, "__r", [F.col("recency_days").desc(), key])
    f, _ = position(base.select("customer_key", "frequency"), "__f", [F.col("frequency").asc(), key])
    m, _ = position(base.select("customer_key", "monetary"), "__m", [F.col("monetary").asc(), key])
    joined = (r.join(f.select("customer_key", "__f"), "customer_key")
              .join(m.select("customer_key", "__m"), "customer_key"))
    return joined.select("customer_key", F.col("recency_days").cast("int"), "frequency", "monetary",
                         _score("__r", n).alias("r_score"), _score("__f", n).alias("f_score"),
                         _score("__m", n).alias("m_score"))


def report_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per customer of the dimension: orders, products, lines, quantity, revenue, first and last order.

    Every line counts once under its order and once under its product number. These are
    combined per customer inside each task before anything is joined: the figures per
    product number meet the product dimension, whose open versions repeat them as they
    repeat lines in the fact, and the figures per customer id meet the customer dimension.
    """
    star = build_star(spark, root)
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("part"))
                      for kind, c in (("order", "sls_ord_num"), ("product", "sls_prd_key"))])
    combined = (star.sales.where(F.col("sls_cust_id").isNotNull())
                .select("sls_cust_id", "sls_quantity", "sls_sales", "sls_order_dt", F.inline(parts))
                .groupBy("sls_cust_id", "kind", "part").agg(
                    _lines().alias("lines"), F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
                    F.sum("sls_sales").alias("revenue"), F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last"))
                .withColumn("number", F.when(F.col("kind") == "product", F.col("part"))))
    paired = lookup(combined, star.dim_product, "number", "product_number", ["product_key"], right_rows=star.product_rows)
    product = F.col("kind") == "product"
    per_id = paired.groupBy("sls_cust_id").agg(
        F.count(F.when(~product, F.col("part"))).alias("orders"),
        F.count("product_key").alias("products"),
        *[F.sum(F.when(product, F.col(c))).alias(c) for c in ("lines", "quantity", "revenue")],
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"))
    joined = star.dim_customer.join(per_id, star.dim_customer["customer_id"] == per_id["sls_cust_id"], "left")

    def known(column: str, name: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("long").alias(name)

    return joined.select("customer_key", "customer_number", "country", known("orders", "orders"),
                         known("products", "products"), known("lines", "lines"), known("quantity", "total_quantity"),
                         known("revenue", "revenue"), "first_order_date", "last_order_date")


def report_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month of order date (NULL dates form one row): orders, customers, lines, quantity, revenue."""
    orders = customer_orders(spark, root, [], by_month=True)
    return orders.groupBy("order_month").agg(
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("revenue").cast("long").alias("revenue"))


def order_totals_from(sales: DataFrame) -> DataFrame:
    """Order headers from cleaned sales lines: one row per order number."""
    return sales.groupBy("sls_ord_num").agg(
        _lines().alias("lines"),
        F.countDistinct("sls_prd_key").alias("distinct_products"),
        F.sum(F.col("sls_quantity").cast("long")).cast("long").alias("units"),
        F.sum("sls_sales").cast("long").alias("amount"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        F.countDistinct("sls_cust_id").alias("customers"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order headers: lines, distinct products, units, amount, dates and customers per order."""
    return order_totals_from(silver_sales(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have each number of distinct products, and their share of all orders."""
    sales = silver_sales(spark, root)
    # Hardly any line repeats an order's product: lines meet by order, a million a task, before they are combined.
    parts = max(sales.count() >> 20, int(spark.conf.get("spark.sql.shuffle.partitions")))
    orders = order_totals_from(sales.repartition(parts, "sls_ord_num"))
    dist = orders.groupBy("distinct_products").agg(F.count(F.lit(1)).alias("orders"))
    # Every order has exactly one basket size, so the total is the sum over sizes.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return dist.select("distinct_products", "orders", _ratio(F.col("orders"), all_orders).alias("share"))


def shipping_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: average and longest days to ship, late lines and bad date sequences."""
    sales = silver_sales(spark, root).where(F.col("sls_order_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return sales.groupBy(_month("sls_order_dt").alias("order_month")).agg(
        _lines().alias("lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
        F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).alias("late_lines"),
        F.count(F.when(~F.col("is_valid_date_sequence"), 1)).alias("invalid_sequence_lines"))


def late_arriving_lines(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per extraction month, lines that arrived more than ``late_days`` after shipping."""
    sales = silver_sales(spark, root).where(F.col("sls_ship_dt").isNotNull())
    lateness = F.datediff(F.to_date("sls_extract_ts"), F.col("sls_ship_dt"))
    return sales.groupBy(F.trunc(F.to_date("sls_extract_ts"), "month").alias("extract_month")).agg(
        _lines().alias("lines"),
        F.count(F.when(lateness > late_days, 1)).alias("late_lines"),
        F.max(lateness).cast("int").alias("max_lateness_days"))
