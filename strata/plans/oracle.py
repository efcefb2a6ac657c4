"""Reference SQL (DuckDB dialect) that states what the silver and gold jobs return.

The SQL reads the raw source tables registered as views under their source names and
serves as an independent statement of each job's result: tests run it in DuckDB and
compare its rows with the Spark job's. Shared steps are common table expressions;
``with_steps`` prefixes a final SELECT with the steps it names.
"""

from __future__ import annotations

# Cleaned CRM customers: newest row per id, codes decoded, names tidied.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
  CASE WHEN cst_firstname IS NULL OR trim(cst_firstname, ' ') = '' THEN 'Unknown'
       ELSE array_to_string(list_transform(string_split(lower(trim(cst_firstname, ' ')), ' '),
                                           lambda w: upper(w[1:1]) || w[2:]), ' ') END AS cst_firstname,
  CASE WHEN cst_lastname IS NULL OR trim(cst_lastname, ' ') = '' THEN 'Unknown'
       ELSE array_to_string(list_transform(string_split(lower(trim(cst_lastname, ' ')), ' '),
                                           lambda w: upper(w[1:1]) || w[2:]), ' ') END AS cst_lastname,
  CASE WHEN cst_marital_status IS NULL OR trim(cst_marital_status, ' ') = '' THEN 'Unknown'
       WHEN starts_with(upper(cst_marital_status), 'M') THEN 'Married'
       WHEN starts_with(upper(cst_marital_status), 'S') THEN 'Single' ELSE 'Unknown' END AS cst_marital_status,
  CASE WHEN cst_gndr IS NULL OR trim(cst_gndr, ' ') = '' THEN 'Unknown'
       WHEN starts_with(upper(cst_gndr), 'M') THEN 'Male'
       WHEN starts_with(upper(cst_gndr), 'F') THEN 'Female' ELSE 'Unknown' END AS cst_gndr,
  cst_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
      cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

# Cleaned CRM product versions.
SILVER_PRODUCTS_SQL = """
SELECT prd_id,
  replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
  substr(prd_key, 7) AS prd_key,
  prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
       WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
  prd_start_dt, prd_end_dt,
  coalesce(prd_start_dt <= prd_end_dt, false) AS is_valid_dates,
  prd_end_dt IS NULL AS active_flag
FROM prd_info
"""

# Cleaned CRM sales lines.
SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
  CASE WHEN raw_price > 0 THEN CAST(raw_price AS DOUBLE)
       WHEN sls_quantity > 0 THEN CAST(abs(sls_sales) AS DOUBLE) / sls_quantity END AS sls_price,
  coalesce(sls_order_dt <= sls_ship_dt AND sls_ship_dt <= sls_due_dt, false) AS is_valid_date_sequence,
  sls_extract_ts
FROM (
  SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
    CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    coalesce(abs(CAST(sls_price AS BIGINT)) * CAST(sls_quantity AS BIGINT),
             CASE WHEN sls_sales > 0 THEN CAST(sls_sales AS BIGINT) END) AS sls_sales,
    sls_quantity, sls_price AS raw_price, sls_extract_ts
  FROM sales_details) s
"""

# Cleaned ERP demographics at 2025-01-01.
SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN starts_with(CID, 'NAS') THEN substr(CID, 4) ELSE CID END AS CID,
  CASE WHEN BDATE < DATE '2025-01-01' THEN BDATE END AS BDATE,
  CASE WHEN upper(trim(GEN, ' ')) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(trim(GEN, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS GEN,
  coalesce(BDATE <= DATE '2025-01-01' AND
    (2025 - year(BDATE) - CASE WHEN 101 < month(BDATE) * 100 + day(BDATE) THEN 1 ELSE 0 END) BETWEEN 18 AND 100,
    false) AS is_valid_BDATE
FROM cust_az12
"""

# Cleaned ERP locations.
SILVER_LOCATIONS_SQL = """
SELECT replace(CID, '-', '') AS CID,
  CASE WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'Unknown'
       WHEN upper(trim(CNTRY, ' ')) IN ('US', 'UNITED STATES') THEN 'USA'
       WHEN upper(trim(CNTRY, ' ')) = 'DE' THEN 'Germany'
       ELSE trim(CNTRY, ' ') END AS CNTRY
FROM loc_a101
"""

# The customer dimension with dense keys.
DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, birth_date NULLS FIRST,
         gender NULLS FIRST, dwh_valid_birth_date NULLS FIRST) AS BIGINT) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.CNTRY AS country, c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'Unknown'), nullif(d.GEN, 'Unknown'), 'Unknown') AS gender,
    d.BDATE AS birth_date, c.cst_create_date AS create_date, d.is_valid_BDATE AS dwh_valid_birth_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON d.CID = c.cst_key
  LEFT JOIN silver_locations l ON l.CID = c.cst_key) t
"""

# The product dimension with dense keys.
DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
         product_id NULLS FIRST) AS BIGINT) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    k.CAT AS category_name, k.SUBCAT AS subcategory_name, k.MAINTENANCE AS requires_maintenance,
    p.prd_cost AS unit_cost, p.prd_line AS product_line, p.prd_start_dt AS start_date,
    p.is_valid_dates AS dwh_valid_dates
  FROM silver_products p LEFT JOIN px_cat_g1v2 k ON k.ID = p.cat_id
  WHERE p.prd_end_dt IS NULL) t
"""

# The sales fact.
FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS unit_price, s.is_valid_date_sequence AS dwh_valid_date_sequence
FROM silver_sales s
LEFT JOIN dim_product p ON p.product_number = s.sls_prd_key
LEFT JOIN dim_customer c ON c.customer_id = s.sls_cust_id
"""

STEPS = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "fact_sales": FACT_SALES_SQL,
}

# Which earlier steps each step reads.
_NEEDS = {
    "dim_customer": ["silver_customers", "silver_demographics", "silver_locations"],
    "dim_product": ["silver_products"],
    "fact_sales": ["silver_sales", "dim_product", "dim_customer"],
}


def _closure(names):
    out: list[str] = []

    def visit(n):
        for m in _NEEDS.get(n, []):
            visit(m)
        if n not in out:
            out.append(n)

    for n in names:
        visit(n)
    return out


def with_steps(final: str, *steps: str) -> str:
    """``final`` preceded by the named steps (and the steps they read) as CTEs."""
    names = _closure(steps)
    if not names:
        return final
    ctes = ",\n".join(f"{n} AS ({STEPS[n]})" for n in names)
    body = final.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def step(name: str) -> str:
    """The complete SQL of one step."""
    return with_steps(f"SELECT * FROM {name}", name)


# Revenue and lines per product category and product line.
REVENUE_BY_CATEGORY_LINE_SQL = with_steps("""
SELECT p.category_name, p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
  CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f LEFT JOIN dim_product p ON p.product_key = f.product_key
GROUP BY 1, 2
""", "fact_sales")


def _fact_with(columns: str) -> str:
    """Fact rows joined to both dimensions on their surrogate keys."""
    return f"""SELECT f.*, {columns} FROM fact_sales f
LEFT JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key"""


YEARLY_CATEGORY_GROWTH_SQL = with_steps(f"""
WITH y AS (SELECT category_name, CAST(year(order_date) AS INT) AS order_year,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
           FROM ({_fact_with('p.category_name')}) x WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category_name, a.order_year, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS yoy_change
FROM y a LEFT JOIN y b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.order_year = a.order_year - 1
""", "fact_sales")

_PRODUCT_REVENUE = f"""
SELECT product_key, any_value(category_name) AS category_name, any_value(product_name) AS product_name,
  any_value(product_number) AS product_number,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM ({_fact_with('p.category_name, p.product_name, p.product_number')}) x
WHERE product_key IS NOT NULL GROUP BY product_key
"""

PRODUCT_SHARE_OF_CATEGORY_SQL = with_steps(f"""
WITH pr AS ({_PRODUCT_REVENUE})
SELECT product_key, category_name, revenue, CAST(sum(revenue) OVER (PARTITION BY category_name) AS BIGINT)
  AS category_revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY category_name) <> 0
       THEN revenue / CAST(sum(revenue) OVER (PARTITION BY category_name) AS DOUBLE) END AS share
FROM pr
""", "fact_sales")

ABC_PRODUCT_CLASSIFICATION_SQL = with_steps(f"""
WITH pr AS ({_PRODUCT_REVENUE}),
c AS (SELECT product_key, revenue,
        CASE WHEN sum(revenue) OVER () <> 0 THEN
          sum(revenue) OVER (ORDER BY revenue DESC, product_key ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / CAST(sum(revenue) OVER () AS DOUBLE) END AS cumulative_share FROM pr)
SELECT product_key, revenue, cumulative_share,
  CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
""", "fact_sales")

TOP_PRODUCTS_BY_REVENUE_SQL = with_steps(f"""
WITH pr AS ({_PRODUCT_REVENUE})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key) AS INT) AS rank,
  product_key, product_number, product_name, revenue, lines FROM pr) t WHERE rank <= 10
""", "fact_sales")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_steps(f"""
WITH pr AS ({_PRODUCT_REVENUE})
SELECT * FROM (SELECT category_name,
  CAST(row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_key) AS INT) AS rank,
  product_key, product_name, revenue FROM pr) t WHERE rank <= 3
""", "fact_sales")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_steps(f"""
WITH cr AS (SELECT customer_key, any_value(customer_number) AS customer_number, any_value(country) AS country,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, CAST(count(DISTINCT order_number) AS BIGINT) AS orders
  FROM ({_fact_with('c.customer_number, c.country')}) x WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INT) AS rank,
  customer_key, customer_number, country, revenue, orders FROM cr) t WHERE rank <= 10
""", "fact_sales")

SALES_BY_COUNTRY_SQL = with_steps(f"""
SELECT country, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM ({_fact_with('c.country')}) x GROUP BY country
""", "fact_sales")

SALES_BY_GENDER_MARITAL_SQL = with_steps(f"""
SELECT gender, marital_status, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM ({_fact_with('c.gender, c.marital_status')}) x GROUP BY 1, 2
""", "fact_sales")

SALES_BY_AGE_BAND_SQL = with_steps(f"""
WITH a AS (SELECT *, 2025 - year(birth_date) - CASE WHEN 101 < month(birth_date) * 100 + day(birth_date)
             THEN 1 ELSE 0 END AS age FROM ({_fact_with('c.birth_date')}) x)
SELECT CASE WHEN birth_date IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age < 30 THEN '18-29'
  WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69'
  ELSE '70+' END AS age_band,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM a GROUP BY 1
""", "fact_sales")

REVENUE_ROLLUP_CATEGORY_SQL = with_steps(f"""
SELECT CAST(bit_count(CAST(grouping(category_name, subcategory_name, product_line) AS INTEGER)) AS INT) AS level,
  category_name, subcategory_name, product_line, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM ({_fact_with('p.category_name, p.subcategory_name, p.product_line')}) x
GROUP BY ROLLUP (category_name, subcategory_name, product_line)
""", "fact_sales")

REVENUE_PIVOT_LINE_YEAR_SQL = with_steps(f"""
SELECT product_line,
""" + ",\n".join(
    f"  CAST(coalesce(sum(CASE WHEN year(order_date) = {y} THEN sales_amount END), 0) AS BIGINT) AS revenue_{y}"
    for y in range(2019, 2025)) + f"""
FROM ({_fact_with('p.product_line')}) x GROUP BY product_line
""", "fact_sales")

_MONTHLY = """
SELECT date_trunc('month', order_date) AS order_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = with_steps(f"""
WITH m AS ({_MONTHLY})
SELECT CAST(order_month AS DATE) AS order_month, lines, revenue,
  CAST(sum(revenue) OVER (ORDER BY order_month) AS BIGINT) AS running_revenue FROM m
""", "fact_sales")

MONTHLY_GROWTH_SQL = with_steps(f"""
WITH m AS ({_MONTHLY})
SELECT CAST(a.order_month AS DATE) AS order_month, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.order_month = a.order_month - INTERVAL 1 MONTH
""", "fact_sales")

CUSTOMER_COHORT_RETENTION_SQL = with_steps("""
WITH a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM a),
g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
        CAST(count(*) AS BIGINT) AS active_customers FROM c GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.active_customers, s.active_customers AS cohort_size,
  g.active_customers / CAST(s.active_customers AS DOUBLE) AS retention
FROM g JOIN g s ON s.cohort_month = g.cohort_month AND s.months_since = 0
""", "fact_sales")

REPEAT_PURCHASE_RATE_SQL = with_steps("""
WITH c AS (SELECT customer_key, CAST(year(min(order_date)) AS INT) AS first_year,
             count(DISTINCT order_number) AS orders FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT first_year, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_customers,
  count(*) FILTER (WHERE orders >= 2) / CAST(count(*) AS DOUBLE) AS rate
FROM c GROUP BY 1
""", "fact_sales")

CUSTOMERS_WITHOUT_SALES_SQL = with_steps("""
SELECT customer_key, customer_id, customer_number, country, create_date FROM dim_customer d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = d.customer_key)
""", "fact_sales")

PRODUCTS_NEVER_SOLD_SQL = with_steps("""
SELECT product_key, product_number, product_name, category_name, start_date FROM dim_product d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = d.product_key)
""", "fact_sales")

CATEGORY_MARGIN_SQL = with_steps(f"""
SELECT category_name, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CAST(unit_cost AS BIGINT) * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum(sales_amount), 0) - coalesce(sum(CAST(unit_cost AS BIGINT) * quantity), 0) AS BIGINT) AS margin
FROM ({_fact_with('p.category_name, p.unit_cost')}) x WHERE product_key IS NOT NULL GROUP BY 1
""", "fact_sales")

RFM_SCORES_SQL = with_steps("""
WITH b AS (SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INT) AS recency_days,
             CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
           FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY recency_days DESC, customer_key) AS rr,
        row_number() OVER (ORDER BY frequency, customer_key) AS fr,
        row_number() OVER (ORDER BY monetary, customer_key) AS mr FROM b)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rr - 1) / n) AS INT) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INT) AS f_score,
  CAST(1 + floor(5 * (mr - 1) / n) AS INT) AS m_score
FROM r
""", "fact_sales")

REPORT_CUSTOMERS_SQL = with_steps("""
SELECT d.customer_key, d.customer_number, d.country,
  CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders, CAST(count(DISTINCT f.product_key) AS BIGINT) AS products,
  CAST(count(f.customer_key) AS BIGINT) AS lines, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customer d LEFT JOIN fact_sales f ON f.customer_key = d.customer_key
GROUP BY d.customer_key, d.customer_number, d.country
""", "fact_sales")

REPORT_SALES_MONTHLY_SQL = with_steps("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1
""", "fact_sales")

ORDER_TOTALS_SQL = with_steps("""
SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT sls_prd_key) AS BIGINT) AS distinct_products,
  CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS BIGINT) AS amount,
  min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date,
  CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customers
FROM silver_sales GROUP BY 1
""", "silver_sales")

BASKET_SIZE_DISTRIBUTION_SQL = with_steps("""
WITH o AS (SELECT sls_ord_num, count(DISTINCT sls_prd_key) AS distinct_products FROM silver_sales GROUP BY 1)
SELECT CAST(distinct_products AS BIGINT) AS distinct_products, CAST(count(*) AS BIGINT) AS orders,
  count(*) / CAST((SELECT count(*) FROM o) AS DOUBLE) AS share
FROM o GROUP BY 1
""", "silver_sales")

SHIPPING_LEAD_TIMES_SQL = with_steps("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS lines,
  avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship, CAST(max(sls_ship_dt - sls_order_dt) AS INT) AS max_days_to_ship,
  CAST(count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines,
  CAST(count(*) FILTER (WHERE NOT is_valid_date_sequence) AS BIGINT) AS invalid_sequence_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
""", "silver_sales")

LATE_ARRIVING_LINES_SQL = with_steps("""
SELECT CAST(date_trunc('month', sls_extract_ts) AS DATE) AS extract_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE CAST(sls_extract_ts AS DATE) - sls_ship_dt > 30) AS BIGINT) AS late_lines,
  CAST(max(CAST(sls_extract_ts AS DATE) - sls_ship_dt) AS INT) AS max_lateness_days
FROM silver_sales WHERE sls_ship_dt IS NOT NULL GROUP BY 1
""", "silver_sales")


# --- profiles and audits ---------------------------------------------------------------

# Columns of the sales lines with their Spark type names, for the per-column profiles.
_SALES_COLUMNS = [("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
                  ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"), ("sls_sales", "int"),
                  ("sls_quantity", "int"), ("sls_price", "int"), ("sls_extract_ts", "timestamp_ntz")]


def _profile_select(c: str, t: str, distinct: bool) -> str:
    numeric = t in ("int", "bigint")
    text = t == "string"
    mean = f"avg({c})" if numeric else "CAST(NULL AS DOUBLE)"
    sd = f"stddev_samp({c})" if numeric else "CAST(NULL AS DOUBLE)"
    mn = f"CAST(min({c}) AS VARCHAR)" if (numeric or text) else "CAST(NULL AS VARCHAR)"
    mx = f"CAST(max({c}) AS VARCHAR)" if (numeric or text) else "CAST(NULL AS VARCHAR)"
    if distinct:
        return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
                f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
                f"{mean} AS mean, {sd} AS stddev, {mn} AS min_value, {mx} AS max_value FROM sales_details")
    return (f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS cnt, {mean} AS mean, {sd} AS stddev, "
            f"{mn} AS min_value, {mx} AS max_value FROM sales_details")


SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    _profile_select(c, t, False) for c, t in _SALES_COLUMNS if t != "timestamp_ntz")

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c, t, True) for c, t in _SALES_COLUMNS)

NULL_COUNTS_SQL = """
SELECT CAST(count(*) - count(CID) AS BIGINT) AS CID, CAST(count(*) - count(BDATE) AS BIGINT) AS BDATE,
  CAST(count(*) - count(GEN) AS BIGINT) AS GEN FROM cust_az12
"""

DUPLICATE_KEYS_SQL = """
SELECT cst_id, CAST(count(*) AS BIGINT) AS occurrences FROM cust_info GROUP BY cst_id HAVING count(*) > 1
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM sales_details"

DISTINCT_SAMPLE_SQL = """
SELECT DISTINCT CID, CNTRY FROM loc_a101 ORDER BY CID ASC NULLS FIRST, CNTRY ASC NULLS FIRST LIMIT 20
"""

SNAKE_CASE_COLUMNS_SQL = "SELECT ID AS id, CAT AS cat, SUBCAT AS subcat, MAINTENANCE AS maintenance FROM px_cat_g1v2"

LOAD_METADATA_STAMP_SQL = with_steps(
    "SELECT *, DATE '2025-01-01' AS dwh_load_date FROM silver_customers", "silver_customers")

NATURAL_KEY_GATE_SQL = with_steps("""
SELECT 'customer_id' AS "check", CAST(cst_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
  FROM silver_customers WHERE cst_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'demographics_cid', CID, count(*) FROM silver_demographics WHERE CID IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'location_cid', CID, count(*) FROM silver_locations WHERE CID IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'open_product_number', prd_key, count(*) FROM silver_products
  WHERE prd_key IS NOT NULL AND prd_end_dt IS NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'category_id', ID, count(*) FROM px_cat_g1v2 WHERE ID IS NOT NULL GROUP BY 2 HAVING count(*) > 1
""", "silver_customers", "silver_demographics", "silver_locations", "silver_products")

CUSTOMER_DEDUP_AUDIT_SQL = with_steps("""
WITH d AS (SELECT DISTINCT * FROM cust_info WHERE cst_id IS NOT NULL),
r AS (SELECT cst_id, CAST(count(*) AS BIGINT) AS raw_rows FROM cust_info WHERE cst_id IS NOT NULL GROUP BY 1
      HAVING count(*) >= 2),
m AS (SELECT cst_id, CAST(count(*) AS BIGINT) AS distinct_rows, max(cst_create_date) AS maxd FROM d GROUP BY 1),
t AS (SELECT d.cst_id, count(*) AS at_max FROM d JOIN m ON m.cst_id = d.cst_id AND d.cst_create_date = m.maxd
      GROUP BY 1)
SELECT r.cst_id, r.raw_rows, m.distinct_rows, s.cst_create_date AS kept_create_date,
  CASE WHEN m.maxd IS NULL THEN m.distinct_rows >= 2 ELSE coalesce(t.at_max, 0) >= 2 END AS tied
FROM r JOIN m ON m.cst_id = r.cst_id LEFT JOIN t ON t.cst_id = r.cst_id
JOIN silver_customers s ON s.cst_id = r.cst_id
""", "silver_customers")

COUNTRY_MAPPING_AUDIT_SQL = """
SELECT CNTRY AS raw_country,
  CASE WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'Unknown'
       WHEN upper(trim(CNTRY, ' ')) IN ('US', 'UNITED STATES') THEN 'USA'
       WHEN upper(trim(CNTRY, ' ')) = 'DE' THEN 'Germany' ELSE trim(CNTRY, ' ') END AS standardized,
  CAST(count(*) AS BIGINT) AS rows
FROM loc_a101 GROUP BY CNTRY
"""

GENDER_SOURCE_CONFLICTS_SQL = with_steps("""
SELECT c.cst_gndr AS crm_gender, d.GEN AS erp_gender,
  coalesce(nullif(c.cst_gndr, 'Unknown'), nullif(d.GEN, 'Unknown'), 'Unknown') AS resolved,
  CAST(count(*) AS BIGINT) AS customers
FROM silver_customers c LEFT JOIN silver_demographics d ON d.CID = c.cst_key GROUP BY 1, 2
""", "silver_customers", "silver_demographics")

REPAIR_AUDIT_SQL = """
WITH s AS (
  SELECT sls_sales AS raw_amount, sls_price AS raw_price, sls_order_dt, sls_ship_dt, sls_due_dt,
    coalesce(abs(CAST(sls_price AS BIGINT)) * CAST(sls_quantity AS BIGINT),
             CASE WHEN sls_sales > 0 THEN CAST(sls_sales AS BIGINT) END) AS amount, sls_quantity,
    CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS o,
    CASE WHEN sls_ship_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sh,
    CASE WHEN sls_due_dt BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS du
  FROM sales_details),
p AS (SELECT *, CASE WHEN raw_price > 0 THEN raw_price * 1.0 WHEN sls_quantity > 0 THEN abs(amount) * 1.0
      / sls_quantity END AS price FROM s),
f AS (SELECT
  count(*) FILTER (WHERE amount IS NOT NULL AND raw_amount IS NOT NULL AND amount <> raw_amount) AS amount_replaced,
  count(*) FILTER (WHERE raw_amount IS NULL AND amount IS NOT NULL) AS amount_filled,
  count(*) FILTER (WHERE raw_amount IS NOT NULL AND amount IS NULL) AS amount_nulled,
  count(*) FILTER (WHERE (raw_price IS NULL OR raw_price <= 0) AND price IS NOT NULL) AS price_derived,
  count(*) FILTER (WHERE price IS NULL) AS price_nulled,
  count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND o IS NULL) AS order_date_unparsed,
  count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sh IS NULL) AS ship_date_unparsed,
  count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND du IS NULL) AS due_date_unparsed,
  count(*) FILTER (WHERE NOT coalesce(o <= sh AND sh <= du, false)) AS bad_date_sequence,
  count(*) AS total FROM p)
SELECT repair, CAST(lines AS BIGINT) AS lines, lines / CAST(total AS DOUBLE) AS share
FROM (UNPIVOT f ON amount_replaced, amount_filled, amount_nulled, price_derived, price_nulled,
      order_date_unparsed, ship_date_unparsed, due_date_unparsed, bad_date_sequence
      INTO NAME repair VALUE lines) u
WHERE lines > 0
"""

ORPHAN_KEYS_REPORT_SQL = with_steps("""
WITH pk AS (SELECT prd_key, bool_or(prd_end_dt IS NULL) AS has_open FROM silver_products
            WHERE prd_key IS NOT NULL GROUP BY 1),
pr AS (SELECT 'product' AS key_kind,
         CASE WHEN s.sls_prd_key IS NULL THEN 'null_key' WHEN pk.prd_key IS NULL THEN 'unknown'
              WHEN NOT pk.has_open THEN 'no_open_version' END AS reason, s.sls_sales
       FROM silver_sales s LEFT JOIN pk ON pk.prd_key = s.sls_prd_key),
cr AS (SELECT 'customer' AS key_kind,
         CASE WHEN s.sls_cust_id IS NULL THEN 'null_key'
              WHEN NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id) THEN 'unknown'
         END AS reason, s.sls_sales
       FROM silver_sales s)
SELECT key_kind, reason, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM (SELECT * FROM pr UNION ALL SELECT * FROM cr) x WHERE reason IS NOT NULL GROUP BY 1, 2
""", "silver_sales", "silver_products", "silver_customers")

CATEGORY_COVERAGE_GAPS_SQL = with_steps("""
WITH g AS (SELECT * FROM silver_products p WHERE cat_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM px_cat_g1v2 k WHERE k.ID = p.cat_id)),
k AS (SELECT DISTINCT cat_id, prd_key FROM g WHERE prd_key IS NOT NULL)
SELECT c.cat_id, c.product_versions, c.products,
  CAST((SELECT count(*) FROM silver_sales s JOIN k ON k.prd_key = s.sls_prd_key WHERE k.cat_id = c.cat_id)
       AS BIGINT) AS sales_lines
FROM (SELECT cat_id, CAST(count(*) AS BIGINT) AS product_versions,
        CAST(count(DISTINCT prd_key) AS BIGINT) AS products FROM g GROUP BY 1) c
""", "silver_products", "silver_sales")

SOURCE_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows,
  CAST(count(*) - count({k}) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
       AS BIGINT) AS duplicate_key_values,
  CAST({' + '.join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')" for c in texts)} AS BIGINT)
    AS blank_text_cells
FROM {t}"""
    for t, k, texts in [
        ("cust_info", "cst_id", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]),
        ("prd_info", "prd_id", ["prd_key", "prd_nm", "prd_line"]),
        ("sales_details", "sls_ord_num", ["sls_ord_num", "sls_prd_key"]),
        ("cust_az12", "CID", ["CID", "GEN"]),
        ("loc_a101", "CID", ["CID", "CNTRY"]),
        ("px_cat_g1v2", "ID", ["ID", "CAT", "SUBCAT", "MAINTENANCE"]),
    ])


# --- product history ------------------------------------------------------------------

_HISTORY = """
SELECT prd_id, prd_key AS product_number,
  CAST(row_number() OVER w AS INT) AS version_no, prd_start_dt AS valid_from,
  CAST(lead(prd_start_dt) OVER w - 1 AS DATE) AS valid_to, lead(prd_id) OVER w IS NULL AS is_current, prd_cost
FROM silver_products WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id)
"""

PRODUCT_VERSION_HISTORY_SQL = with_steps(_HISTORY, "silver_products")

PRODUCT_COST_CHANGES_SQL = with_steps("""
SELECT prd_id, product_number, prd_start_dt, prev_cost, prd_cost, CAST(prd_cost - prev_cost AS INT) AS change,
  CASE WHEN prev_cost <> 0 THEN (prd_cost - prev_cost) / CAST(prev_cost AS DOUBLE) END AS pct_change
FROM (SELECT prd_id, prd_key AS product_number, prd_start_dt, prd_cost,
        lag(prd_cost) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS prev_cost
      FROM silver_products WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL) t
WHERE prev_cost IS NOT NULL
""", "silver_products")

FACT_SALES_POINT_IN_TIME_SQL = with_steps(f"""
WITH h AS ({_HISTORY})
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, h.prd_id, h.prd_cost AS unit_cost,
  s.sls_sales - CAST(h.prd_cost AS BIGINT) * s.sls_quantity AS margin
FROM silver_sales s LEFT JOIN h ON h.product_number = s.sls_prd_key AND h.valid_from <= s.sls_order_dt
  AND (h.valid_to IS NULL OR s.sls_order_dt <= h.valid_to)
""", "silver_products", "silver_sales")


# --- market baskets -----------------------------------------------------------------------

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = with_steps("""
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL)
SELECT a.product_key AS product_a, c.product_key AS product_b, CAST(count(*) AS BIGINT) AS orders,
  count(*) / CAST((SELECT count(DISTINCT order_number) FROM fact_sales) AS DOUBLE) AS support
FROM b a JOIN b c ON a.order_number = c.order_number AND a.product_key < c.product_key
GROUP BY 1, 2 HAVING count(*) >= 2
""", "fact_sales")


# --- merges ---------------------------------------------------------------------------------

UPSERT_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
  sls_price, sls_extract_ts
FROM (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY sls_extract_ts DESC NULLS LAST,
        sls_cust_id NULLS LAST, sls_order_dt NULLS LAST, sls_ship_dt NULLS LAST, sls_due_dt NULLS LAST,
        sls_sales NULLS LAST, sls_quantity NULLS LAST, sls_price NULLS LAST) AS rn FROM sales_details) t
WHERE rn = 1
"""


# --- catalog views, loads and streams -------------------------------------------------------

CATALOG_DIM_CUSTOMERS_SQL = with_steps("""
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status,
  CASE WHEN gender = 'Unknown' THEN 'n/a' ELSE gender END AS gender, birth_date AS birthdate, create_date
FROM dim_customer
""", "dim_customer")

CATALOG_DIM_PRODUCTS_SQL = with_steps("""
SELECT product_key, product_id, product_number, product_name, category_id, category_name AS category,
  subcategory_name AS subcategory, requires_maintenance AS maintenance_required, unit_cost AS cost, product_line,
  start_date
FROM dim_product
""", "dim_product")

CATALOG_FACT_SALES_SQL = with_steps("""
SELECT order_number, product_key, customer_key, order_date, ship_date AS shipping_date, due_date, sales_amount,
  quantity, unit_price AS price
FROM fact_sales
""", "fact_sales")

_BRONZE = [("source_crm_cust_info", "cust_info"), ("source_crm_prd_info", "prd_info"),
           ("source_crm_sales_details", "sales_details"), ("source_erp_cust_az12", "cust_az12"),
           ("source_erp_loc_a101", "loc_a101"), ("source_erp_px_cat_g1v2", "px_cat_g1v2")]
_SILVER = [("source_crm_cust_info", "silver_customers"), ("source_crm_prd_info", "silver_products"),
           ("source_crm_sales_details", "silver_sales"), ("source_erp_cust_az12", "silver_demographics"),
           ("source_erp_loc_a101", "silver_locations"), ("source_erp_px_cat_g1v2", "px_cat_g1v2")]
_GOLD = [("dim_customer", "dim_customer"), ("dim_product", "dim_product"), ("fact_sales", "fact_sales")]


def _status_rows(pairs, layer=None):
    lead = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lead}'{name}' AS table_name, 'ok' AS status, CAST(count(*) AS BIGINT) AS rows_written, "
        f"CAST(NULL AS VARCHAR) AS error FROM {src}" for name, src in pairs)


LOAD_BRONZE_SQL = _status_rows(_BRONZE)
LOAD_SILVER_SQL = with_steps(_status_rows(_SILVER), "silver_customers", "silver_products", "silver_sales",
                             "silver_demographics", "silver_locations")
LOAD_GOLD_SQL = with_steps(_status_rows(_GOLD), "fact_sales")
FULL_REFRESH_LOAD_SQL = with_steps(
    "\nUNION ALL\n".join([_status_rows(_BRONZE, "bronze"), _status_rows(_SILVER, "silver"), _status_rows(_GOLD, "gold")]),
    "fact_sales", "silver_products", "silver_sales")

STREAM_SALES_INGEST_SQL = step("silver_sales")

STREAM_MONTHLY_REVENUE_SQL = with_steps("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM silver_sales GROUP BY 1
""", "silver_sales")
