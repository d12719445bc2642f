"""Sales summary jobs over the tables folder.

Each job takes a Spark session and the folder holding the tables, reads the
tables it needs, and returns a lazy DataFrame. The SQL constants beside the
jobs state the same results in plain SQL over views named like the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import analytics as A
from decanter.operators import invoices as I
from decanter.session import ensure_utc
from decanter.sources import tables

# The year the single-year reports use unless told otherwise.
REPORT_YEAR = 2023
# The years the yearly tables are materialised for.
YEARLY_TABLE_YEARS = [2019, 2020, 2021, 2022, 2023]


def annual_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dollars by calendar year, store name and city over the target."""
    ensure_utc(spark)
    return A.annual_store_sales(tables.target(spark, tables_dir))


ANNUAL_STORE_SALES_SQL = """
SELECT store_name, city, sum(sale_dollars) AS sales, CAST(year(date) AS INTEGER) AS yearly
FROM target_lines
GROUP BY year(date), store_name, city
"""


def sort_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual summary with its presentation position."""
    ensure_utc(spark)
    return A.sort_year_sales(A.annual_store_sales(tables.target(spark, tables_dir)))


SORT_YEAR_SALES_SQL = """
WITH s AS (
  SELECT store_name, city, sum(sale_dollars) AS sales, CAST(year(date) AS INTEGER) AS yearly
  FROM target_lines GROUP BY year(date), store_name, city
)
SELECT store_name, city, sales, yearly,
       row_number() OVER (ORDER BY yearly ASC NULLS LAST, sales DESC NULLS FIRST) AS position
FROM s
"""


def year_store_totals(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Dollars and bottles per store name for one year of staging."""
    ensure_utc(spark)
    return A.year_store_totals(tables.staging(spark, tables_dir), year)


def _year_totals_sql(year: int) -> str:
    return f"""
SELECT store_name, sum(sale_dollars) AS total_sales, sum(bottles_sold) AS total_bottles_sold
FROM invoice_lines
WHERE date >= DATE '{year}-01-01' AND date < DATE '{year + 1}-01-01'
GROUP BY store_name
"""


YEAR_STORE_TOTALS_SQL = _year_totals_sql(REPORT_YEAR)


def distinct_year_totals(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The one-year totals through ``SELECT DISTINCT``; equal to the totals."""
    ensure_utc(spark)
    return A.distinct_year_totals(tables.staging(spark, tables_dir), year)


DISTINCT_YEAR_TOTALS_SQL = f"SELECT DISTINCT * FROM ({YEAR_STORE_TOTALS_SQL})"


def sort_total_sales(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """One year's store totals with their rank by total sales."""
    ensure_utc(spark)
    return A.sort_total_sales(A.year_store_totals(tables.staging(spark, tables_dir), year))


SORT_TOTAL_SALES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_sales DESC NULLS FIRST) AS position
FROM ({YEAR_STORE_TOTALS_SQL})
"""


def monthly_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.monthly_store_sales(tables.target(spark, tables_dir))


MONTHLY_STORE_SALES_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_number,
       sum(sale_dollars) AS sales, sum(bottles_sold) AS bottles, count(*) AS lines
FROM target_lines GROUP BY 1, 2
"""


def county_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.county_year_sales(tables.target(spark, tables_dir))


COUNTY_YEAR_SALES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS yearly, county, sum(sale_dollars) AS sales,
       sum(volume_sold_liters) AS liters, count(DISTINCT store_number) AS stores
FROM target_lines GROUP BY 1, 2
"""


def category_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.category_year_sales(tables.target(spark, tables_dir))


CATEGORY_YEAR_SALES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS yearly, category_name, sum(sale_dollars) AS sales,
       sum(bottles_sold) AS bottles, sum(volume_sold_liters) AS liters
FROM target_lines GROUP BY 1, 2
"""


def vendor_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.vendor_year_sales(tables.target(spark, tables_dir))


VENDOR_YEAR_SALES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS yearly, vendor_name, sum(sale_dollars) AS sales,
       sum(bottles_sold) AS bottles
FROM target_lines GROUP BY 1, 2
"""


def top_items_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.top_items_by_year(tables.target(spark, tables_dir), 10)


TOP_ITEMS_BY_YEAR_SQL = """
WITH t AS (
  SELECT CAST(year(date) AS INTEGER) AS yearly, item_number, sum(sale_dollars) AS total_sales
  FROM target_lines WHERE date IS NOT NULL AND item_number IS NOT NULL
  GROUP BY 1, 2 HAVING sum(sale_dollars) IS NOT NULL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY yearly ORDER BY total_sales DESC) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank <= 10
"""


def store_rank_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.store_rank_in_city(tables.target(spark, tables_dir))


STORE_RANK_IN_CITY_SQL = """
WITH t AS (
  SELECT CAST(year(date) AS INTEGER) AS yearly, city, store_name, sum(sale_dollars) AS sales
  FROM target_lines WHERE date IS NOT NULL AND city IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(sale_dollars) IS NOT NULL
)
SELECT *, CAST(rank() OVER (PARTITION BY yearly, city ORDER BY sales DESC) AS INTEGER) AS rank FROM t
"""


def store_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.store_yoy_growth(tables.target(spark, tables_dir))


STORE_YOY_GROWTH_SQL = """
WITH y AS (
  SELECT store_number, CAST(year(date) AS INTEGER) AS yearly, sum(sale_dollars) AS sales
  FROM target_lines WHERE date IS NOT NULL AND store_number IS NOT NULL
  GROUP BY 1, 2 HAVING sum(sale_dollars) IS NOT NULL
)
SELECT c.store_number, c.yearly, p.sales AS prev_sales, c.sales,
       CASE WHEN p.sales <> 0 THEN (c.sales - p.sales) / p.sales END AS growth
FROM y c JOIN y p ON c.store_number = p.store_number AND c.yearly = p.yearly + 1
"""


def approx_distinct_items_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.approx_distinct_items_by_county(tables.target(spark, tables_dir))


def sale_dollars_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.sale_dollars_quantiles_by_year(tables.target(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.late_line_report(tables.staging(spark, tables_dir))


LATE_LINE_REPORT_SQL = """
WITH s AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, date, sale_dollars FROM invoice_lines
), f AS (
  SELECT CAST(date_trunc('month', load_date) AS DATE) AS load_month,
         (date IS NOT NULL AND date_diff('day', date, load_date) > 30) AS late, sale_dollars FROM s
)
SELECT load_month, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       sum(CASE WHEN late THEN sale_dollars END) AS late_dollars
FROM f GROUP BY 1
"""


def duplicate_invoice_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.duplicate_invoice_keys(tables.staging(spark, tables_dir))


_SALES_COLS = (
    "invoice_and_item_number, date, store_number, store_name, address, city, zip_code, "
    "store_location, county_number, county, category, category_name, vendor_number, vendor_name, "
    "item_number, item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, "
    "bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons"
)

DUPLICATE_INVOICE_KEYS_SQL = f"""
WITH k AS (
  SELECT invoice_and_item_number, count(*) AS rows, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
), v AS (
  SELECT invoice_and_item_number, count(*) AS versions
  FROM (SELECT DISTINCT {_SALES_COLS} FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL)
  GROUP BY 1
)
SELECT k.invoice_and_item_number, k.rows, v.versions, k.first_loaded_at, k.last_loaded_at
FROM k JOIN v USING (invoice_and_item_number)
"""


def staging_target_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.staging_target_reconciliation(tables.staging(spark, tables_dir), tables.target(spark, tables_dir))


STAGING_TARGET_RECONCILIATION_SQL = """
WITH s AS (SELECT invoice_and_item_number k, count(*) n FROM invoice_lines
           WHERE invoice_and_item_number IS NOT NULL GROUP BY 1),
     t AS (SELECT invoice_and_item_number k, count(*) n FROM target_lines
           WHERE invoice_and_item_number IS NOT NULL GROUP BY 1),
     b AS (SELECT coalesce(s.k, t.k) AS invoice_and_item_number, coalesce(s.n, 0) AS staging_rows,
                  coalesce(t.n, 0) AS target_rows FROM s FULL OUTER JOIN t ON s.k = t.k)
SELECT *, CASE WHEN staging_rows = 0 THEN 'target_only' WHEN target_rows = 0 THEN 'missing_in_target'
               WHEN target_rows > 1 THEN 'duplicated_in_target' END AS status
FROM b WHERE staging_rows = 0 OR target_rows = 0 OR target_rows > 1
"""


def store_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.store_name_conflicts(tables.staging(spark, tables_dir))


STORE_NAME_CONFLICTS_SQL = """
SELECT store_number, count(DISTINCT store_name) AS names,
       count(DISTINCT upper(trim(regexp_replace(store_name, ' +', ' ', 'g'), ' '))) AS normalized_names
FROM invoice_lines WHERE store_number IS NOT NULL AND store_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT store_name) > 1
"""


def yearly_totals_in_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store totals of every yearly-table year, computed in one scan."""
    ensure_utc(spark)
    return A.yearly_store_totals(tables.staging(spark, tables_dir), YEARLY_TABLE_YEARS)



def store_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store numbers grouped into entities linked by shared normalised names."""
    from decanter.operators.stores import store_entities

    ensure_utc(spark)
    return store_entities(tables.staging(spark, tables_dir))


def store_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's sales per store from its monthly history in the target."""
    from decanter.operators.stores import forecast_next_month

    ensure_utc(spark)
    target = tables.target(spark, tables_dir)
    return forecast_next_month(target, target.agg(F.max("created_time")).first()[0])


def sales_line_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines with abnormal amounts for their store and item."""
    from decanter.operators.stores import sales_line_anomalies as flag

    ensure_utc(spark)
    return flag(tables.staging(spark, tables_dir))


def store_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every store's names, from staging."""
    from decanter.operators.stores import store_name_history as history

    ensure_utc(spark)
    return history(tables.staging(spark, tables_dir))


STORE_NAME_HISTORY_SQL = """
WITH n AS (
  SELECT store_number, upper(trim(regexp_replace(store_name, ' +', ' ', 'g'), ' ')) AS name, min(loaded_at) AS valid_from
  FROM invoice_lines WHERE store_number IS NOT NULL AND store_name IS NOT NULL GROUP BY 1, 2
)
SELECT store_number, name, valid_from,
       (SELECT min(l.valid_from) FROM n l WHERE l.store_number = n.store_number AND l.valid_from > n.valid_from) AS valid_to
FROM n
"""


def store_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's share of its county's monthly sales, from the target."""
    ensure_utc(spark)
    return A.store_monthly_share(tables.target(spark, tables_dir))


STORE_MONTHLY_SHARE_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, county, store_number, sum(sale_dollars) AS sales
  FROM target_lines GROUP BY ALL
), c AS (SELECT *, sum(sales) OVER (PARTITION BY month, county) AS county_sales FROM s)
SELECT *, CASE WHEN abs(county_sales) >= 0.005 THEN sales / county_sales END AS share FROM c
"""


def vendor_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change of the median retail price per vendor and item."""
    ensure_utc(spark)
    return A.vendor_price_drift(tables.read_table(spark, tables_dir, "repriced_lines"))


VENDOR_PRICE_DRIFT_SQL = """
WITH m AS (
  SELECT vendor_name, item_number, CAST(date_trunc('month', date) AS DATE) AS month, median(state_bottle_retail) AS price
  FROM repriced_lines WHERE vendor_name IS NOT NULL AND item_number IS NOT NULL AND date IS NOT NULL
    AND state_bottle_retail IS NOT NULL GROUP BY ALL
)
SELECT m.vendor_name, m.item_number, m.month, p.price AS prev_median_price, m.price AS median_price,
       round(m.price - p.price, 4) AS change
FROM m JOIN m p ON p.vendor_name = m.vendor_name AND p.item_number = m.item_number AND p.month = m.month - INTERVAL 1 MONTH
"""


def incomplete_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that lack lines in the target, and which of those lines staging can supply."""
    return I.incomplete_invoices(tables.target(spark, tables_dir), tables.staging(spark, tables_dir))


INCOMPLETE_INVOICES_SQL = """
WITH k AS (
  SELECT invoice_and_item_number AS key, true AS loaded FROM target_lines
  UNION ALL SELECT invoice_and_item_number, false FROM invoice_lines
), l AS (
  SELECT DISTINCT left(key, length(key) - 2) AS invoice, CAST(right(key, 2) AS INTEGER) AS line, loaded
  FROM k WHERE regexp_full_match(right(key, 2), '[0-9]{2}') AND right(key, 2) <> '00'
), i AS (SELECT invoice, max(line) AS last_line FROM l GROUP BY invoice HAVING bool_or(loaded))
SELECT i.invoice, i.last_line,
       coalesce(list(n::INTEGER ORDER BY n) FILTER (s.line IS NOT NULL), []) AS recoverable_lines,
       coalesce(list(n::INTEGER ORDER BY n) FILTER (s.line IS NULL), []) AS lost_lines
FROM i JOIN range(1, 100) r(n) ON n <= i.last_line
LEFT JOIN l t ON t.invoice = i.invoice AND t.line = n AND t.loaded
LEFT JOIN l s ON s.invoice = i.invoice AND s.line = n AND NOT s.loaded
WHERE t.line IS NULL GROUP BY ALL
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items most often sold on the same invoice as each item, from the target."""
    return I.items_bought_together(tables.target(spark, tables_dir))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT left(invoice_and_item_number, length(invoice_and_item_number) - 2) AS invoice, item_number
  FROM target_lines WHERE invoice_and_item_number IS NOT NULL AND item_number IS NOT NULL
), c AS (SELECT item_number, count(*) AS n FROM b GROUP BY ALL),
p AS (
  SELECT x.item_number, y.item_number AS other_item, count(*) AS invoices_together
  FROM b x JOIN b y ON x.invoice = y.invoice AND x.item_number <> y.item_number GROUP BY ALL
)
SELECT p.item_number, other_item, invoices_together,
       invoices_together * (SELECT count(DISTINCT invoice) FROM b) / (a.n::DOUBLE * o.n) AS lift,
       CAST(row_number() OVER (PARTITION BY p.item_number ORDER BY invoices_together DESC, o.n, other_item) AS INTEGER) AS rank
FROM p JOIN c a ON a.item_number = p.item_number JOIN c o ON o.item_number = other_item
QUALIFY rank <= 5
"""
