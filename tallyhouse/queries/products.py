"""Product and market basket queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.recommendations import backtest_recommender
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import products
from tallyhouse.sources.folders import Report
from tallyhouse.sources.tables import STORED_INVOICES
from tallyhouse.workspace import generate_work_path


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each country."""
    return products.top_products_per_country(STORED_INVOICES.read(spark, data_dir))


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH {sql.ITEMS}
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code))::INT AS place,
    stock_code, revenue, net_units
FROM (SELECT coalesce(country, 'Unknown') AS country, stock_code,
          coalesce(sum(total_price), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS net_units
      FROM items WHERE stock_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of each product's most frequent description and price, with sales metrics."""
    report = Report(spark, generate_work_path(spark, "catalog"))
    report.publish(
        {"products": products.product_catalog(STORED_INVOICES.read(spark, data_dir))}
    )
    return report.read("products")


PRODUCT_CATALOG_SQL = f"""
WITH {sql.ITEMS}
SELECT stock_code,
    first(description ORDER BY same_text DESC, description) FILTER (description <> '')
        AS description,
    first(unit_price ORDER BY same_price DESC, unit_price) FILTER (unit_price IS NOT NULL)
        AS usual_price,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    coalesce(sum(total_price), 0) AS revenue, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS same_text,
          count(*) OVER (PARTITION BY stock_code, unit_price) AS same_price
      FROM items)
WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product's most frequent monthly price was unchanged."""
    return products.price_history(STORED_INVOICES.read(spark, data_dir))


PRICE_HISTORY_SQL = f"""
WITH {sql.ITEMS},
monthly AS (
    SELECT stock_code, {sql.INVOICE_MONTH} AS month, unit_price FROM items
    WHERE quantity > 0 AND stock_code NOTNULL AND unit_price NOTNULL AND invoice_date NOTNULL
    GROUP BY stock_code, month, unit_price
    QUALIFY rank() OVER (PARTITION BY stock_code, month ORDER BY count(*) DESC, unit_price) = 1),
stretches AS (
    SELECT stock_code, unit_price, min(month) AS first_month, max(month) AS last_month
    FROM (SELECT *, rank() OVER (PARTITION BY stock_code ORDER BY month)
              - rank() OVER (PARTITION BY stock_code, unit_price ORDER BY month) AS island
          FROM monthly)
    GROUP BY stock_code, unit_price, island)
SELECT stock_code, rank() OVER in_order AS stretch_no, unit_price AS usual_price,
    lag(unit_price) OVER in_order AS previous_price, first_month, last_month
FROM stretches WINDOW in_order AS (PARTITION BY stock_code ORDER BY first_month)
"""


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time."""
    return products.match_returns(STORED_INVOICES.read(spark, data_dir))


MATCH_RETURNS_SQL = f"""
WITH {sql.ITEMS}
SELECT back.invoice_no, back.item_pos, back.customer_id, back.stock_code, back.quantity,
    sale.invoice_no AS sale_invoice_no, sale.item_pos AS sale_item_pos,
    sale.unit_price AS sale_unit_price,
    (back.invoice_date::DATE - sale.invoice_date::DATE)::INT AS days_to_return
FROM items back LEFT JOIN items sale
    ON sale.quantity > 0 AND sale.customer_id = back.customer_id
    AND sale.stock_code = back.stock_code AND sale.invoice_date <= back.invoice_date
WHERE back.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY back.invoice_no, back.item_pos
    ORDER BY sale.invoice_date DESC, sale.ingest_seq DESC, sale.item_pos DESC) = 1
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with co-occurrence counts and lift."""
    return products.product_pairs(STORED_INVOICES.read(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""
WITH {sql.BASKET_PAIRS}
SELECT *, pair_baskets * (SELECT count(DISTINCT invoice_no) FROM members) / (baskets_a * baskets_b)
    AS lift
FROM pairs WHERE pair_baskets >= 5
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families using connected components of strong co-purchase links."""
    return products.product_families(STORED_INVOICES.read(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {sql.BASKET_PAIRS},
links AS (
    SELECT unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS other FROM pairs
    WHERE pair_baskets >= 3 AND pair_baskets * 10 >= baskets_a + baskets_b - pair_baskets),
reach AS (
    SELECT stock_code, stock_code AS code FROM codes
    UNION
    SELECT stock_code, other FROM reach JOIN links USING (code))
SELECT stock_code, min(code) AS family_code, count(*) OVER (PARTITION BY min(code)) AS family_size
FROM reach GROUP BY stock_code
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products, of any size."""
    return products.frequent_baskets(STORED_INVOICES.read(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Recommend ten unpurchased products per customer, training on purchases before ``cutoff``."""
    invoices = STORED_INVOICES.read(spark, data_dir)
    return backtest_recommender(
        invoices, cutoff, generate_work_path(spark, "recommender")
    )
