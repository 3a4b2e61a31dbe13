"""DuckDB SQL equivalents of the queries in `larder.queries.catalog`."""

from larder.queries import shoppers_sql, stock_sql
from larder.queries.common_sql import (
    VELOCITY_CTE,
    PRICED_CTE,
    REPORTED_SCORE,
    REVIEWED_CTE,
    TODAY,
)

PRODUCTS_ENRICHED = f"""
WITH {VELOCITY_CTE}
SELECT product_id, category, d::INT AS days_until_expiry, sales AS transaction_count,
    first_sale AS first_sale_date, last_sale AS last_sale_date, units AS total_quantity_sold,
    revenue::DECIMAL(20, 2) AS actual_revenue_generated, coalesce(mean_discount, 0) AS avg_discount_taken,
    coalesce(deals / sales, 0) AS deal_engagement_rate, v AS sales_velocity,
    units / initial_inventory_quantity AS inventory_turnover_rate,
    reported_risk::INT AS calculated_dead_stock_risk, {REPORTED_SCORE} AS risk_score
FROM paced"""

PRODUCT_SALES_FEATURES = f"""
WITH {VELOCITY_CTE}
SELECT product_id, d::INT AS days_until_expiry, (expiry_date - packaging_date)::INT AS total_shelf_life,
    100 * d / nullif(total_shelf_life, 0) AS shelf_life_remaining_pct, coalesce(sales, 0) AS number_of_sales,
    units AS total_quantity_sold, units / sales AS avg_quantity_per_sale, mean_discount AS avg_discount_given,
    mean_engaged AS avg_user_engagement, (last_sale - first_sale + 1)::INT AS days_on_market,
    s::INT AS days_since_last_sale, v AS sales_velocity
FROM paced WHERE d > 0"""


def _margins_cte(steps_per_percent: int) -> str:
    return f"""
margins AS (
    SELECT *, initial_inventory_quantity - inventory_quantity AS units_sold,
        (revenue_generated - units_sold * cost_price)::DECIMAL(20, 2) AS profit,
        (100 * revenue_generated)::BIGINT AS cents,
        coalesce(sign(profit) * (({200 * steps_per_percent} * abs(100 * profit)::BIGINT + cents)
            // nullif(2 * cents, 0)), 0) AS steps
    FROM products WHERE inventory_quantity < initial_inventory_quantity
)"""


PRODUCT_PROFITABILITY = f"""
WITH {_margins_cte(100)}
SELECT product_id, name, category, units_sold, revenue_generated,
    (units_sold * cost_price)::DECIMAL(20, 2) AS cost_of_goods_sold, profit AS gross_profit,
    (steps * 0.01)::DECIMAL(20, 2) AS profit_margin
FROM margins"""

PROFITABILITY_SUMMARY = f"""
WITH {_margins_cte(10)}
SELECT coalesce(category, 'ALL') AS category, count(*) AS products_analyzed,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
    coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_initial_investment,
    coalesce(sum(revenue_generated), 0)::DECIMAL(20, 2) AS total_revenue_generated,
    coalesce(sum(profit), 0)::DECIMAL(20, 2) AS total_gross_profit,
    coalesce(avg(steps) / 10, 0) AS average_profit_margin
FROM margins GROUP BY ROLLUP (margins.category)"""

REVENUE_LEADERS = f"""
WITH {VELOCITY_CTE}
SELECT (row_number() OVER (ORDER BY revenue_generated DESC, product_id))::INT AS rank, product_id, name, category,
    revenue_generated, coalesce(sales, 0) AS transaction_count, units AS total_quantity_sold,
    (SELECT count(*) FROM products) AS total_products, count(*) OVER () AS products_with_revenue,
    (sum(revenue_generated) OVER ())::DECIMAL(20, 2) AS total_revenue,
    (SELECT count(*) FROM purchases) AS total_transactions
FROM paced WHERE revenue_generated > 0 QUALIFY rank <= 20"""

CATEGORY_PERFORMANCE = f"""
WITH {VELOCITY_CTE}
SELECT category, count(*) AS product_count, sum(inventory_quantity)::BIGINT AS total_inventory,
    sum(total_cost)::DECIMAL(20, 2) AS total_inventory_value, sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    avg(units / initial_inventory_quantity) AS avg_turnover_rate, avg(d) AS avg_days_until_expiry,
    avg(current_discount_percent) AS avg_discount, avg(coalesce(deals / sales, 0)) AS avg_deal_engagement,
    count(*) FILTER (reported_risk) AS at_risk_products, count(*) FILTER (d < 0) AS expired_products
FROM paced GROUP BY category"""

PORTFOLIO_ANALYTICS = f"""
WITH performance AS ({CATEGORY_PERFORMANCE})
SELECT category, product_count, total_inventory_value AS inventory_value, total_revenue AS revenue,
    avg_turnover_rate AS turnover_rate, revenue - inventory_value * turnover_rate AS profit,
    NULL::DOUBLE AS profit_margin
FROM performance
UNION ALL
SELECT 'ALL', coalesce(sum(product_count), 0)::BIGINT,
    coalesce(sum(total_inventory_value), 0)::DECIMAL(20, 2) AS cost,
    coalesce(sum(total_revenue), 0)::DECIMAL(20, 2) AS earned, avg(avg_turnover_rate), NULL,
    if(earned > 0, 100 * (earned - cost) / earned, 0)
FROM performance"""

PROFIT_LEADERS_AND_LAGGARDS = f"""
WITH {VELOCITY_CTE},
sold AS (
    SELECT product_id, category, (revenue - cost_price * units)::DECIMAL(20, 2) AS profit, inventory_quantity,
        units / initial_inventory_quantity AS inventory_turnover_rate
    FROM paced WHERE revenue > 0
)
SELECT * FROM (
    SELECT 'top_profitable' AS list_name, (row_number() OVER (ORDER BY profit DESC, product_id))::INT AS rank, *
    FROM sold
    UNION ALL
    SELECT 'underperforming', (row_number() OVER (ORDER BY inventory_turnover_rate, product_id))::INT, *
    FROM sold WHERE inventory_turnover_rate < 0.1 AND inventory_quantity > 50
) WHERE rank <= 10"""

CATEGORY_LIST = f"""
SELECT category, count(*) AS product_count, count(*) FILTER (expiry_date > {TODAY}) AS live_count
FROM products GROUP BY category"""

CATALOG_PAGES = f"""
WITH {PRICED_CTE}
SELECT product_id, name, days_until_expiry, place // 20 + 1 AS page, (place % 20 + 1)::INT AS page_position,
    total_items, (total_items + 19) // 20 AS total_pages, page < total_pages AS has_next,
    page > 1 AS has_previous, recommended_discount, recommended_price
FROM (
    SELECT *, row_number() OVER (ORDER BY product_id) - 1 AS place, count(*) OVER () AS total_items
    FROM priced WHERE diet_type = 'vegan' AND current_discount_percent >= 10 AND d BETWEEN 1 AND 30
)"""

PRODUCT_LISTING = f"""
WITH {PRICED_CTE}
SELECT product_id, place // 20 + 1 AS page, (place % 20 + 1)::INT AS page_position, total_items,
    (total_items + 19) // 20 AS total_pages, page < total_pages AS has_next, page > 1 AS has_previous,
    name, category, brand, diet_type, coalesce([entry FOR entry IN allergens IF entry IS NOT NULL], []) AS allergens,
    shelf_life_days, packaging_date, expiry_date, days_until_expiry, weight_grams, price_mrp, cost_price,
    coalesce(current_discount_percent, 0) AS current_discount_percent, inventory_quantity, initial_inventory_quantity,
    total_cost, coalesce(revenue_generated, 0) AS revenue_generated, store_location_lat, store_location_lon,
    flagged::INT AS is_dead_stock_risk, urgency_score, recommended_discount,
    recommended_discount - current_discount AS discount_increase,
    (price_mrp * (100 - current_discount))::DOUBLE / 100 AS current_price,
    recommended_price, potential_savings, reasoning
FROM (
    SELECT *, row_number() OVER (ORDER BY product_id) - 1 AS place, count(*) OVER () AS total_items
    FROM priced WHERE d > 0
)"""

DATA_PROFILE = f"""
SELECT 'diet' AS section, diet_type AS metric, count(*)::DOUBLE AS amount FROM shoppers GROUP BY diet_type
UNION ALL SELECT 'category', category, count(*) FROM products GROUP BY category
UNION ALL SELECT 'shoppers', 'total', count(*) FROM shoppers
UNION ALL SELECT 'products', 'total', count(*) FROM products
UNION ALL SELECT 'products', 'expired', count(*) FROM products WHERE expiry_date <= {TODAY}
UNION ALL SELECT 'products', 'expiring_7', count(*) FROM products WHERE expiry_date - {TODAY} BETWEEN 1 AND 7
UNION ALL SELECT 'products', 'expiring_30', count(*) FROM products WHERE expiry_date - {TODAY} BETWEEN 1 AND 30
UNION ALL SELECT 'purchases', 'total', count(*) FROM purchases
UNION ALL SELECT 'purchases', 'buyers', count(DISTINCT user_id) FROM purchases
UNION ALL SELECT 'purchases', 'avg_discount', avg(discount_percent) FROM purchases
UNION ALL SELECT 'purchases', 'engagement_rate', avg(user_engaged_with_deal) FROM purchases"""

PRODUCT_HISTOGRAMS = f"""
WITH {REVIEWED_CTE},
measured AS (
    SELECT 'days_until_expiry' AS metric, d::DOUBLE AS x FROM paced
    UNION ALL SELECT 'sales_velocity', v FROM paced WHERE v > 0
    UNION ALL SELECT 'risk_score', score FROM reviewed
),
bins AS (
    SELECT metric, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range(30))::INT AS bin
    FROM measured GROUP BY metric
)
SELECT metric, bin, lo + bin * (hi - lo) / 30 AS bin_start, (hi - lo) / 30 AS bin_width,
    count(*) FILTER (least(29, floor(30 * (x - lo) / (hi - lo) + 1e-9)) = bin) AS product_count
FROM bins JOIN measured USING (metric) GROUP BY ALL"""

EXPORT_CATALOG_CSV = f"""
SELECT product_id, name, category, brand, nullif(array_to_string(allergens, ','), '') AS allergens, expiry_date,
    price_mrp, current_discount_percent, inventory_quantity, (expiry_date - {TODAY})::INT AS days_until_expiry,
    if(days_until_expiry <= 7 AND current_discount_percent < 30, 1, 0) AS is_dead_stock_risk
FROM products"""

REVENUE_INVENTORY_BACKFILL = f"""
WITH {VELOCITY_CTE}
SELECT product_id, units AS units_sold, revenue_generated AS previous_revenue,
    revenue::DECIMAL(20, 2) AS revenue_generated,
    (inventory_quantity - if(units > inventory_quantity, 0, units))::INT AS inventory_quantity,
    coalesce(units > paced.inventory_quantity, false) AS stock_conflict
FROM paced"""

_PUBLISHED_VIEWS = (
    ("products_enriched", PRODUCTS_ENRICHED, "actual_revenue_generated"),
    ("weekly_inventory", stock_sql.WEEKLY_INVENTORY, "sold_inventory_qty"),
    ("weekly_expired", stock_sql.WEEKLY_EXPIRED, "expired_value_cost"),
    (
        "shopper_purchase_patterns",
        shoppers_sql.SHOPPER_PURCHASE_PATTERNS,
        "total_spent",
    ),
    ("category_performance", CATEGORY_PERFORMANCE, "at_risk_products"),
    ("inventory_summary", stock_sql.INVENTORY_SUMMARY, "at_risk_inventory_cost"),
    (
        "inventory_summary_by_category",
        stock_sql.INVENTORY_SUMMARY_BY_CATEGORY,
        "total_inventory_cost",
    ),
    ("product_profitability", PRODUCT_PROFITABILITY, "gross_profit"),
)

ANALYTICS_VIEWS_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{view_name}' AS view_name, count(*) AS row_count,
        coalesce(sum({control_col}), 0)::DECIMAL(24, 2) AS control_total FROM ({view_sql})"""
    for view_name, view_sql, control_col in _PUBLISHED_VIEWS
)
