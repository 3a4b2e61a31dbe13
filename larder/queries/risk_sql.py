"""DuckDB SQL equivalents of the `larder.queries.risk` queries."""

from larder.queries.common_sql import (
    COMPOSITE_SCORE,
    DISCOUNT_TENTHS,
    VELOCITY_CTE,
    RISK_RATED_CTE,
    REPORTED_SCORE,
    REVIEWED_CTE,
)

CATEGORY_THRESHOLDS = f"""
WITH {RISK_RATED_CTE}
SELECT category, shelf_life AS avg_shelf_life, daily AS avg_daily_sales, tenths / 10 AS velocity_factor,
    base::INT AS base_threshold
FROM categories"""

PRODUCT_THRESHOLDS = f"""
WITH {RISK_RATED_CTE}
SELECT product_id, base::INT AS base_threshold, by_pace / 10 AS velocity_multiplier,
    by_price / 10 AS price_multiplier, {DISCOUNT_TENTHS} / 10 AS discount_multiplier,
    by_season / 10 AS seasonal_multiplier, t AS dynamic_threshold
FROM rated"""

DEAD_STOCK_FLAGS = f"""
WITH {RISK_RATED_CTE}
SELECT product_id, category, d::INT AS days_until_expiry, v AS sales_velocity, t AS threshold,
    flagged::INT AS is_dead_stock_risk, if(t = 0, 0, least(1, greatest(0, (t - d) / t))) AS expiry_score
FROM rated"""

DEAD_STOCK_ITEMS = f"""
WITH {RISK_RATED_CTE}
SELECT product_id, name, category, expiry_date, d::INT AS days_until_expiry, price_mrp,
    discount::DECIMAL(5, 2) AS current_discount, inventory_quantity, t AS threshold, (t - d) / t AS risk_score
FROM rated WHERE flagged AND d > 0"""

SOONEST_DEAD_STOCK = f"""
SELECT *, (row_number() OVER (ORDER BY days_until_expiry, product_id))::INT AS rank
FROM ({DEAD_STOCK_ITEMS}) QUALIFY rank <= 10"""

RISK_SCORE_EXPORT = f"""
WITH {RISK_RATED_CTE} SELECT product_id, t AS threshold, {COMPOSITE_SCORE} AS risk_score FROM rated WHERE d > 0"""

STATIC_DEAD_STOCK_LIST = f"""
WITH {VELOCITY_CTE}
SELECT product_id, category, d::INT AS days_until_expiry, units AS total_quantity_sold, v AS sales_velocity,
    (d <= 0 OR d < 30 AND units * d < 80 * span)::INT AS is_dead_stock_risk,
    0.5 * (30 - greatest(d, 0)) / 30 + 0.3 * (1 - least(v, 5) / 5) + 0.2 * least(s, 30) / 30
        AS dead_stock_risk_score
FROM paced WHERE d <= 30"""

DEAD_STOCK_RISK_PRODUCTS = f"""
WITH {VELOCITY_CTE}
SELECT product_id, row_number() OVER (ORDER BY round({REPORTED_SCORE}, 9) DESC, d, product_id) AS rank, category,
    d::INT AS days_until_expiry, {REPORTED_SCORE} AS risk_score, reported_risk::INT AS is_dead_stock_risk,
    CASE WHEN d <= 3 THEN 'CRITICAL' WHEN d <= 7 THEN 'HIGH' WHEN d <= 14 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    (CASE WHEN d <= 3 THEN greatest(discount, 50) WHEN d <= 7 THEN greatest(discount, 30)
        WHEN d <= 14 THEN greatest(discount, 20) ELSE current_discount_percent END)::DECIMAL(5, 2)
        AS recommended_discount_percent,
    (inventory_quantity * price_mrp)::DECIMAL(20, 2) AS potential_loss
FROM paced WHERE d > 0"""

RISK_RULE_COMPARISON = f"""
WITH {RISK_RATED_CTE}
SELECT flagged AS by_inventory, d <= t AND units * d < 80 * span AS by_80,
    d <= t AND units * d < 50 * span AS by_50, d < 30 AND units * d < 80 * span AS by_30_days,
    coalesce(d <= 7 AND current_discount_percent < 30, false) AS by_discount, reported_risk AS by_view,
    count(*) AS product_count, sum(stock * cost_price)::DECIMAL(20, 2) AS inventory_cost
FROM rated WHERE d > 0 GROUP BY ALL"""

RISK_BY_CATEGORY = f"""
WITH {RISK_RATED_CTE}
SELECT category, count(*) AS total_products, count(*) FILTER (flagged) AS at_risk_products,
    100 * avg(flagged::INT) AS at_risk_pct
FROM rated WHERE d > 0 GROUP BY category"""

URGENT_ACTION_LIST = f"""
WITH {RISK_RATED_CTE}
SELECT product_id, row_number() OVER (ORDER BY d, product_id) AS rank, name, category,
    d::INT AS days_until_expiry, t AS threshold, discount::DECIMAL(5, 2) AS current_discount,
    least(50, discount + 20)::DECIMAL(5, 2) AS suggested_discount
FROM rated WHERE flagged AND d BETWEEN 1 AND 7"""

LIVE_CATALOG_REVIEW = f"""
WITH {REVIEWED_CTE}
SELECT product_id, category, d::INT AS days_until_expiry, t AS dynamic_threshold, v AS sales_velocity,
    at_risk::INT AS is_dead_stock_risk, score AS dead_stock_risk_score
FROM reviewed"""

WASTE_METRICS = f"""
WITH {REVIEWED_CTE}
SELECT count(*) AS total_products, count(*) FILTER (at_risk) AS products_at_risk,
    100 * avg(at_risk::INT) AS percentage_at_risk, avg(d) FILTER (at_risk) AS avg_days_at_risk,
    count(*) FILTER (d <= 7) AS products_expiring_7_days, count(*) FILTER (d <= 30) AS products_expiring_30_days,
    avg(score) AS avg_risk_score, count(*) FILTER (round(score, 9) > 0.7) AS high_risk_products
FROM reviewed"""
