"""DuckDB SQL equivalents of the queries in `larder.queries.pricing`."""

from larder.queries import risk_sql, streams_sql
from larder.queries.common_sql import (
    COMPOSITE_SCORE,
    DEAD_STOCK_FLAG,
    MARKDOWN_DISCOUNT,
    PRICED_CTE,
    RISK_RATED_CTE,
    REPORTED_SCORE,
    THRESHOLD,
    TODAY,
    priced,
)

_PRICE_COLUMNS = """urgency_score, current_discount, recommended_discount,
    (recommended_discount - discount)::DECIMAL(5, 2) AS discount_increase,
    price_mrp * (100 - discount) / 100 AS current_price, recommended_price, potential_savings, reasoning"""

URGENCY_SCORES = (
    f"WITH {PRICED_CTE} SELECT product_id, days_until_expiry, urgency_score FROM priced"
)

DYNAMIC_PRICES = f"WITH {PRICED_CTE} SELECT product_id, {_PRICE_COLUMNS} FROM priced"

QUICK_PRICE_QUOTES = f"""
WITH {RISK_RATED_CTE},
rough AS (SELECT * REPLACE (coalesce(sales, 0) AS units, 30 AS span, coalesce(sales, 0) / 30 AS v) FROM rated),
{priced(f"(SELECT * REPLACE ({DEAD_STOCK_FLAG} AS flagged) FROM rough)")}
SELECT product_id, name, days_until_expiry, flagged::INT AS is_dead_stock_risk, {_PRICE_COLUMNS} FROM priced"""

PRICING_RECOMMENDATIONS = f"""
WITH {PRICED_CTE}
SELECT (row_number() OVER (ORDER BY round(u, 9) DESC, product_id))::INT AS rank, product_id, name, category,
    days_until_expiry, urgency_score, current_discount, recommended_discount, recommended_price,
    potential_savings, reasoning
FROM priced WHERE d BETWEEN 1 AND 60 AND u >= 0.3 QUALIFY rank <= 20"""

CATEGORY_URGENCY = f"""
WITH {PRICED_CTE}
SELECT category, count(*) AS total_products, avg(u) AS avg_urgency,
    count(*) FILTER (u > 0.5) AS high_urgency_count, avg(u) > 0.4 AS needs_attention
FROM priced WHERE d > 0 GROUP BY category"""

DEAD_STOCK_ALERTS = f"""
WITH {PRICED_CTE}
SELECT product_id, category, days_until_expiry, {REPORTED_SCORE} AS risk_score,
    if(risk_score >= 0.75, 'CRITICAL', 'HIGH') AS risk_level,
    (inventory_quantity * price_mrp)::DECIMAL(20, 2) AS potential_loss,
    urgency_score, recommended_discount, recommended_price, reasoning
FROM priced WHERE d > 0 AND risk_score >= 0.5"""

PRICED_RISK_PRODUCTS = f"""
WITH ranking AS ({risk_sql.DEAD_STOCK_RISK_PRODUCTS}), prices AS ({DYNAMIC_PRICES})
SELECT ranking.*, struct_pack(urgency_score, current_discount, recommended_discount, discount_increase,
    current_price, recommended_price, potential_savings, reasoning) AS dynamic_pricing
FROM ranking JOIN prices USING (product_id)"""

CHECKOUT_PREVIEW = f"""
SELECT request_id, status, discount_percent, price_paid_per_unit, total_price_paid
FROM ({streams_sql.CHECKOUT_STREAM})"""

VIEW_OFFER_DISCOUNTS = """
SELECT event_id, user_id, product_id, (expiry_date - event_time::DATE)::INT AS days_to_expiry,
    row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time, event_id) > 1 AS seen_before,
    CASE WHEN days_to_expiry BETWEEN 3 AND 20
        THEN least(50 * (20 - days_to_expiry) * (20 - days_to_expiry) // 289, if(seen_before, 20, 50))
        ELSE 0 END AS discount
FROM (SELECT DISTINCT * FROM feedback_events WHERE feedback_type = 'view' AND user_id IS NOT NULL)
JOIN products USING (product_id)"""

DISCOUNT_ESCALATION = f"""
WITH {RISK_RATED_CTE}
SELECT product_id, discount::DECIMAL(5, 2) AS old_discount, {MARKDOWN_DISCOUNT} AS new_discount,
    new_discount <> old_discount AS changed
FROM rated"""

MARKDOWN_CATCH_UP = f"""
WITH RECURSIVE {RISK_RATED_CTE},
days AS (
    SELECT product_id, -1 AS passed, d + 1 AS d, t, discount, discount::DECIMAL(5, 2) AS raised FROM rated
    UNION ALL
    SELECT product_id, passed, d, t, discount, {MARKDOWN_DISCOUNT} FROM (
        SELECT *, {THRESHOLD} AS t, {DEAD_STOCK_FLAG} AS flagged FROM (
            SELECT rated.* EXCLUDE (d, t, discount, flagged), passed + 1 AS passed, days.d - 1 AS d,
                raised AS discount
            FROM days JOIN rated USING (product_id) WHERE days.passed < 6
        )
    )
)
SELECT product_id, {TODAY} + passed AS as_of, d::INT AS days_until_expiry, t AS threshold,
    discount::DECIMAL(5, 2) AS old_discount, raised AS new_discount
FROM days WHERE raised > discount"""

DAILY_MARKDOWN_RUN = f"""
WITH {RISK_RATED_CTE},
marked AS (SELECT * REPLACE ({MARKDOWN_DISCOUNT} AS discount), rated.discount::DECIMAL(5, 2) AS old_discount FROM rated),
{priced("marked")}
SELECT product_id, category, days_until_expiry, t AS threshold, flagged::INT AS is_dead_stock_risk,
    {COMPOSITE_SCORE} AS risk_score, old_discount, current_discount AS new_discount, urgency_score,
    recommended_discount
FROM priced WHERE d > 0"""
