"""DuckDB SQL queries that reproduce the final output of `larder.queries.streams`."""

from larder.queries.common_sql import VELOCITY_CTE, PRICED_CTE, ledger_cte

CHECKOUT_STREAM = f"""
WITH RECURSIVE {PRICED_CTE},
requests AS (
    SELECT DISTINCT *, coalesce(user_id IS NOT NULL AND product_id IS NOT NULL AND quantity >= 1, false) AS valid,
        user_id IN (SELECT user_id FROM shoppers) AS known
    FROM purchase_requests
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY request_id) AS turn FROM requests WHERE valid
),
tills AS (
    SELECT product_id, 0::BIGINT AS turn, NULL::BIGINT AS request_id, '' AS verdict,
        coalesce(inventory_quantity, 0) AS remaining
    FROM products
    UNION ALL
    SELECT q.product_id, q.turn, q.request_id,
        CASE WHEN quantity > remaining THEN 'insufficient_stock' WHEN known THEN 'accepted' ELSE 'unknown_user' END,
        remaining - if(known AND quantity <= remaining, quantity, 0)
    FROM tills JOIN queue q ON q.product_id = tills.product_id AND q.turn = tills.turn + 1
),
accepted AS (
    SELECT request_id, requested_at::DATE AS purchase_date, remaining,
        if(use_dynamic_pricing = false, discount, recommended_discount)::DECIMAL(5, 2) AS given,
        price_mrp::DECIMAL(20, 2) * (100 - given) * 0.01 AS price
    FROM tills JOIN queue USING (request_id, product_id) JOIN priced USING (product_id) WHERE verdict = 'accepted'
)
SELECT request_id, coalesce(verdict, if(valid, 'unknown_product', 'invalid')) AS status, purchase_date,
    given AS discount_percent, round(price, 2)::DECIMAL(10, 2) AS price_paid_per_unit,
    round(price * quantity, 2)::DECIMAL(20, 2) AS total_price_paid, (given > 0)::INT AS user_engaged_with_deal,
    accepted.remaining AS inventory_remaining
FROM requests LEFT JOIN tills USING (request_id) LEFT JOIN accepted USING (request_id)"""

FEEDBACK_INGEST_STREAM = """
SELECT DISTINCT event_id, user_id, product_id, event_time::DATE AS purchase_date,
    if(feedback_type = 'purchase', 1, 0) AS quantity,
    if(feedback_type IN ('click', 'view'), 1, 0) AS user_engaged_with_deal, nullif(rating, 0) AS rating
FROM feedback_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL"""

STOCK_REVENUE_STREAM = f"""
WITH RECURSIVE {ledger_cte("transaction_id")}
SELECT product_id, min(stock) AS inventory_quantity, max(revenue) AS revenue_generated,
    count(*) FILTER (accepted) AS accepted_sales, count(*) FILTER (NOT accepted) AS refused_sales,
    min(transaction_id) FILTER (NOT accepted) AS first_refused_id
FROM ledger GROUP BY product_id"""

LAST_PURCHASE_STREAM = """
SELECT user_id, transaction_id AS last_transaction_id,
    coalesce(purchase_date, last_purchase_date) AS last_purchase_date,
    max(purchase_date) OVER (PARTITION BY user_id) AS latest_purchase_date
FROM shoppers LEFT JOIN purchases USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_id DESC) = 1"""

DISCOUNT_WRITEBACK_STREAM = """
SELECT product_id, coalesce(discount_percent, p.current_discount_percent) AS current_discount_percent,
    transaction_id AS source_transaction_id,
    discount_percent IS NOT NULL AND discount_percent IS DISTINCT FROM p.current_discount_percent AS changed
FROM products p LEFT JOIN (SELECT * FROM purchases WHERE discount_percent IS NOT NULL) USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY transaction_id DESC) = 1"""

WEEKLY_SALES_STREAM = """
SELECT product_id, date_trunc('week', purchase_date)::DATE AS week_start, count(*) AS transaction_count,
    sum(quantity)::BIGINT AS sold_qty, sum(total_price_paid)::DECIMAL(20, 2) AS sold_revenue
FROM purchases GROUP BY ALL"""

RISK_MONITOR_STREAM = f"""
WITH {VELOCITY_CTE}
SELECT product_id, category, units AS total_quantity_sold, v AS sales_velocity,
    if(reported_risk, 'at_risk', 'alive') AS status
FROM paced WHERE d >= 0"""
