"""CTEs and expressions shared by the DuckDB SQL queries.

The SQL favors readability over scalability: it compares every shopper with every product, and
uses integer arithmetic where a rule must be exact.
"""

from larder.queries import REPORT_DATE

TODAY = f"DATE '{REPORT_DATE}'"


def normalize_allergens(allergens: str) -> str:
    """Build SQL that lowercases, trims, deduplicates and sorts an allergen list, dropping blank entries."""
    normalized = f"list_transform({allergens}, lambda e: lower(trim(e, ' ')))"
    return f"coalesce(list_sort(list_distinct(list_filter({normalized}, lambda e: e <> ''))), [])"


def diet_level(diet: str) -> str:
    """Build SQL that maps a diet type to an ordinal level, from 0 (vegan) to 3 (unrestricted or unknown)."""
    return f"""CASE WHEN lower({diet}) = 'vegan' THEN 0 WHEN lower({diet}) = 'vegetarian' THEN 1
        WHEN lower({diet}) IN ('eggitarian', 'eggs', 'dairy') THEN 2 ELSE 3 END"""


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two non-negative integers with half-even (banker's) rounding."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"(2 * (({numerator}) % ({denominator})))"
    return f"({quotient} + ({twice_remainder} > {denominator} OR {twice_remainder} = {denominator} AND {quotient} % 2 = 1)::INT)"


# All products with days until expiry (d), sales velocity (v) and days since the last sale (s).
VELOCITY_CTE = f"""
paced AS (
    SELECT *, coalesce(d <= 7 AND current_discount_percent < 30, false) OR (d <= 14 AND 2 * units < span)
        OR (sales IS NULL AND stock > 100) AS reported_risk
    FROM (
        SELECT p.*, sales, first_sale, last_sale, mean_discount, mean_engaged,
            expiry_date - {TODAY} AS d, coalesce({TODAY} - last_sale, 999) AS s,
            coalesce(sold, 0) AS units, coalesce(last_sale - first_sale + 1, 1) AS span, units / span AS v,
            coalesce(paid, 0) AS revenue, coalesce(engaged, 0) AS deals,
            coalesce(inventory_quantity, 0)::BIGINT AS stock, coalesce(current_discount_percent, 0) AS discount
        FROM products p LEFT JOIN (
            SELECT product_id, count(*) AS sales, sum(quantity)::BIGINT AS sold, sum(total_price_paid) AS paid,
                min(purchase_date) AS first_sale, max(purchase_date) AS last_sale,
                avg(discount_percent) AS mean_discount, avg(user_engaged_with_deal) AS mean_engaged,
                count(*) FILTER (user_engaged_with_deal = 1) AS engaged
            FROM purchases GROUP BY product_id
        ) USING (product_id)
    )
)"""

REPORTED_SCORE = """CASE WHEN d < 0 THEN 1 WHEN d <= 3 THEN 0.9 WHEN d <= 7 THEN 0.7 WHEN d <= 14 THEN 0.5
    WHEN d <= 30 AND 10 * units < span THEN 0.4 ELSE greatest(0, (30 - d) / 30) END"""

COMPOSITE_SCORE = """(CASE WHEN t = 0 THEN 0 ELSE 0.5 * greatest(0, (t - d) / t) END
    + 0.3 * (1 - least(1, v / 5)) + 0.2 * least(1, s / 30))"""

# Multipliers are integers scaled by 10.
DISCOUNT_TENTHS = "CASE WHEN discount > 30 THEN 7 WHEN discount > 0 THEN 9 ELSE 10 END"
THRESHOLD = f"""least(
    greatest(base * by_pace * by_price * {DISCOUNT_TENTHS} * by_season // 10000, 3, shelf_life_days // 20),
    60, shelf_life_days::BIGINT * 2 // 5)::INT"""
DEAD_STOCK_FLAG = (
    "(d <= 0 OR d <= t AND (units * d < 80 * span OR 2 * units * d < stock * span))"
)
MARKDOWN_DISCOUNT = f"""(CASE WHEN flagged AND d > 0 AND discount < 50
    THEN least(50, discount + 2.5 * {divide_half_even("(t - d) * (5000 - 100 * discount)::BIGINT", "250 * t")})
    ELSE discount END)::DECIMAL(5, 2)"""


def _risk_rated_cte(product_filter: str, seasonal: bool) -> str:
    return f"""{VELOCITY_CTE},
categories AS (
    SELECT category, avg(shelf_life_days) AS shelf_life,
        sum(units) / (max(last_sale) - min(first_sale) + 1) AS daily,
        CASE WHEN daily > 10 THEN 7 WHEN daily > 5 THEN 10 ELSE 13 END AS tenths,
        (2 * sum(shelf_life_days) * tenths // (100 * count(*)))::BIGINT AS base
    FROM paced WHERE {product_filter} GROUP BY category
),
rated AS (
    SELECT paced.*, base,
        CASE WHEN sales IS NULL THEN 20 WHEN sales > 2 * span THEN 5 WHEN sales > span THEN 7
            WHEN 2 * sales > span THEN 10 ELSE 15 END AS by_pace,
        CASE WHEN price_mrp > 300 THEN 12 WHEN price_mrp < 100 THEN 8 ELSE 10 END AS by_price,
        CASE WHEN {seasonal} AND category = 'Beverages' THEN 8 ELSE 10 END AS by_season,
        {THRESHOLD} AS t, {DEAD_STOCK_FLAG} AS flagged
    FROM paced JOIN categories USING (category) WHERE {product_filter}
)"""


# Products with their risk threshold (t), seasonally adjusted for July, and their dead-stock flag.
RISK_RATED_CTE = _risk_rated_cte("true", seasonal=True)

REVIEWED_CTE = f"""{_risk_rated_cte("d >= 0", seasonal=False)},
reviewed AS (
    SELECT *, d = 0 OR (d <= t AND units * d < 50 * span) AS at_risk, {COMPOSITE_SCORE} AS score FROM rated
)"""


def priced(source_relation: str) -> str:
    """Build CTEs that add an urgency score (u) and a dynamic price to risk-rated products."""
    return f"""
urgent AS (
    SELECT *, CASE WHEN d <= 0 THEN 1 WHEN d > t THEN 0 ELSE least(1, (1 - exp(-2 * (t - d) / t))
        * CASE WHEN 10 * units < span THEN 1.5 WHEN 2 * units < span THEN 1.2 ELSE 1 END
        * CASE WHEN discount = 0 THEN 1.1 WHEN sales IS NULL OR 10 * deals < 3 * sales THEN 1.3 ELSE 1 END
        * CASE WHEN flagged THEN 1.5 ELSE 1 END
        * CASE WHEN category IN ('Dairy', 'Meat') THEN 1.3 WHEN category = 'Beverages' THEN 1.1
            WHEN category IN ('Snacks', 'Biscuits') THEN 0.9 ELSE 1 END
        * CASE WHEN units = 0 THEN 1.3
            WHEN stock * span > units * d THEN 1.2 + least(0.3, (stock / v - d) / d) ELSE 1 END) END AS u
    FROM {source_relation}
),
targets AS (
    SELECT *, least(CASE WHEN u > 0.8 THEN 7000 ELSE 5000 END, greatest((100 * discount)::BIGINT,
        CASE WHEN u >= 0.8 THEN 50 WHEN u >= 0.6 THEN 40 WHEN u >= 0.4 THEN 30 WHEN u >= 0.2 THEN 20 ELSE 10 END
        * CASE WHEN price_mrp > 400 THEN 8 WHEN price_mrp < 100 THEN 12 ELSE 10 END
        * CASE WHEN units = 0 AND d < 14 THEN 15 WHEN 2 * units < span THEN 12 ELSE 10 END)) AS hundredths
    FROM urgent
),
priced AS (
    SELECT *, (5 * {divide_half_even("hundredths", "500")})::INT AS recommended_discount,
        price_mrp * (100 - recommended_discount) / 100 AS recommended_price,
        price_mrp * (recommended_discount - discount) / 100 AS potential_savings,
        discount::DECIMAL(5, 2) AS current_discount, u AS urgency_score, d::INT AS days_until_expiry,
        coalesce(nullif(concat_ws(', ',
            CASE WHEN d <= 7 THEN 'Critical expiry window' WHEN d <= 14 THEN 'Approaching expiry' END,
            CASE WHEN 2 * units < span THEN 'Low sales velocity' END,
            CASE WHEN flagged THEN 'High dead stock risk' END,
            CASE WHEN u > 0.7 THEN 'High urgency score' END), ''), 'Standard pricing optimization') AS reasoning
    FROM targets
)"""


PRICED_CTE = f"{RISK_RATED_CTE}, {priced('rated')}"

# Diet-compatible shopper-product pairs (within_diet) and their allergen-safe subset (suitable).
COMPATIBLE_PAIRS_CTE = f"""
within_diet AS (
    SELECT user_id, product_id, NOT list_has_any(avoided, contained) AS safe,
        coalesce(prefers_discount, false) AS seeks_deals,
        coalesce(list_contains(preferred_categories, category), false) AS liked
    FROM (SELECT *, {diet_level("diet_type")} AS highest, {normalize_allergens("allergies")} AS avoided FROM shoppers)
    JOIN (SELECT product_id, category, {diet_level("diet_type")} AS own, {normalize_allergens("allergens")} AS contained FROM products)
        ON own <= highest
),
suitable AS (SELECT * FROM within_diet WHERE safe)"""

# Cosine similarity for each pair of shoppers with at least one purchased product in common.
SHOPPER_SIMILARITY_CTE = """
baskets AS (
    SELECT user_id, product_id, amount / sqrt(sum(amount * amount) OVER (PARTITION BY user_id)) AS weight
    FROM (SELECT user_id, product_id, avg(quantity) AS amount FROM purchases GROUP BY ALL)
),
cosines AS (
    SELECT a.user_id, b.user_id AS other_id, sum(a.weight * b.weight) AS cosine
    FROM baskets a JOIN baskets b ON a.product_id = b.product_id AND a.user_id <> b.user_id GROUP BY ALL
)"""


def weeks(num_weeks: int) -> str:
    """Build CTEs that aggregate inventory, sales and expired stock for each of the last `num_weeks` weeks."""
    return f"""
calendar AS (
    SELECT n::INT AS week_number, {TODAY} - (7 * n - 1)::INT AS week_start, week_start + 6 AS week_end
    FROM generate_series(1, {num_weeks}) AS numbers(n)
),
shelf AS (
    SELECT *, coalesce(inventory_quantity, 0)::BIGINT AS held, expiry_date <= week_end AS expires
    FROM calendar JOIN products ON packaging_date <= week_end AND expiry_date >= week_start
),
shelf_sales AS (
    SELECT shelf.*, quantity, total_price_paid FROM shelf LEFT JOIN purchases s
        ON s.product_id = shelf.product_id AND purchase_date BETWEEN week_start AND week_end
),
weeks AS (
    SELECT * FROM (
        SELECT week_number, calendar.week_start, calendar.week_end, count(product_id) AS alive,
            coalesce(sum(held), 0)::BIGINT AS stock, coalesce(sum(held * cost_price), 0) AS stock_cost,
            count(*) FILTER (expires) AS expired, coalesce(sum(held) FILTER (expires), 0)::BIGINT AS lost,
            coalesce(sum(held * price_mrp) FILTER (expires), 0) AS lost_mrp,
            coalesce(sum(held * cost_price) FILTER (expires), 0) AS lost_cost
        FROM calendar LEFT JOIN shelf USING (week_number) GROUP BY ALL
    ) JOIN (
        SELECT week_number, coalesce(sum(quantity), 0)::BIGINT AS sold,
            coalesce(sum(quantity * cost_price), 0) AS sold_cost, coalesce(sum(total_price_paid), 0) AS revenue,
            coalesce(sum(held), 0)::BIGINT AS per_sale, coalesce(sum(held * cost_price), 0) AS per_sale_cost
        FROM calendar LEFT JOIN shelf_sales USING (week_number) GROUP BY ALL
    ) USING (week_number)
)"""


def ledger_cte(order_by: str) -> str:
    """Build CTEs that replay purchases against each product's initial inventory. Requires WITH RECURSIVE."""
    return f"""
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {order_by}) AS turn FROM purchases
),
ledger AS (
    SELECT product_id, 0::BIGINT AS turn, NULL::BIGINT AS transaction_id, NULL::BOOLEAN AS accepted,
        initial_inventory_quantity AS stock, 0::DECIMAL(20, 2) AS revenue
    FROM products
    UNION ALL
    SELECT q.product_id, q.turn, q.transaction_id, quantity <= stock,
        stock - CASE WHEN quantity <= stock THEN quantity ELSE 0 END,
        revenue + CASE WHEN quantity <= stock THEN total_price_paid ELSE 0 END
    FROM ledger l JOIN queue q ON q.product_id = l.product_id AND q.turn = l.turn + 1
)"""
