"""DuckDB SQL equivalents of the `larder.queries.shoppers` queries."""

from larder.queries.common_sql import (
    RISK_RATED_CTE,
    SHOPPER_SIMILARITY_CTE,
    COMPATIBLE_PAIRS_CTE,
    TODAY,
    diet_level,
    normalize_allergens,
)
from larder.sources.schemas import CATEGORIES

SHOPPER_DIRECTORY = f"""
SELECT user_id, 'User ' || user_id AS name, diet_type, {normalize_allergens("allergies")} AS allergies,
    coalesce(prefers_discount, false) AS prefers_discount
FROM shoppers"""

CATEGORY_PREFERENCES = """
SELECT user_id, category, count(*) AS purchase_count, sum(quantity)::BIGINT AS total_quantity,
    sum(total_price_paid)::DECIMAL(20, 2) AS category_spend
FROM purchases JOIN products USING (product_id) GROUP BY ALL"""

SHOPPER_PURCHASE_PATTERNS = f"""
SELECT * FROM (
    SELECT user_id, count(transaction_id) AS total_purchases,
        count(DISTINCT product_id) AS unique_products_purchased, count(DISTINCT category) AS categories_purchased,
        sum(total_price_paid)::DECIMAL(20, 2) AS total_spent, avg(total_price_paid) AS avg_order_value,
        avg(discount_percent) AS avg_discount_taken,
        avg(if(user_engaged_with_deal = 1, 1, 0)) AS deal_engagement_rate,
        max(purchase_date) AS last_purchase_date, ({TODAY} - max(purchase_date))::INT AS days_since_last_purchase,
        if(total_purchases = 0, 0, 30 * total_purchases / nullif({TODAY} - min(purchase_date), 0))
            AS purchase_frequency_per_month
    FROM shoppers LEFT JOIN purchases USING (user_id) LEFT JOIN products USING (product_id) GROUP BY user_id
) LEFT JOIN (
    SELECT user_id, first(category ORDER BY purchase_count DESC, category) AS top_category,
        list(struct_pack(category, purchase_count) ORDER BY category) AS category_distribution
    FROM ({CATEGORY_PREFERENCES}) GROUP BY user_id
) USING (user_id)"""

RECENT_PRODUCTS = """
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY min(purchase_date) DESC, product_id))::INT
    AS rank, product_id, min(purchase_date) AS first_purchase_date
FROM purchases GROUP BY user_id, product_id QUALIFY rank <= 3"""

MOST_ACTIVE_SHOPPERS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS rank, user_id, count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity
FROM purchases GROUP BY user_id QUALIFY rank <= 10"""

SHOPPER_QUANTITY_QUARTILES = """
SELECT count(*) AS buyers, quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.5) AS q2,
    quantile_cont(units, 0.75) AS q3, max(units) AS max_quantity
FROM (SELECT sum(quantity)::BIGINT AS units FROM purchases GROUP BY user_id)"""

DIET_COMPLIANCE_MATRIX = """
SELECT user_diet_type, count(*) FILTER (product_diet_type = 'vegan') AS vegan,
    count(*) FILTER (product_diet_type = 'vegetarian') AS vegetarian,
    count(*) FILTER (product_diet_type = 'eggitarian') AS eggitarian,
    count(*) FILTER (product_diet_type = 'non-vegetarian') AS non_vegetarian,
    count(*) - vegan - vegetarian - eggitarian - non_vegetarian AS other_diet
FROM purchases GROUP BY user_diet_type"""

INTERACTION_MATRIX = """
SELECT user_id, product_id, sum(quantity)::BIGINT AS total_quantity, avg(quantity) AS mean_quantity,
    coalesce(avg(user_engaged_with_deal), 0) AS engagement, total_quantity + 0.5 * engagement AS strength
FROM purchases GROUP BY user_id, product_id"""

PRODUCT_POPULARITY = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity, count(*) AS purchase_count,
    count(DISTINCT user_id) AS unique_buyers
FROM purchases GROUP BY product_id"""

COMPATIBLE_PRODUCTS = f"""
WITH {COMPATIBLE_PAIRS_CTE}
SELECT user_id, count(product_id) AS diet_ok_count, count(*) FILTER (safe) AS suitable_count,
    count(*) FILTER (safe AND expiry_date > {TODAY}) AS suitable_live_count
FROM shoppers LEFT JOIN within_diet USING (user_id) LEFT JOIN products USING (product_id) GROUP BY user_id"""

UNSAFE_PURCHASES = f"""
SELECT * FROM (
    SELECT transaction_id, user_id, product_id, {diet_level("p.diet_type")} > {diet_level("s.diet_type")} AS diet_conflict,
        list_sort(list_intersect({normalize_allergens("allergies")}, {normalize_allergens("allergens")})) AS shared_allergens
    FROM purchases JOIN shoppers s USING (user_id) JOIN products p USING (product_id)
) WHERE diet_conflict OR len(shared_allergens) > 0"""

ALLOWED_CATEGORIES = f"""
SELECT user_id, diet_type, allowed AS allowed_categories,
    list_filter(stated, lambda c: list_contains(allowed, c)) AS usable_preferences,
    list_filter(stated, lambda c: c <> '' AND NOT list_contains(allowed, c)) AS unusable_preferences
FROM (
    SELECT *, coalesce(list_sort(list_distinct(preferred_categories)), []) AS stated,
        list_filter({sorted(CATEGORIES)}, lambda c: NOT (
            diet_type IN ('vegan', 'vegetarian', 'eggitarian') AND c = 'Meat'
            OR diet_type = 'vegan' AND c IN ('Dairy', 'Cheese'))) AS allowed
    FROM shoppers
)"""

AT_RISK_AUDIENCE = f"""
WITH {RISK_RATED_CTE}, {COMPATIBLE_PAIRS_CTE}
SELECT product_id, category, count(user_id) AS suitable_shoppers, count(*) FILTER (liked) AS category_fans,
    count(*) FILTER (seeks_deals) AS deal_seekers, count(bought) AS past_buyers
FROM rated LEFT JOIN suitable USING (product_id)
LEFT JOIN (SELECT DISTINCT user_id, product_id, true AS bought FROM purchases) USING (user_id, product_id)
WHERE flagged AND d > 0 GROUP BY ALL"""

SIMILAR_SHOPPERS = f"""
WITH {SHOPPER_SIMILARITY_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 9) DESC, other_id))::INT AS rank,
    other_id AS similar_user_id, cosine AS similarity
FROM cosines QUALIFY rank <= 10"""
