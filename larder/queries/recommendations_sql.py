"""DuckDB SQL equivalents of the `larder.queries.recommendations` queries that need no fitted model."""

from larder.queries.common_sql import (
    VELOCITY_CTE,
    PRICED_CTE,
    RISK_RATED_CTE,
    SHOPPER_SIMILARITY_CTE,
    COMPATIBLE_PAIRS_CTE,
    TODAY,
    normalize_allergens,
)


def _rank_sql(partition_by: str, score_col: str, tie_breaker: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score_col}, 9) DESC, {tie_breaker}))::INT AS rank"


RULE_SCORE_RECOMMENDATIONS = f"""
WITH {VELOCITY_CTE}, {COMPATIBLE_PAIRS_CTE},
scored AS (
    SELECT user_id, product_id, d::INT AS days_until_expiry,
        (d < 30 AND units * d < 80 * span)::INT AS is_dead_stock_risk,
        1 + 2 * greatest(30 - d, 0) / 30 + if(seeks_deals, discount / 100, 0) + if(liked, 0.5, 0)
            + 1.5 * is_dead_stock_risk AS score
    FROM suitable JOIN paced USING (product_id) WHERE d > 0
)
SELECT user_id, {_rank_sql("user_id", "score", "product_id")}, * EXCLUDE user_id FROM scored QUALIFY rank <= 10"""

PRICED_RECOMMENDATIONS = f"""
WITH {PRICED_CTE}
SELECT user_id, rank, product_id, name, score, urgency_score, current_discount, recommended_discount,
    recommended_price, potential_savings, reasoning
FROM ({RULE_SCORE_RECOMMENDATIONS}) JOIN priced USING (product_id)"""


def _popular_products_sql(urgency_expr: str, score_expr: str) -> str:
    return f"""
WITH {PRICED_CTE}, {COMPATIBLE_PAIRS_CTE},
scored AS (
    SELECT product_id, days_until_expiry, {urgency_expr} AS urgency_score, {score_expr} AS score
    FROM priced
    LEFT JOIN (SELECT product_id, count(DISTINCT user_id) AS buyers FROM purchases GROUP BY ALL) USING (product_id)
    WHERE d BETWEEN 1 AND 30
)
SELECT user_id, {_rank_sql("user_id", "score", "product_id")}, scored.*
FROM suitable JOIN scored USING (product_id) QUALIFY rank <= 10"""


POPULAR_EXPIRING = _popular_products_sql(
    "u", "0.3 * units + 0.2 * coalesce(buyers, 0) + 0.5 * u"
)

POPULAR_BY_CALENDAR = _popular_products_sql(
    "(30 - d) / 30", "0.4 * units + 0.3 * coalesce(buyers, 0) + 0.3 * (30 - d) / 30"
)

RECOMMENDATION_AUDIT = f"""
WITH {RISK_RATED_CTE},
lists AS (
    SELECT user_id, count(*) AS size, avg(d) AS days, sum(flagged::INT) AS dead
    FROM ({POPULAR_EXPIRING}) JOIN rated USING (product_id) WHERE rank <= 5 GROUP BY user_id
)
SELECT diet_type, len({normalize_allergens("allergies")}) > 2 AS many_allergies, count(*) AS shopper_count,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM purchases)) AS no_history,
    count(*) FILTER (size IS NULL) AS no_recommendations, count(*) FILTER (size < 5) AS insufficient,
    count(*) FILTER (size = 5) AS successful, count(*) FILTER (size = 5 AND days < 7) AS short_dated,
    coalesce(sum(size), 0)::BIGINT AS recommendations, 100 * sum(dead) / sum(size) AS dead_stock_pct
FROM shoppers LEFT JOIN lists USING (user_id) GROUP BY 1, 2"""

POINTS_CAMPAIGN = f"""
WITH {VELOCITY_CTE}, {COMPATIBLE_PAIRS_CTE},
scored AS (
    SELECT user_id, product_id, d::INT AS days_until_expiry,
        20 + if(liked, 30, 0) + if(seeks_deals, least(20, discount / 2), if(discount = 0, 10, 0))
            + CASE WHEN price_mrp < 50 OR price_mrp > 350 THEN 0 WHEN price_mrp <= 200 THEN 20 ELSE 10 END
            + CASE WHEN d <= 7 THEN 9 WHEN d <= 14 THEN 6 ELSE 3 END AS compatibility_score
    FROM suitable JOIN paced USING (product_id) WHERE d BETWEEN 1 AND 29 AND units * d < 80 * span
)
SELECT user_id, {_rank_sql("user_id", "compatibility_score", "product_id")}, * EXCLUDE user_id
FROM scored QUALIFY rank <= 3"""

CAMPAIGN_IMPACT = f"""
WITH {VELOCITY_CTE}, offers AS ({POINTS_CAMPAIGN})
SELECT total_at_risk_products, products_covered,
    coalesce(100 * products_covered / nullif(total_at_risk_products, 0), 0) AS coverage_percentage,
    (SELECT count(*) FROM offers) AS total_recommendations,
    (SELECT count(DISTINCT user_id) FROM offers) AS unique_users_targeted,
    3 * products_covered // 10 AS estimated_products_saved,
    coalesce(estimated_products_saved * price, 0) AS estimated_revenue_saved
FROM (
    SELECT count(*) FILTER (d < 30 AND units * d < 80 * span) AS total_at_risk_products,
        count(*) FILTER (product_id IN (SELECT product_id FROM offers)) AS products_covered, avg(price_mrp) AS price
    FROM paced WHERE d >= 0
)"""

NEIGHBOUR_OFFERS = f"""
WITH {SHOPPER_SIMILARITY_CTE},
offered AS (
    SELECT product_id, (expiry_date - {TODAY})::INT AS d, {normalize_allergens("allergens")} AS contained,
        diet_type IN ('eggitarian', 'non-vegetarian') AS animal
    FROM products WHERE d BETWEEN 3 AND 20
),
candidates AS (
    SELECT s.user_id, o.product_id, d, coalesce(max(cosine), 0) AS similarity
    FROM (SELECT user_id, diet_type, {normalize_allergens("allergies")} AS avoided FROM shoppers) s
    JOIN offered o ON NOT list_has_any(avoided, contained) AND NOT (animal AND diet_type IN ('vegan', 'vegetarian'))
    JOIN baskets b ON b.product_id = o.product_id AND b.user_id <> s.user_id
    LEFT JOIN cosines c ON c.user_id = s.user_id AND c.other_id = b.user_id
    GROUP BY ALL
),
discounted AS (
    SELECT *, least(50 * (20 - d) * (20 - d) // 289, if(viewed, 20, 50)) AS discount FROM candidates LEFT JOIN (
        SELECT DISTINCT user_id, product_id, true AS viewed FROM feedback_events WHERE feedback_type = 'view'
    ) USING (user_id, product_id)
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY discount DESC, d, round(similarity, 9) DESC, product_id))::INT
        AS rank,
    product_id, discount, d AS days_to_expiry, similarity
FROM discounted QUALIFY rank <= 10"""

_NUMERIC_FEATURES = {
    "z_price": "price_mrp",
    "z_weight": "weight_grams",
    "z_shelf_life": "shelf_life_days",
    "z_discount": "coalesce(current_discount_percent, 0)",
    "z_diet": "diet_code",
    "z_category": "category_code",
}
_STANDARDISED_FEATURES = ", ".join(
    f"coalesce(({expr} - avg({expr}) OVER ()) / nullif(stddev_pop({expr}) OVER (), 0), 0) AS {name}"
    for name, expr in _NUMERIC_FEATURES.items()
)

PRODUCT_CONTENT_FEATURES = f"""
SELECT product_id,
    CASE WHEN spread = 0 THEN 'medium' WHEN above <= spread THEN 'very_low' WHEN above <= 2 * spread THEN 'low'
        WHEN above <= 3 * spread THEN 'medium' WHEN above <= 4 * spread THEN 'high' ELSE 'very_high' END
        AS price_band,
    array_to_string([name, category, diet_type, brand, 'price_' || price_band] || coalesce(allergens, []), ' ')
        AS content_text,
    {_STANDARDISED_FEATURES}
FROM (
    SELECT *, 5 * (price_mrp - min(price_mrp) OVER ()) AS above,
        max(price_mrp) OVER () - min(price_mrp) OVER () AS spread,
        dense_rank() OVER (ORDER BY diet_type) AS diet_code, dense_rank() OVER (ORDER BY category) AS category_code
    FROM products WHERE expiry_date > {TODAY}
)"""

# Requires a `texts` relation with product_id and content_text columns.
_TERMS_CTE = r"""
counts AS (
    SELECT product_id, term, count(*)::INT AS term_count
    FROM (SELECT product_id, unnest(regexp_extract_all(lower(content_text), '[\pL\pN_]+')) AS term FROM texts)
    WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
),
terms AS (
    SELECT term, sum(term_count) AS uses, ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
)"""
_TFIDF_WEIGHT = "term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY product_id)) AS weight"

PRODUCT_TERM_WEIGHTS = f"""
WITH texts AS ({PRODUCT_CONTENT_FEATURES}), {_TERMS_CTE}
SELECT product_id, term, term_count, idf, {_TFIDF_WEIGHT}
FROM counts JOIN (SELECT * FROM terms ORDER BY uses DESC, term LIMIT 100) USING (term)"""

_TOP_TEN_SIMILAR = f"""
SELECT product_id, {_rank_sql("product_id", "similarity", "similar_product_id")}, similar_product_id, similarity
FROM pairs WHERE product_id <> similar_product_id QUALIFY rank <= 10"""

SIMILAR_PRODUCTS = f"""
WITH entries AS (
    SELECT product_id, term AS axis, 0.6 * weight AS x FROM ({PRODUCT_TERM_WEIGHTS})
    UNION ALL
    SELECT product_id, '#' || unnest({list(_NUMERIC_FEATURES)}), 0.4 * unnest([{", ".join(_NUMERIC_FEATURES)}])
    FROM ({PRODUCT_CONTENT_FEATURES})
),
units AS (
    SELECT product_id, axis, coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY product_id)), 0), 0) AS x
    FROM entries
),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_product_id, sum(a.x * b.x) AS similarity
    FROM units a JOIN units b USING (axis) GROUP BY ALL
)
{_TOP_TEN_SIMILAR}"""

TEXT_SIMILAR_PRODUCTS = f"""
WITH texts AS (SELECT product_id, concat_ws(' ', name, category, brand, diet_type) AS content_text FROM products),
{_TERMS_CTE},
weights AS (SELECT product_id, term, {_TFIDF_WEIGHT} FROM counts JOIN terms USING (term)),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_product_id, coalesce(cosine, 0) AS similarity
    FROM products a JOIN products b ON b.expiry_date > {TODAY} LEFT JOIN (
        SELECT a.product_id AS one, b.product_id AS other, sum(a.weight * b.weight) AS cosine
        FROM weights a JOIN weights b USING (term) GROUP BY ALL
    ) ON one = a.product_id AND other = b.product_id
)
{_TOP_TEN_SIMILAR}"""


def _boosted_neighbours_sql(urgency_expr: str) -> str:
    return f"""
WITH {PRICED_CTE},
boosted AS (
    SELECT s.product_id, similar_product_id, similarity, {urgency_expr} AS urgency_score,
        similarity * (1 + {urgency_expr}) AS final_score
    FROM ({SIMILAR_PRODUCTS}) s JOIN priced ON priced.product_id = similar_product_id
)
SELECT product_id, {_rank_sql("product_id", "final_score", "similar_product_id")}, * EXCLUDE product_id FROM boosted"""


CONTENT_RECOMMENDATIONS = _boosted_neighbours_sql("u")

CONTENT_BY_CALENDAR = _boosted_neighbours_sql("greatest(0, 30 - d) / 60")

SNAPSHOT_REFRESH = f"""
WITH {RISK_RATED_CTE}
SELECT (SELECT count(*) FROM shoppers) AS users_count, count(*) AS products_count,
    (SELECT count(*) FROM purchases) AS transactions_count, count(*) FILTER (d > 0) AS live_products,
    count(*) FILTER (d > 0 AND flagged) AS at_risk_products, coalesce(sum(t), 0)::BIGINT AS threshold_days,
    live_products * least(10, live_products - 1) AS similarity_rows,
    (SELECT count(DISTINCT user_id) FROM purchases) AS model_users, count(sales) AS model_products
FROM rated"""
