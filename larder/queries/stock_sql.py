"""DuckDB SQL equivalents of the `larder.queries.stock` queries."""

from larder.queries.common_sql import VELOCITY_CTE, TODAY, ledger_cte, weeks

_STATE_PREDICATES = {
    "alive": "d >= 0 AND NOT reported_risk",
    "at_risk": "d >= 0 AND reported_risk",
    "expired": "d < 0",
    "total": "true",
}
_METRIC_TEMPLATES = {
    "products_count": "count(*) FILTER ({})",
    "inventory_qty": "coalesce(sum(stock) FILTER ({}), 0)::BIGINT",
    "inventory_cost": "coalesce(sum(stock * cost_price) FILTER ({}), 0)::DECIMAL(20, 2)",
}


def _metrics_by_state_sql(*metrics: str) -> str:
    return ", ".join(
        f"{_METRIC_TEMPLATES[metric].format(predicate)} AS {state}_{metric}"
        for state, predicate in _STATE_PREDICATES.items()
        for metric in metrics
    )


def _cost_share_sql(state: str) -> str:
    state_cost = f"(100 * {state}_inventory_cost)::HUGEINT"
    total_cost = "(100 * total_inventory_cost)::HUGEINT"
    return f"(coalesce((20000 * {state_cost} + {total_cost}) // nullif(2 * {total_cost}, 0), 0)::INT * 0.01)::DECIMAL(5, 2)"


INVENTORY_SUMMARY = f"""
WITH {VELOCITY_CTE}
SELECT *, {_cost_share_sql("at_risk")} AS at_risk_cost_percentage, {_cost_share_sql("expired")} AS expired_cost_percentage
FROM (
    SELECT {_metrics_by_state_sql(*_METRIC_TEMPLATES)}, count(*) FILTER (d BETWEEN 0 AND 7) AS expiring_within_week_count,
        {_METRIC_TEMPLATES["inventory_cost"].format("d BETWEEN 0 AND 7")} AS expiring_within_week_cost
    FROM paced
)"""

INVENTORY_SUMMARY_BY_CATEGORY = f"""
WITH {VELOCITY_CTE} SELECT category, {_metrics_by_state_sql("products_count", "inventory_cost")} FROM paced GROUP BY category"""

CURRENT_INVENTORY = f"""
SELECT coalesce(sum(inventory_quantity), 0)::BIGINT AS inventory_qty,
    coalesce(sum(inventory_quantity * cost_price), 0)::DECIMAL(20, 2) AS inventory_cost
FROM products WHERE expiry_date >= {TODAY}"""

EXPIRED_BY_CATEGORY = f"""
SELECT *, (sum(total_value) OVER (PARTITION BY value_basis))::DECIMAL(20, 2) AS total_expired_value,
    coalesce(100 * total_value / nullif(total_expired_value, 0), 0) AS percentage
FROM (
    SELECT value_basis, category, count(*) AS product_count,
        coalesce(sum(inventory_quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(inventory_quantity * if(value_basis = 'mrp', price_mrp, cost_price)), 0)::DECIMAL(20, 2)
            AS total_value
    FROM (SELECT *, unnest(['cost', 'mrp']) AS value_basis FROM products WHERE expiry_date < {TODAY})
    GROUP BY ALL
)"""

INVENTORY_LEDGER = f"""
WITH RECURSIVE {ledger_cte("purchase_date, transaction_id")}
SELECT transaction_id, product_id, accepted, stock AS stock_after, revenue AS revenue_after
FROM ledger WHERE turn > 0"""


def _weekly_inventory_sql(stock_col: str) -> str:
    return f"""
WITH {weeks(52)}
SELECT week_number, week_start, week_end, alive AS alive_products_count, {stock_col} AS total_inventory_qty,
    {stock_col}_cost::DECIMAL(20, 2) AS total_inventory_cost, sold AS sold_inventory_qty,
    sold_cost::DECIMAL(20, 2) AS sold_inventory_cost, revenue::DECIMAL(20, 2) AS sold_inventory_revenue,
    coalesce(100 * sold / nullif({stock_col}, 0), 0) AS inventory_utilization_rate_pct,
    coalesce(100 * sold_cost / nullif({stock_col}_cost, 0), 0) AS cost_utilization_rate_pct,
    coalesce({stock_col}_cost / nullif({stock_col}, 0), 0) AS avg_unit_cost
FROM weeks"""


WEEKLY_INVENTORY = _weekly_inventory_sql("stock")

WEEKLY_INVENTORY_PER_SALE = _weekly_inventory_sql("per_sale")

WEEKLY_EXPIRED_BY_CATEGORY = f"""
WITH {weeks(52)}
SELECT week_number, week_start, week_end, category, count(*) AS expired_count,
    sum(held)::BIGINT AS expired_quantity, sum(held * price_mrp)::DECIMAL(20, 2) AS expired_value_mrp,
    sum(held * cost_price)::DECIMAL(20, 2) AS expired_value_cost
FROM shelf WHERE expires GROUP BY ALL"""

WEEKLY_EXPIRED = f"""
WITH {weeks(52)}
SELECT week_number, week_start, week_end, expired AS expired_count, lost AS expired_quantity,
    lost_mrp::DECIMAL(20, 2) AS expired_value_mrp, lost_cost::DECIMAL(20, 2) AS expired_value_cost,
    coalesce(breakdown, []) AS expired_by_category
FROM weeks LEFT JOIN (
    SELECT week_number, list(struct_pack(category, product_count := expired_count, quantity := expired_quantity,
        value_mrp := expired_value_mrp, value_cost := expired_value_cost) ORDER BY category) AS breakdown
    FROM ({WEEKLY_EXPIRED_BY_CATEGORY}) GROUP BY week_number
) USING (week_number)"""

WASTE_SUMMARY = f"""
WITH {weeks(6)}
SELECT count(*)::INT AS weeks_analyzed, sum(expired)::BIGINT AS expired_count,
    sum(lost)::BIGINT AS expired_quantity, sum(lost_mrp)::DECIMAL(20, 2) AS expired_value_mrp,
    sum(lost_cost)::DECIMAL(20, 2) AS expired_value_cost, avg(expired) AS weekly_expired_count,
    avg(lost) AS weekly_expired_quantity, avg(lost_mrp) AS weekly_expired_value_mrp,
    avg(lost_cost) AS weekly_expired_value_cost, sum(lost_mrp) / nullif(sum(expired), 0) AS value_per_expired
FROM weeks"""

STOCK_COVER = f"""
WITH {weeks(6)}, held AS ({CURRENT_INVENTORY})
SELECT metric_type, amount::DECIMAL(20, 2) AS total_sold, amount / 6 AS average_weekly_sales,
    stock::DECIMAL(20, 2) AS current_inventory, stock / nullif(amount / 6, 0) AS weeks_of_stock,
    52 * (amount / 6) / nullif(stock, 0) AS annual_turnover
FROM (
    SELECT 'qty' AS metric_type, sum(sold)::DECIMAL(20, 2) AS amount, (SELECT inventory_qty FROM held) AS stock
    FROM weeks
    UNION ALL SELECT 'cost', sum(sold_cost), (SELECT inventory_cost FROM held) FROM weeks
)"""

WEEKLY_WASTE_RATE = f"""
WITH {weeks(6)}
SELECT week_number, week_start, stock AS total_inventory_qty, expired AS expired_count,
    coalesce(100 * expired / nullif(stock, 0), 0) AS waste_rate_pct,
    lost_mrp / nullif(expired, 0) AS value_per_expired
FROM weeks"""

WASTE_TREND = f"""
SELECT coalesce(category, 'ALL') AS category,
    count(*) FILTER ({TODAY} - expiry_date BETWEEN 0 AND 27) AS recent_count,
    count(*) FILTER ({TODAY} - expiry_date BETWEEN 28 AND 55) AS previous_count,
    100 * (recent_count - previous_count) / nullif(previous_count, 0) AS change_pct,
    CASE WHEN change_pct > 10 THEN 'increasing' WHEN change_pct < -10 THEN 'decreasing'
        WHEN previous_count > 0 THEN 'stable' END AS trend
FROM products GROUP BY ROLLUP (products.category)"""

CATEGORY_WASTE_SHARE = f"""
WITH {weeks(6)}
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank, count(*) AS expired_count,
    sum(held * price_mrp)::DECIMAL(20, 2) AS expired_value_mrp,
    sum(held * cost_price)::DECIMAL(20, 2) AS expired_value_cost, count(*) / 6 AS average_weekly_expired,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shelf WHERE expires GROUP BY category"""

WEEKLY_DASHBOARD_KPIS = f"""
WITH {weeks(6)}
SELECT sum(expired)::BIGINT AS expired_count, sum(lost_mrp)::DECIMAL(20, 2) AS period_loss,
    avg(lost_mrp) AS weekly_loss, 52 * weekly_loss AS yearly_projection,
    coalesce(100 * expired_count / nullif(avg(stock), 0), 0) AS waste_rate_pct,
    CASE WHEN waste_rate_pct < 5 THEN 'success' WHEN waste_rate_pct < 10 THEN 'warning' ELSE 'danger' END
        AS waste_band,
    if(sum(if(week_number <= 3, expired, -expired)) > 0, 'increasing', 'decreasing') AS trend,
    avg(sold) AS average_weekly_sales, (SELECT inventory_qty FROM ({CURRENT_INVENTORY})) AS current_inventory
FROM weeks"""
