"""Declared schemas and value domains of the store's tables."""

from __future__ import annotations

CATEGORIES = (
    "Dairy",
    "Vegetables",
    "Fruits",
    "Meat",
    "Grains",
    "Snacks",
    "Beverages",
    "Biscuits",
    "Sauces",
    "Spreads",
    "Cheese",
)
DIETS = ("vegan", "vegetarian", "eggitarian", "non-vegetarian")
GENDERS = ("male", "female", "other")

STRING_ARRAY = "array<string>"
MONEY = "decimal(20,2)"
PERCENT = "decimal(5,2)"

Schema = dict[str, str]

SHOPPERS: Schema = {
    "user_id": "string",
    "age": "int",
    "gender": "string",
    "diet_type": "string",
    "allergies": STRING_ARRAY,
    "prefers_discount": "boolean",
    "location_lat": "decimal(10,7)",
    "location_lon": "decimal(10,7)",
    "preferred_categories": STRING_ARRAY,
    "last_purchase_date": "date",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PRODUCTS: Schema = {
    "product_id": "string",
    "name": "string",
    "category": "string",
    "brand": "string",
    "diet_type": "string",
    "allergens": STRING_ARRAY,
    "shelf_life_days": "int",
    "packaging_date": "date",
    "expiry_date": "date",
    "weight_grams": "int",
    "price_mrp": "decimal(10,2)",
    "cost_price": "decimal(10,2)",
    "current_discount_percent": PERCENT,
    "inventory_quantity": "int",
    "initial_inventory_quantity": "int",
    "total_cost": "decimal(12,2)",
    "revenue_generated": "decimal(12,2)",
    "store_location_lat": "decimal(10,8)",
    "store_location_lon": "decimal(11,8)",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PURCHASES: Schema = {
    "transaction_id": "bigint",
    "user_id": "string",
    "product_id": "string",
    "purchase_date": "date",
    "quantity": "int",
    "price_paid_per_unit": "decimal(10,2)",
    "total_price_paid": "decimal(10,2)",
    "discount_percent": PERCENT,
    "product_diet_type": "string",
    "user_diet_type": "string",
    "days_to_expiry_at_purchase": "int",
    "user_engaged_with_deal": "int",
    "created_at": "timestamp_ntz",
}

PURCHASE_REQUESTS: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "user_id": "string",
    "product_id": "string",
    "quantity": "int",
    "use_dynamic_pricing": "boolean",
}

FEEDBACK_EVENTS: Schema = {
    "event_id": "bigint",
    "event_time": "timestamp_ntz",
    "user_id": "string",
    "product_id": "string",
    "feedback_type": "string",
    "rating": "double",
}

PRODUCTS_ENRICHED: Schema = {
    "product_id": "string",
    "category": "string",
    "days_until_expiry": "int",
    "transaction_count": "bigint",
    "first_sale_date": "date",
    "last_sale_date": "date",
    "total_quantity_sold": "bigint",
    "actual_revenue_generated": MONEY,
    "avg_discount_taken": "double",
    "deal_engagement_rate": "double",
    "sales_velocity": "double",
    "inventory_turnover_rate": "double",
    "calculated_dead_stock_risk": "int",
    "risk_score": "double",
}

CSV_LINES: Schema = {"line_id": "bigint", "file_name": "string", "line": "string"}

TABLES: dict[str, Schema] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "purchase_requests": PURCHASE_REQUESTS,
    "feedback_events": FEEDBACK_EVENTS,
    "products_enriched": PRODUCTS_ENRICHED,
    "shopper_csv": CSV_LINES,
    "product_csv": CSV_LINES,
    "purchase_csv": CSV_LINES,
    "stop_words": {"word": "string"},
}

# Maps each store table to the staging table holding the raw lines of its pending CSV files, in load order.
LINE_TABLES = {
    "shoppers": "shopper_csv",
    "products": "product_csv",
    "purchases": "purchase_csv",
}

# Columns generated by the store and therefore omitted from CSV files.
GENERATED_COLUMNS = ("transaction_id", "created_at", "updated_at")

# Sales totals that can overflow their declared precision. Jobs write and read them as the wider MONEY type.
CUMULATIVE_COLUMNS = ("revenue_generated", "total_price_paid")


def output_schema(table_name: str) -> Schema:
    """Return the schema used for a table in job outputs."""
    return {
        name: MONEY if name in CUMULATIVE_COLUMNS else dtype
        for name, dtype in TABLES[table_name].items()
    }


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def csv_layout(table_name: str) -> Schema:
    """Return the schema of a table's CSV files, with columns in file order."""
    return {
        name: dtype
        for name, dtype in TABLES[table_name].items()
        if name not in GENERATED_COLUMNS
    }
