"""Queries for recommendations, model training and recommendation audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.dates import days_until_expiry, is_live
from larder.operators import prices, sales
from larder.operators.behaviour import build_purchase_history
from larder.operators.joins import skew_join
from larder.operators.recommend import audit, collaborative, content, hybrid, rules
from larder.operators.safety import SafetyTagger
from larder.parallel import run_concurrently
from larder.plans import campaigns, models
from larder.queries import REPORT_DATE
from larder.queries.frames import priced_catalog
from larder.sources.scratch import materialize, materialize_step, scratch_path
from larder.sources.store import Store

# Number of recommendations per shopper that the audits evaluate.
AUDIT_LIST_LENGTH = 5


def rule_score_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recommend 10 safe, unexpired products per shopper by urgency, discount, preferred category and risk."""
    store = Store(spark, data_dir)
    product_sales = sales.with_sales(store.products, store.purchases, as_of)
    return rules.by_rule_score(
        store.shoppers,
        product_sales,
        SafetyTagger.between(store.shoppers, store.products),
    )


def priced_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Join rule-based recommendations with dynamic prices to produce offers."""
    store = Store(spark, data_dir)
    priced_df = priced_catalog(spark, data_dir, as_of)
    recs_df = rules.by_rule_score(
        store.shoppers, priced_df, SafetyTagger.between(store.shoppers, store.products)
    )
    offers = skew_join(
        recs_df,
        priced_df.select("product_id", "name", *prices.OFFER_COLUMNS),
        "product_id",
    )
    return offers.select(
        "user_id", "rank", "product_id", "name", "score", *prices.OFFER_COLUMNS
    )


def popular_expiring(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recommend 10 safe products per shopper that expire within 30 days, ranked by popularity and urgency."""
    store = Store(spark, data_dir)
    priced_df = priced_catalog(spark, data_dir, as_of)
    tagger = SafetyTagger.between(store.shoppers, store.products)
    return rules.popular_expiring(
        store.shoppers, priced_df, build_purchase_history(store.purchases), tagger
    )


def popular_by_calendar(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Like `popular_expiring`, but weight sales higher and base urgency on days until expiry, without thresholds."""
    store = Store(spark, data_dir)
    candidates = prices.with_calendar_urgency(
        sales.with_sales(store.products, store.purchases, as_of)
    )
    history = build_purchase_history(store.purchases)
    tagger = SafetyTagger.between(store.shoppers, store.products)
    return rules.popular_expiring(
        store.shoppers, candidates, history, tagger, weights=rules.CALENDAR_WEIGHTS
    )


def recommendation_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report empty, incomplete and near-expiry cold-start recommendation lists by diet and allergy count."""
    store = Store(spark, data_dir)
    offer_df = hybrid.offer_facts(priced_catalog(spark, data_dir, as_of))
    tagger = SafetyTagger.between(store.shoppers, offer_df)
    recs_df = rules.popular_expiring(
        store.shoppers,
        offer_df,
        build_purchase_history(store.purchases),
        tagger,
        AUDIT_LIST_LENGTH,
    )
    return audit.audit_lists(
        recs_df, store.shoppers, store.purchases, offer_df, AUDIT_LIST_LENGTH
    )


def points_campaign(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Offer each shopper the three best-matching products at risk of expiring unsold."""
    return campaigns.points_campaign(Store(spark, data_dir), scratch_path(spark), as_of)


def campaign_impact(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the points campaign's coverage of at-risk inventory and its potential savings."""
    store = Store(spark, data_dir)
    risk_rated_df = campaigns.campaign_stock(store, as_of)
    offers = rules.by_points(
        store.shoppers,
        risk_rated_df,
        SafetyTagger.between(store.shoppers, risk_rated_df),
    )
    return audit.impact(materialize(offers), risk_rated_df)


def neighbour_offers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Offer each shopper near-expiry products bought by other shoppers, ranked by shopper similarity."""
    return campaigns.neighbour_offers(
        Store(spark, data_dir), scratch_path(spark), as_of
    )


def product_content_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    describe_discount: bool = False,
) -> DataFrame:
    """Build a text description and six standardized numeric features for each unexpired product."""
    return content.content_features(
        Store(spark, data_dir).products.filter(is_live(as_of)), describe_discount
    )


def product_term_weights(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute TF-IDF weights for the 100 most frequent terms in the descriptions of unexpired products."""
    features = product_content_features(spark, data_dir, as_of)
    return content.term_weights(features, Store(spark, data_dir).stop_words).drop(
        "rank"
    )


def similar_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the 10 most similar products for each unexpired product using exact search."""
    store = Store(spark, data_dir)
    return content.similar_products(store.products, store.stop_words, as_of)


def similar_products_approx(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Approximate `similar_products` by searching only the nearest product clusters."""
    store = Store(spark, data_dir)
    return content.similar_products(
        store.products, store.stop_words, as_of, exact=False
    )


def text_similar_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """For each product, find the top 10 unexpired products by text similarity."""
    store = Store(spark, data_dir)
    return content.similar_by_wording(store.products, store.stop_words, as_of)


def content_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the 10 most similar products for each unexpired product, reranked with an urgency boost."""
    return content.urgent_first(
        similar_products(spark, data_dir, as_of), priced_catalog(spark, data_dir, as_of)
    )


def content_by_calendar(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Like `content_recommendations`, but ignore sales and boost scores by up to 50% based on days until expiry."""
    products = Store(spark, data_dir).products.withColumn(
        "days_until_expiry", days_until_expiry(as_of)
    )
    urgency_df = prices.with_calendar_urgency(products, peak=hybrid.URGENCY_BOOST)
    return content.urgent_first(similar_products(spark, data_dir, as_of), urgency_df)


def collaborative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return 50 latent factors for each shopper and product with purchase history."""
    return models.publish_tastes(Store(spark, data_dir), scratch_path(spark))


def collaborative_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recommend 10 safe, unexpired products each buyer has not purchased, by urgency-boosted latent factor score."""
    store = Store(spark, data_dir)
    history = hybrid.written_history(store.purchases)
    model, offer_df = run_concurrently(
        spark,
        lambda: collaborative.TasteModel.fit(history),
        lambda: hybrid.offer_facts(priced_catalog(spark, data_dir, as_of)),
    )
    return collaborative.by_taste(model, store.shoppers, offer_df, history)


def hybrid_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, count: int = 10
) -> DataFrame:
    """Recommend safe products to each shopper by combining collaborative, content-based and urgency scores.

    Cold-start shoppers fall back to popular near-expiry products.
    """
    return campaigns.recommend(
        Store(spark, data_dir), scratch_path(spark), as_of, count
    )


def priced_hybrid_offers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    count: int = hybrid.LIST_LENGTH,
    models: str | None = None,
    user_ids: Sequence[str] | None = None,
    blend: hybrid.Blend = hybrid.Blend(),
) -> DataFrame:
    """Return hybrid recommendations with product details and dynamic prices, optionally limited to `user_ids`."""
    store = Store(spark, data_dir)
    return campaigns.recommend(
        store, scratch_path(spark), as_of, count, models, user_ids, blend, priced=True
    )


def hybrid_recommendation_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report empty, incomplete and near-expiry hybrid lists, plus coverage and dead-stock share per diet."""

    def build_audit() -> DataFrame:
        store = Store(spark, data_dir)
        recs_df = hybrid_recommendations(spark, data_dir, as_of)
        priced_df = priced_catalog(spark, data_dir, as_of)
        return audit.with_rates(
            audit.audit_lists(
                recs_df, store.shoppers, store.purchases, priced_df, AUDIT_LIST_LENGTH
            )
        )

    return materialize_step(spark, build_audit)


def personalized_plan(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Generate five offers for each of the 10 most active shoppers."""
    return campaigns.personalized_plan(
        Store(spark, data_dir), scratch_path(spark), as_of
    )


def snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rebuild the serving snapshot (thresholds, risk flags and both models) and return its summary."""
    return models.refresh_snapshot(Store(spark, data_dir), scratch_path(spark), as_of)
