"""Redirect-aware URL filtering: blocking a URL also blocks its aliases.

Redirects and canonical links form the edges of a URL graph, and each connected component holds the aliases of one
page. A rule that matches a URL directly always takes precedence. A URL with no matching rule is blocked if at least
one alias is blocked by a rule and none is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    least,
    left,
    lit,
    raise_error,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from larder.llm.addresses import (
    canonicalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    extract_normalized_host,
)
from larder.llm.bloom import bloom_left_join
from larder.llm.components import connected_components, relabel
from larder.llm.corpus import unique_column_name
from larder.llm.staging import staged
from larder.operators.joins import skew_join
from larder.session import single_row_df
from larder.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (action, host, path). Read long blocklists from a table instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return single_row_df(spark).select(
        inline(rows.cast("array<struct<action: string, host: string, path: string>>"))
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate actions and deduplicate rules by host and path. On conflict, allow takes precedence."""
    action = when(col("action").isin(ALLOW, BLOCK), col("action")).otherwise(
        raise_error(f"a rule's action must be {ALLOW} or {BLOCK}")
    )
    rules_with_host = rules.filter(col("host") != "")
    host = extract_host(concat(lit("://"), "host"))
    grouped_rules = rules_with_host.groupBy(
        host.alias("domain"), coalesce("path", lit("")).alias("prefix")
    )
    return materialize(grouped_rules.agg(F.min(action).alias("action")))


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` for each matched `host` and `path`. Ties resolve to allow.

    Both joins are equi-joins: each path is truncated to every prefix length in its domain's rules, so the cost
    per URL is bounded by the URL's length, even for a domain with a million rules.
    """
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(_MAX_LABELS)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = transform("lengths", lambda length: left(col("path"), length))
    candidates = skew_join(
        host_paths.withColumn("domain", explode(domains)), prefix_lengths, "domain"
    ).select(
        "host", "path", "domain", explode(array_distinct(prefixes)).alias("prefix")
    )
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-F.length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    matches = skew_join(candidates, rules, ["domain", "prefix"])
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.action")
    )


def _expand_url_variants(urls: DataFrame) -> DataFrame:
    """Return each URL's canonical form with both the raw and normalized variants of its `host` and `path`."""
    url = col("url")
    raw = struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
    normalized = struct(
        extract_normalized_host(url).alias("host"),
        regexp_replace(extract_path(url), r"\A\z", "/").alias("path"),
    )
    canonical_urls = urls.withColumn("alias_group", canonicalize_url(url))
    return canonical_urls.select(
        "alias_group", inline(array_distinct(array(raw, normalized)))
    ).distinct()


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply URL rules and return one row per page: page_id, host, path, rule, verdict, alias_group and blocked_as.

    `pages` needs `page_id`, `url` and `html`; other columns are ignored. `rules` needs `action`, `host` and `path`.
    A rule matches by path prefix on its host and all subdomains. `redirects` optionally adds a crawler's `url` and
    `target` pairs. `blocked_as` is the block rule inherited from an alias when no rule matches the page directly.

    A URL that is null or lacks `://` has an empty host and path, no aliases, and is allowed. Null HTML has no links.
    Duplicate rows get the same verdict, and empty input yields an empty result.
    """
    url = col("url")
    with staged(pages.sparkSession) as persist_result:
        page_links = materialize(
            pages.select(
                "page_id", "url", extract_alias_links(col("html"), url).alias("targets")
            )
        )
        edges, urls = page_links.select(
            "url", explode("targets").alias("target")
        ), page_links.select("url")
        if redirects is not None:
            edges, urls = edges.union(redirects.select("url", "target")), urls.union(
                redirects.select("url")
            )
        components = connected_components(
            edges.select(canonicalize_url(url), canonicalize_url(col("target")))
        )

        url_variants = materialize(
            _expand_url_variants(urls.union(edges.select("target")))
        )
        rule_matches = materialize(
            _match_longest_rules(
                url_variants.select("host", "path"), _validate_rules(rules)
            )
        )
        group_rules = (
            relabel(
                skew_join(url_variants, rule_matches, ["host", "path"]),
                "alias_group",
                components,
            )
            .groupBy("alias_group")
            .agg(
                when(bool_and(col("action") == BLOCK), F.min("rule")).alias(
                    "blocked_as"
                )
            )
        )
        url_parts = {
            "host": extract_host(url),
            "path": extract_path(url),
            "alias_group": canonicalize_url(url),
        }
        page_groups = relabel(
            page_links.withColumns(url_parts).drop("url", "targets"),
            "alias_group",
            components,
        )
        result = skew_join(
            skew_join(page_groups, rule_matches, ["host", "path"], "left"),
            group_rules,
            "alias_group",
            "left",
        )
        inherited_rule = when(col("rule").isNull(), col("blocked_as"))
        verdict = coalesce(
            "action", when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
        )
        result = result.withColumns({"verdict": verdict, "blocked_as": inherited_rule})
        return persist_result(
            result.select(
                "page_id",
                "host",
                "path",
                "rule",
                "verdict",
                "alias_group",
                "blocked_as",
            )
        )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the pages that `filter_urls` allows, preserving all columns regardless of their names.

    Verdicts are joined on URL, so pages need no ID, duplicate rows get the same result and null URLs are kept.
    Only potentially blocked pages are shuffled. Empty input yields an empty result.
    """
    with staged(pages.sparkSession) as persist_result:
        verdicts = filter_urls(
            pages.select(col("url").alias("page_id"), "url", "html"), rules, redirects
        )
        blocked = persist_result(
            verdicts.filter(col("verdict") == BLOCK)
            .select("page_id", "verdict")
            .distinct()
        )
    verdict_col = unique_column_name(pages, "verdict")
    return (
        bloom_left_join(pages, col("url"), blocked, verdict_col)
        .filter(col(verdict_col).isNull())
        .drop(verdict_col)
    )
