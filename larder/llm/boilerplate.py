"""Line-level deduplication: a line that appears on many distinct sites is treated as boilerplate.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during partial aggregation, so
a line on a billion pages costs one small sketch per task. Estimates too close to the threshold are replaced with
exact distinct counts, which are cheap because those lines appear on few sites.

Lines are split on `\\n` and trimmed of whitespace before comparison. Blank lines are never boilerplate.
Null sites do not count towards the threshold, but their documents are still cleaned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    countDistinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.bloom import BloomFilter, bloom_left_join
from larder.llm.corpus import WHITESPACE, text_digest, unique_column_name, with_text
from larder.llm.staging import staged
from larder.operators.joins import skew_join
from larder.sources.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 12

# Trust an estimate only if it is more than this many standard errors, plus two sites, from the threshold.
_STANDARD_ERRORS = 6


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one narrow row per non-blank line. `holder` is a sort key that orders by `doc_id`, nulls last."""
    site = col(site) if isinstance(site, str) else site
    keyed = docs.select(
        text_digest().alias("digest"),
        _doc_sort_key().alias("holder"),
        when(site.isNotNull(), xxhash64(site)).alias("site"),
        "text",
    )
    exploded = keyed.select(
        "digest",
        "holder",
        "site",
        posexplode(split("text", "\n")).alias("place", "line"),
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        col("line") != ""
    )
    return trimmed.withColumn("line_hash", xxhash64("line")).drop("line")


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def _filter_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return `line_hash`, `sites`, `is_exact` and `first_holder` for lines on at least `min_sites` sites."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = 2 + math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = materialize(
        lines.groupBy("line_hash")
        .agg(
            approx_sites.alias("sites"),
            count("site").alias("uses"),
            F.min("holder").alias("first_holder"),
        )
        .filter((col("uses") >= min_sites) & (col("sites") >= min_sites - margin))
        .select(
            "line_hash",
            "first_holder",
            (col("sites") <= min_sites + margin).alias("is_exact"),
            "sites",
        )
    )
    borderline = estimates.filter("is_exact").drop("sites")
    candidates, _ = BloomFilter.of(borderline, "line_hash").split(
        lines.select("line_hash", "site"), "line_hash"
    )
    exact_counts = candidates.groupBy("line_hash").agg(
        countDistinct("site").alias("sites")
    )
    confirmed = borderline.join(
        exact_counts.filter(col("sites") >= min_sites), "line_hash"
    )
    return estimates.filter(~col("is_exact")).unionByName(confirmed)


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each boilerplate line's `line_hash` (xxhash64 of the trimmed line), `sites` count and `is_exact` flag."""
    with staged(docs.sparkSession) as persist_result:
        lines = materialize(_explode_lines(docs, site))
        return persist_result(
            _filter_frequent_lines(lines, min_sites, sketch_bits).select(
                "line_hash", "sites", "is_exact"
            )
        )


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    """Remove the lines at the given sorted positions, in linear time."""
    lower_bounds = concat(array(lit(-1)), positions)
    upper_bounds = concat(positions, array(size(lines)))
    return flatten(
        zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove boilerplate lines from `text` and record the number removed in the `count_as` column.

    With `keep_first`, a line is kept in the rows with the smallest `doc_id` that contain it, so one copy of a widely
    mirrored article is retained. Every input row is returned, and duplicate rows get the same result. Null text
    stays null, and text with all lines removed becomes empty. `n_chars` is recomputed, an existing `count_as` column
    is overwritten, and other columns are unchanged. Texts are never truncated, and only those that may contain
    boilerplate are shuffled. Empty input returns no rows.
    """
    with staged(docs.sparkSession) as persist_result:
        lines = materialize(_explode_lines(docs, site))
        matches = skew_join(
            lines,
            materialize(_filter_frequent_lines(lines, min_sites, sketch_bits)),
            "line_hash",
        )
        sorted_removals = sort_array(collect_set(struct("place", "first_holder")))
        removals = persist_result(
            matches.groupBy("digest").agg(sorted_removals.alias("cuts"))
        )

    pos_col = unique_column_name(docs, "cut_places")
    lines_col = unique_column_name(docs, "split_lines")
    to_remove = (
        F.filter(pos_col, lambda x: x["first_holder"] != _doc_sort_key())
        if keep_first
        else col(pos_col)
    )
    joined = bloom_left_join(docs, text_digest(), removals, pos_col).withColumns(
        {pos_col: coalesce(to_remove["place"], array()), lines_col: split("text", "\n")}
    )
    cleaned = when(
        size(pos_col) > 0,
        array_join(_drop_lines_at(col(lines_col), col(pos_col)), "\n"),
    )
    return (
        with_text(joined, cleaned.otherwise(col("text")))
        .withColumn(count_as, size(pos_col))
        .drop(pos_col, lines_col)
    )
