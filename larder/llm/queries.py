"""Predefined reports that each run one operator over a full table in a data directory and summarize the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from larder.llm import (
    boilerplate,
    copies,
    credentials,
    licenses,
    near_duplicates,
    packing,
    quality,
    toxicity,
    urls,
)
from larder.llm.bpe import BytePairCodec
from larder.llm.corpus import read_table, resolve_tokenizer_path
from larder.llm.pieces import split_into_pieces

# Rules for the URL report, as (action, host, path).
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)

_FOLDS = 5


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0, lit(False)
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out the labels of one fifth of the ids for evaluation."""
    return toxicity.ToxicityModel.fit(docs, labels.filter(~_is_held_out()))


def _build_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return split_into_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences, with a checksum of its token ids."""
    return packing.pack(
        _build_pieces(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    ).placements


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by `packing_plan`, with token `ids` and their pieces' `doc_ids` and `offsets`."""
    return packing.pack(_build_pieces(docs, tokenizer_dir)).sequences()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, labels and highest notice containment (0 if none)."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_with_commas(sort_array(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        _join_with_commas("labels").alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics, whether it is kept, and its anomaly score."""
    scored = quality.assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's matching rule in URL_RULES and its filter decision, falling back to its aliases."""
    return urls.filter_urls(
        read_table(spark, data_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(_join_with_commas(col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.75."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's holdout flag, toxicity score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and report the number removed from each document."""
    return boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return copies.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per rule, a digest of those spans, and all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return _join_with_commas(
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    return (
        credentials.SecretScanner.fit(docs)
        .scan(docs, with_keywords=True)
        .select(
            "doc_id",
            *(
                size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
                for kind in credentials.RULES
            ),
            sha2(format_spans(filter_secrets(*credentials.RULES)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("secrets")).alias("spans"),
        )
    )
