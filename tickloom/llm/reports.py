"""Reports that run each operator over a full corpus table with production settings.

A corpus folder contains `documents.parquet`, `embeddings.parquet` and `conversations.parquet`.
Reports have one row per input item and store digests instead of raw text, so runs are cheap to
compare and reports do not leak the personal data or secrets they detect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickloom.functions.payloads import with_columns_no_pushdown
from tickloom.llm import stages
from tickloom.llm.backoff import backoff_scores
from tickloom.llm.chat import ChatTemplate, expand_replies, extract_loss_text
from tickloom.llm.embedding_dedup import cluster_embeddings
from tickloom.llm.fertility import evaluate_quality
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import plan_mix
from tickloom.llm.personal_data import BASE_RULES, find_personal_data_spans
from tickloom.llm.secret_scan import scan_secrets
from tickloom.llm.simhash import simhash_groups
from tickloom.session import configure, materialize_as_table
from tickloom.sources.dataset import repartition_if_small


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a full Parquet table from a corpus folder."""
    path = f"{str(folder).rstrip('/')}/{table}.parquet"
    return repartition_if_small(configure(spark).read.parquet(path), path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, tokenizer fertility and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fertility_cols = [
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
        "relative_entropy",
    ]
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *fertility_cols,
        "rejected_by",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's candidate and detected secrets, using `source` as the file path."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    scanned = scan_secrets(
        docs, stages.build_secret_forest(spark, folder), path="source"
    )
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return scanned.select(
        "doc_id",
        _array_length(col("findings")).alias("n_candidates"),
        _array_length(secrets).alias("n_secrets"),
        zeroifnull(array_max("findings.score")).alias("max_score"),
        _format_spans(secrets, "start", "end").alias("spans"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum doc_id of its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""
    docs = read_table(spark, folder, "documents")
    doc_spans = docs.select("doc_id", find_personal_data_spans("text").alias("spans"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's cell, calibrated sampling probability and whether it was sampled."""
    profiles = materialize_as_table(
        stages.build_mixing_profiles(read_table(spark, folder, "documents")), "profiles"
    )
    mix_plan = plan_mix(profiles, stages.MIX_TARGETS, stages.MIX_BUDGET_SHARE)
    return mix_plan.select(
        *profiles.columns,
        col("rate").alias("probability"),
        (col("copies") > 0).alias("kept"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license mentions and the labels of matching license templates."""
    starts = col("mentions.start")
    labels = col("mentions.label")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _array_length(starts).alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        array_join(sort_array(array_distinct(labels)), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's leave-one-out trigram score and word counts by backoff order."""
    scores = backoff_scores(read_table(spark, folder, "documents"), order=3)
    count_cols = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    ngram_counts = {
        name: col("n_by_order")[order] for order, name in enumerate(count_cols)
    }
    return scores.withColumns(ngram_counts).drop("n_by_order")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    tokenized = stages.tokenize(spark, read_table(spark, folder, "documents"), folder)
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's cluster and same-label links at a 0.93 cosine similarity threshold."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations as training examples, then parse their turns and loss text back out.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` are computed over the unescaped text selected by all loss masks, in order.
    """
    examples = expand_replies(turns, template, keep_unanswered=True)
    parsed_turns = when(col("is_last"), template.parse(col("text")))
    examples = with_columns_no_pushdown(
        examples, turns=parsed_turns, trained=extract_loss_text(template)
    )
    serialized_turns = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    replies = sort_array(collect_list(struct("n_turns", "trained")))["trained"]
    conversations = examples.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        array_join(replies, "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _array_length(items: Column) -> Column:
    return size(items).cast("long")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields separated by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
