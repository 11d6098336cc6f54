"""Pipeline stages that turn raw documents into training tokens, with their production settings.

Each stage takes (spark, docs, folder), where `folder` is the source corpus directory. All stages
except the last preserve the input columns, including any extra ones. See the individual operators
for how null values, very long texts and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size, struct

from tickloom.llm.bpe import BytePairCodec
from tickloom.llm.fertility import drop_low_quality
from tickloom.llm.mixing import Temperature, plan_mix, vocabulary_topic, word_count
from tickloom.llm.secret_examples import generate_synthetic_findings
from tickloom.llm.secret_scan import SecretForest, redact_secrets, train_secret_forest
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.vocabularies import vocabulary_path
from tickloom.session import configure
from tickloom.sources.folders import has_data

FINDINGS_FILE = "secret_findings.parquet"
TOKENIZER_FILE = "word_bpe_49k.json"
# Downsample dominant sources, languages and topics in favour of rare ones, without replacement.
MIX_TARGETS = {
    "topic": Temperature(0.7),
    "lang": Temperature(0.7),
    "source": Temperature(0.7),
}
MIX_BUDGET_SHARE = 0.6


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or tokenizes poorly."""
    configure(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id per SimHash group, using 3-word shingles and Hamming radius 3."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret with `[SECRET]` and update `n_chars`, keeping all documents."""
    return redact_secrets(
        docs, build_secret_forest(spark, folder), path="source"
    ).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents without replacement so that their word counts match `MIX_TARGETS`."""
    configure(spark)
    profiles = build_mixing_profiles(docs, struct("*").alias("document"))
    mix_plan = plan_mix(profiles, MIX_TARGETS, MIX_BUDGET_SHARE)
    return mix_plan.filter(col("copies") > 0).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return (doc_id, lang, source, token_ids, n_tokens, decoded_sha256); null text has no tokens."""
    codec = BytePairCodec(configure(spark), vocabulary_path(TOKENIZER_FILE))
    encoded_df = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def build_secret_forest(spark: SparkSession, folder: str) -> SecretForest:
    """Train a forest on synthetic findings plus the corpus's `FINDINGS_FILE`, if present.

    That table holds triaged (value, before, after, path, is_secret); other columns are ignored.
    """
    findings = generate_synthetic_findings(configure(spark))
    if has_data(spark, path := f"{str(folder).rstrip('/')}/{FINDINGS_FILE}"):
        findings = findings.union(spark.read.parquet(path).select(findings.columns))
    return train_secret_forest(findings)


def build_mixing_profiles(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select the per-document attributes needed for mixing, plus `extra_cols`."""
    topic = vocabulary_topic("text").alias("topic")
    n_tokens = word_count("text").alias("n_tokens")
    return docs.select("doc_id", "source", "lang", topic, n_tokens, *extra_cols)
