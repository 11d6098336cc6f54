"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import stages
from tickloom.llm.reports import read_table
from tickloom.session import build_session, materialize_as_table

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("simhash_near_dedup", stages.deduplicate),
    ("secret_scan", stages.remove_secrets),
    ("source_mix", stages.mix_sources),
    ("bpe_tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return token ids for the retained documents.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back by
    the next stage, so losing an executor only requires recomputing part of one stage.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, sf_dir), name)
    return docs_df


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder to write the token ids to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
