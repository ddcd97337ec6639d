"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage reads the output of the previous one. All but the last preserve their input columns, including arbitrary
extra columns. In every stage, texts are never truncated, a null id, language, source or length is passed through like
any other value, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.llm import quality
from rosterspan.llm.jaccard.join import drop_near_duplicates
from rosterspan.llm.mixing.mix import Targets, apply_mixture, plan_mixture
from rosterspan.llm.pii.sanitise import sanitise
from rosterspan.llm.queries import ENCODING_VOCABULARY, read_domains, read_table
from rosterspan.llm.tokens import bpe
from rosterspan.llm.tokens.vocabularies import load_tokenizer
from rosterspan.session import build_session
from rosterspan.storage import list_names, create_scratch_folder, scratch_scope

# Junk is filtered out before mixing. Keep a small share of toxic text so that a model learns to recognise it.
TRAINING_MIX = Targets({"prose": 0.99, "toxic": 0.01})


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return quality.filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and the terms that reveal it, and update ``n_chars`` for modified texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same replacements.
    """
    sanitised_df = sanitise(
        docs.select(F.struct("*").dropFields("text").alias("row"), "text")
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return sanitised_df.select(*(row[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to reach the target token share of each domain and source.

    Null and empty texts have zero weight and are sampled at their source's rate. Duplicates get the same result.
    """
    return apply_mixture(
        docs, plan_mixture(docs, read_domains(spark, sf_dir), TRAINING_MIX)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return id, language, source and token ids per row, keeping duplicates. Null and empty texts have no tokens."""
    encoded_df = bpe.encode(
        docs,
        load_tokenizer(ENCODING_VOCABULARY),
        ["doc_id", "lang", "source"],
        with_offsets=False,
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, using the ``labels`` table there for mixing.

    Each stage writes Parquet to ``<stage>/attempt-<n>`` under ``output`` or a scratch directory, and the next stage
    reads it from there. Rerunning with the same ``output`` skips completed stages.
    """
    docs, output = read_table(spark, sf_dir), output or create_scratch_folder(
        spark, "corpus"
    )
    for name, stage_func in STAGES:
        attempt_paths = [
            f"{output}/{name}/{attempt}"
            for attempt in list_names(spark, f"{output}/{name}")
        ]
        result_path = next(
            (path for path in attempt_paths if "_SUCCESS" in list_names(spark, path)),
            None,
        )
        if result_path is None:
            result_path = f"{output}/{name}/attempt-{len(attempt_paths)}"
            with scratch_scope(spark):
                stage_func(spark, docs, sf_dir).write.parquet(result_path)
        docs = spark.read.parquet(result_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.source, options.output)
