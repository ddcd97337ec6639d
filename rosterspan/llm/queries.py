"""Queries that run the text operators on full tables with default settings and return per-document summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.functions.columns import case_when
from rosterspan.llm import quality, sharding
from rosterspan.llm.expressions import clean_text
from rosterspan.llm.jaccard.join import find_similarity_groups
from rosterspan.llm.mixing.mix import Targets, plan_mixture
from rosterspan.llm.ngram_lm import model
from rosterspan.llm.pii.sanitise import sanitise
from rosterspan.llm.tokens import bpe
from rosterspan.llm.tokens.counts import count_tokens
from rosterspan.llm.tokens.vocabularies import load_tokenizer

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
RAW_CORPUS_MIX = Targets({"prose": 0.93, "junk": 0.05, "toxic": 0.02})


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labelled document to ``junk``, ``toxic`` or ``prose``, or to null if its labels are inconclusive."""
    quality_label = F.col("quality")
    toxic_label = F.col("toxic")
    cases = {
        "junk": quality_label == 0,
        "toxic": toxic_label == 1,
        "prose": (quality_label == 1) & (toxic_label == 0),
    }
    return read_table(spark, data_dir, "labels").select(
        "doc_id", case_when(cases).alias("domain")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its redacted spans, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return sanitise(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return find_similarity_groups(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, data_dir), load_tokenizer(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def mixing_rates(
    spark: SparkSession, data_dir: str, targets: Targets = RAW_CORPUS_MIX
) -> DataFrame:
    """Return each document's domain probabilities, fitted sampling rate and number of copies in the mixed corpus."""
    plan = plan_mixture(
        read_table(spark, data_dir), read_domains(spark, data_dir), targets
    ).plan
    posteriors = (
        F.col("posteriors")[index].alias(f"p_{domain}")
        for index, domain in enumerate(targets.domains)
    )
    return plan.select(
        "doc_id", "source", "n_rows", "n_tokens", *posteriors, "rate", "n_copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and which adaptive thresholds it violates."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    violations = F.concat_ws(",", "violations").alias("violations")
    return quality.assess_quality(read_table(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", violations
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Train a model with one of ``n_folds`` folds held out, then score all documents. Null IDs belong to no fold."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == 0
    trained_model = model.train(docs.where(~is_held_out))
    return model.score(docs, trained_model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(trained_model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded bytes."""
    tokenizer = load_tokenizer(ENCODING_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(",", F.col("ids").cast("array<string>")), 256
            ),
            "covered_chars": F.coalesce(
                F.try_element_at("ends", F.lit(-1)), F.lit(0)
            ).cast("long"),
        }
    )
    decoded = bpe.decode(
        encoded, tokenizer, keep=["doc_id", "n_tokens", "ids_sha256", "covered_chars"]
    )
    digest = F.sha2("bytes", 256).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", digest, "covered_chars")


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    ``grown_shard`` is null because shards are balanced by byte size, so adding one would move rows across all shards.
    """
    columns = ["doc_id", F.crc32(clean_text()).alias("text_crc32")]
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignments = sharding.assign_shards(read_table(spark, data_dir), n_shards, columns)
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
