"""A corpus of texts, each labelled with a collection, a track and a bucket.

Texts are compared by SHA-256 digest, so a 32-byte hash per document is shuffled instead of the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.sources.files import read_documents

LABELS = ("collection", "track", "bucket")

_PATH_PATTERN = r"(?s)^(?:(.*)/)?([^/]+)/([^/]+)/[^/]+$"


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files ``<collection>/<track>/<bucket>/<name>`` under ``root``, extracting labels from their paths.

    Collections may be nested, so labels are parsed from the end of the path.
    """
    collection, track, bucket = (
        F.regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    labels = {
        "collection": collection,
        "track": track,
        "bucket": bucket.try_cast("int"),
    }
    return (
        read_documents(spark, root)
        .withColumns(labels)
        .select("path", *LABELS, "text", "bytes")
    )


def to_labelled_corpus(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels, renaming source to collection, lang to track and quality to bucket."""
    return documents.join(labels, "doc_id", "left").withColumnsRenamed(
        dict(zip(("source", "lang", "quality"), LABELS))
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Replace each ``text`` with its size in ``bytes`` and its ``digest``; both are null for a null text."""
    return documents.withColumns(
        {"bytes": F.octet_length("text").cast("long"), "digest": _digest()}
    ).drop("text")


def profile_labels(corpus: DataFrame) -> DataFrame:
    """Aggregate document counts and sizes for each combination of labels in a fingerprinted corpus."""
    return corpus.groupBy(*LABELS).agg(
        F.count("*").alias("documents"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.sum("bytes").alias("total_bytes"),
    )


def summarize_duplicates(corpus: DataFrame) -> DataFrame:
    """Summarize a fingerprinted corpus by digest: lowest ``doc_id``, copy count, label counts and a conflict flag."""
    count_cols = [f"{label}s" for label in LABELS]
    return (
        corpus.where("bytes IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(
                F.count_distinct(label).alias(count_col)
                for label, count_col in zip(LABELS, count_cols)
            ),
        )
        .select(
            "doc_id",
            "copies",
            *count_cols,
            (F.greatest(*count_cols) > 1).alias("conflict"),
        )
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each distinct text in two collections as kept, added or removed, with its copy count in each."""
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return (
        combined.where("text IS NOT NULL")
        .groupBy(_digest())
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.expr("count_if(NOT is_new) AS old_copies"),
            F.expr("count_if(is_new) AS new_copies"),
        )
        .selectExpr(
            "doc_id",
            "CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'kept' END AS change",
            "old_copies",
            "new_copies",
        )
    )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))
