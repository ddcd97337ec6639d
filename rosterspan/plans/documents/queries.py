"""Profile and corpus queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rosterspan.plans.documents import corpus, profiles
from rosterspan.sources.tables import Tables


def profile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a message for each person from the fields of their JSON profile."""
    return profiles.render_messages(
        profiles.parse_profiles(Tables(spark, data_dir)["person"])
    )


def quiz_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each submitted answer against the expected answer in the respondent's profile."""
    return profiles.grade_answers(Tables(spark, data_dir)["person"])


def corpus_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts and sizes by collection, track and bucket."""
    return corpus.profile_labels(_load_corpus(spark, data_dir))


def corpus_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by text and flag those whose duplicates have conflicting labels."""
    return corpus.summarize_duplicates(_load_corpus(spark, data_dir))


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    documents, labels = Tables(spark, data_dir).open("documents", "labels")
    return corpus.to_labelled_corpus(corpus.fingerprint_documents(documents), labels)
