"""Parse JSON profiles. Malformed documents and fields of the wrong type never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.functions.json_members import (
    as_array,
    as_boolean,
    as_int,
    as_string,
    parse_object,
)
from rosterspan.sources.files import read_documents

# Maps each profile field to the parser for its type.
PROFILE_FIELDS = {
    "first_name": as_string,
    "last_name": as_string,
    "likes_cuisine": as_boolean,
    "displays": as_int,
}


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read and parse the profiles under ``root``, each named ``profile-<URL-encoded id>.json``."""
    person_id = F.url_decode(
        F.regexp_extract("path", r"(?:profile-)?([^/]*?)(\.json)?$", 1)
    )
    return parse_profiles(
        read_documents(spark, root).withColumns(
            {"person_id": person_id, "profile": F.col("text")}
        )
    )


def parse_profiles(people: DataFrame) -> DataFrame:
    """Parse each ``profile`` into a ``readable`` flag and typed columns; missing or mistyped fields are null."""
    return people.withColumn(
        "members", parse_object("profile", list(PROFILE_FIELDS))
    ).select(
        "person_id",
        F.isnotnull("members").alias("readable"),
        *(
            parser(F.col("members")[name]).alias(name)
            for name, parser in PROFILE_FIELDS.items()
        ),
    )


def render_messages(profiles: DataFrame) -> DataFrame:
    """Render a message for each person, or null if either name or the display count is missing."""
    message = F.concat(
        "first_name",
        F.lit(" "),
        "last_name",
        F.when(F.col("likes_cuisine"), " likes").otherwise(" doesn't like"),
        F.lit(" Chinese food and uses "),
        (F.col("displays").cast("long") + 1).cast("string"),
        F.lit(" displays for coding."),
    )
    return profiles.select("person_id", message.alias("message"))


def grade_answers(people: DataFrame) -> DataFrame:
    """Grade each answer, skipping profiles that lack a question or an expected answer."""
    quiz = F.col("quiz")
    respondents = (
        people.withColumn(
            "quiz", parse_object("profile", ["question", "expected", "answers"])
        )
        .withColumns({name: as_string(quiz[name]) for name in ("question", "expected")})
        .withColumn(
            "answers",
            F.when(
                F.isnotnull("question") & F.isnotnull("expected"),
                as_array(quiz["answers"]),
            ),
        )
    )
    answer = as_string(F.col("element"))
    verdict = F.when(answer == F.col("expected"), "your answer is correct").otherwise(
        "your answer is incorrect"
    )
    return respondents.select(
        "*", F.posexplode("answers").alias("position", "element")
    ).select(
        "person_id",
        F.expr("position + 1 AS attempt"),
        "question",
        answer.alias("answer"),
        verdict.alias("verdict"),
    )
