import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterspan.llm.queries import ENCODING_VOCABULARY
from rosterspan.llm.tokens.vocabularies import load_tokenizer
from rosterspan.storage import stage
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def write_tables(spark, data_dir, rows, labels):
    docs = create_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), "spans": F.lit("extra")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return output rows by stage for a corpus with a test case for each stage. The email address is synthetic."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (i, generate_text(rng, 90) + " rude insult" * (i % 5 == 4), "en", "web")
        for i in range(400)
    ]
    rows += [
        (500, generate_text(rng, 90).replace(" ", " | ")),
        (501, rows[1][1]),
        (502, rows[2][1] + " and more"),
    ]
    rows += [
        (503, f"{generate_text(rng, 90)} kim@mail.example", "en", "web"),
        *make_edge_case_rows(),
    ]
    docs = write_tables(
        spark, data_dir, rows, [(i, 1, int(i % 5 == 4)) for i in range(200)]
    )
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_quality_rules_drop_only_low_quality_documents(outputs):
    assert ids(outputs["quality_rules"]) == {
        *range(400),
        501,
        502,
        503,
        9006,
        9008,
        None,
    }


def test_deduplication_keeps_one_document_per_group(outputs):
    deduplicated = outputs["near_duplicates"]
    assert ids(outputs["quality_rules"]) - ids(deduplicated) == {501, 502}
    assert len({row.text for row in deduplicated}) == len(deduplicated)


def test_redaction_changes_only_documents_with_pii(outputs):
    [redacted] = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert len(outputs["personal_data"]) == len(outputs["near_duplicates"])
    assert (
        redacted.doc_id == 503
        and redacted.text.endswith(" [EMAIL]")
        and redacted.n_chars == len(redacted.text)
    )


def test_mixing_downsamples_labelled_and_unlabelled_toxic_documents(outputs):
    toxic_ids = set(range(4, 400, 5))
    assert ids(outputs["mixing"]) >= set(range(400)) - toxic_ids
    assert len(ids(outputs["mixing"]) & toxic_ids) < 20


def test_token_ids_decode_to_mixing_output(outputs):
    tokenizer = load_tokenizer(ENCODING_VOCABULARY)
    decoded = [tokenizer.decode(row.ids) for row in outputs["bpe_encoding"]]
    assert sorted(decoded) == sorted(row.text for row in outputs["mixing"])


@pytest.mark.parametrize(
    "name, n_kept",
    [
        ("quality_rules", 6),
        ("near_duplicates", 11),
        ("personal_data", 14),
        ("mixing", 14),
        ("bpe_encoding", 14),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, n_kept):
    docs = write_tables(
        spark,
        tmp_path,
        make_edge_case_rows(),
        [(9006, 1, 0), (9006, 1, 0), (None, 1, 1), (9001, None, None)],
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect())
        == n_kept
    )


def test_empty_corpus_yields_no_tokens_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").count() == 0
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        "ids" in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").columns
    )
