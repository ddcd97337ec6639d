"""Information-theoretic sanitisation (Sanchez and Batet, "C-sanitized: a privacy model for document redaction", 2016).

Masking an address is not enough if the surrounding words are unique to it. An entity c has information content
IC(c) = -log p(c), of which a term t discloses the pointwise mutual information PMI(c; t) = log p(c | t) - log p(c).
Probabilities are estimated from document frequencies. A term that discloses at least IC(c) / alpha is generalised, or
redacted if its generalisation also reaches that threshold.
"""

import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.batches import (
    hash_items,
    hash_strings,
    run_bounds,
    slice_batches,
    split_words,
)
from rosterspan.llm.cluster import Batches, map_batches, release_shuffles
from rosterspan.llm.expressions import collection_lit, text_hash, clean_text
from rosterspan.llm.frequent import collect_most_frequent
from rosterspan.llm.pii.spans import (
    IDENTIFIER_PREFILTER_PATTERN,
    STEM_CHARS,
    Span,
    find_entities,
    find_terms,
    generalised,
    replace_spans,
)
from rosterspan.operators.groups import join_groups
from rosterspan.shipping import ship_package
from rosterspan.storage import stage

REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_TERM_SLICE_BYTES = 8 << 20
_MAX_BROADCAST_TERMS = 200_000


class RedactionPolicy(NamedTuple):
    """Settings for which entities to protect and how aggressively to redact related terms.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are always protected, as are exact
    matches of ``names``. An ``alpha`` of 1 masks only terms that never occur without a given entity; larger values
    mask more. A term must co-occur with the entity, at any position, in at least ``min_support`` distinct texts. The
    default of 1 is conservative, since a word that appears only with a phone number may be its owner's name. Higher
    values avoid masking words that are merely rare.
    """

    alpha: float = 1.1
    min_support: int = 1
    names: tuple[str, ...] = ()


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Sanitise the ``text`` of each row and add a ``spans`` column listing the replaced ranges of the original text.

    Each span has a ``kind`` (email, ip, card, phone, name or term), a ``start`` and an exclusive ``end`` in code
    points, and a ``replacement``. Spans are sorted by start, then by kind in the order above. Every occurrence of a
    revealing term is masked in texts that mention its entity. Texts with no entities, including null and empty texts,
    are returned unchanged with no spans. Duplicate rows count as separate documents, and texts are scanned in full
    regardless of length. Other columns pass through, but an existing ``spans`` column is overwritten. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    mentions = stage(find_mentions(docs, policy), "entity-mentions")
    candidates = _candidates(
        docs,
        mentions,
        _deduplicate_by_text_set(_get_entity_occurrences(mentions, policy)),
        policy,
    )
    revealing_terms = _find_revealing_terms(candidates, policy).select(
        "entity", "term_hash"
    )
    terms_to_mask = stage(
        join_groups(candidates, revealing_terms, ["entity", "term_hash"], "left_semi")
        .groupBy("text_hash")
        .agg(F.collect_set("term_hash").alias("hidden")),
        "revealing-terms",
    )
    release_shuffles(spark)

    ship_package(spark)
    redact_udf = F.udf(
        partial(_redact_text, names=policy.names),
        f"struct<text: string, spans: {_SPANS_SCHEMA}>",
        useArrow=True,
    )
    candidate_docs = docs.where(_may_contain_pii(policy)).select(
        F.struct("*").alias("row"), text_hash()
    )
    redacted_docs = (
        join_groups(candidate_docs, terms_to_mask, ["text_hash"], "left")
        .withColumn("edit", redact_udf(clean_text("row.text"), "hidden"))
        .withColumn(
            "row", F.col("row").withField("text", F.coalesce("edit.text", "row.text"))
        )
        .select(F.col("row").withField("spans", F.col("edit.spans")).alias("row"))
    )
    unchanged_docs = docs.where(~_may_contain_pii(policy)).withColumn(
        "spans", F.array().cast(_SPANS_SCHEMA)
    )
    return unchanged_docs.union(redacted_docs.select("row.*"))


def find_mentions(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return one row per document containing ``entities``, with its distinct ``terms`` and their generalisations.

    Both columns are hashed to keep plaintext PII out of the intermediate tables.
    """
    candidate_docs = docs.where(_may_contain_pii(policy)).select(
        text_hash(), clean_text().alias("text")
    )
    return map_batches(
        candidate_docs,
        _mentions,
        "text_hash long, entities array<long>, terms array<long>",
        policy=policy,
    )


def find_disclosures(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the threshold, with ``information`` and ``pmi`` in bits."""
    revealing_terms = _find_revealing_terms(
        _candidates(docs, mentions, _get_entity_occurrences(mentions, policy), policy),
        policy,
    )
    term_lookup = (
        _compute_document_frequencies(docs).select("term_hash", "term").distinct()
    )
    return join_groups(revealing_terms, term_lookup, ["term_hash"]).select(
        "entity", "term", "information", "pmi"
    )


def _may_contain_pii(policy: RedactionPolicy) -> Column:
    """Build a cheap prefilter that lets most texts skip the Python UDF and the join."""
    text = clean_text()
    has_name = F.exists(
        collection_lit(list(policy.names), "array<string>"),
        lambda name: text.contains(name),
    )
    return (
        text.rlike(IDENTIFIER_PREFILTER_PATTERN) | has_name
        if policy.names
        else text.rlike(IDENTIFIER_PREFILTER_PATTERN)
    )


def _get_entity_occurrences(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per ``entity`` and text, dropping entities found in fewer than ``min_support`` distinct texts."""
    exploded_mentions = mentions.select(
        "text_hash", F.explode("entities").alias("entity")
    )
    occurrences = exploded_mentions.groupBy("entity", "text_hash").agg(
        F.count("*").alias("n_copies")
    )
    entity_stats = occurrences.groupBy("entity").agg(
        F.sum("n_copies").alias("n_entity"),
        F.count("*").alias("support"),
        F.bit_xor("text_hash").alias("texts_hash"),
    )
    return join_groups(
        occurrences,
        entity_stats.where(F.col("support") >= policy.min_support),
        ["entity"],
    )


def _deduplicate_by_text_set(occurrences: DataFrame) -> DataFrame:
    """Deduplicate entities that occur in exactly the same texts.

    They have the same revealing terms, so a long list of addresses can be processed as a single entity.
    """
    return occurrences.withColumn("entity", F.col("texts_hash")).distinct()


def _candidates(
    docs: DataFrame,
    mentions: DataFrame,
    occurrences: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Pair each entity occurrence with the terms in its text that could reach the disclosure threshold.

    A term is pruned if it is too common to reveal the entity even if it appeared in all of that entity's texts. The
    most frequent terms are pruned by a broadcast join before the pairs are shuffled, and the rest by a regular join.
    """
    spark = docs.sparkSession
    term_counts = stage(
        _compute_document_frequencies(docs)
        .groupBy("term_hash")
        .agg(F.sum("n_term").alias("n_term")),
        "term-counts",
    )
    release_shuffles(spark)
    frequent_terms = spark.createDataFrame(
        collect_most_frequent(term_counts, "n_term", _MAX_BROADCAST_TERMS),
        term_counts.schema,
    )
    may_reveal = _is_revealing(_pmi(F.least("n_entity", "n_term")), policy)
    terms_by_text = mentions.select("text_hash", "terms").dropDuplicates(["text_hash"])
    entity_term_pairs = (
        join_groups(terms_by_text, occurrences, ["text_hash"])
        .select(
            "text_hash",
            "n_copies",
            "entity",
            "n_entity",
            F.explode("terms").alias("term_hash"),
        )
        .withColumn("information", F.log2(F.lit(docs.count()) / F.col("n_entity")))
        .join(F.broadcast(frequent_terms), "term_hash", "left")
        .where(F.isnull("n_term") | may_reveal)
        .drop("n_term")
    )
    candidates = stage(
        join_groups(entity_term_pairs, term_counts, ["term_hash"]).where(may_reveal),
        "candidate-terms",
    )
    release_shuffles(spark)
    return candidates


def _find_revealing_terms(candidates: DataFrame, policy: RedactionPolicy) -> DataFrame:
    return (
        candidates.groupBy("entity", "information", "term_hash", "n_term")
        .agg(_pmi(F.sum("n_copies")).alias("pmi"), F.count("*").alias("support"))
        .where(
            (F.col("support") >= policy.min_support)
            & _is_revealing(F.col("pmi"), policy)
        )
    )


def _pmi(n_cooccurrences: Column) -> Column:
    return F.col("information") + F.log2(n_cooccurrences / F.col("n_term"))


def _is_revealing(pmi: Column, policy: RedactionPolicy) -> Column:
    return (pmi > 0) & (pmi >= F.col("information") / policy.alpha)


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    texts = docs.select(clean_text().alias("text"))
    return map_batches(texts, _count_terms, "term string, term_hash long, n_term long")


def _mentions(batches: Batches, policy: RedactionPolicy) -> Batches:
    schema = pa.schema(
        {
            "text_hash": pa.int64(),
            "entities": pa.list_(pa.int64()),
            "terms": pa.list_(pa.int64()),
        }
    )
    for batch in slice_batches(batches):
        mentions = []
        for row in batch.to_pylist():
            if entities := {
                entity for _, entity in find_entities(row["text"], policy.names)
            }:
                # Include words that overlap an entity, for consistency with the corpus document frequencies.
                terms = {term for term, _, _ in find_terms(row["text"], [])}
                terms |= set(map(generalised, terms))
                mentions.append(
                    {
                        "text_hash": row["text_hash"],
                        "entities": _hash_values(entities),
                        "terms": _hash_values(terms),
                    }
                )
        yield pa.RecordBatch.from_pylist(mentions, schema)


def _hash_values(strings: Iterable[str]) -> list[int]:
    return hash_items(map(str.encode, strings)).tolist()


def _count_terms(batches: Batches) -> Batches:
    """Yield the document frequency of each term and generalisation, per batch slice."""
    for batch in slice_batches(batches, _TERM_SLICE_BYTES):
        words = split_words(batch["text"])
        terms = pc.ascii_trim(words.distinct, string.punctuation)
        generalisations = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, STEM_CHARS), "*", ""
        )
        for encoded in (terms.dictionary_encode(), generalisations.dictionary_encode()):
            term_row_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.codes] << 32
                | words.rows
            )
            doc_frequencies = np.bincount(
                term_row_keys[run_bounds(term_row_keys)[:-1]] >> 32
            )
            hashes = hash_strings(encoded.dictionary)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "term_hash": hashes,
                    "n_term": doc_frequencies,
                }
            )


def _redact_text(
    text: str, hidden: list[int] | None, names: tuple[str, ...]
) -> tuple[str | None, list[Span]]:
    """Return the sanitised text (``None`` if unchanged) and the replaced spans."""
    spans = [span for span, _ in find_entities(text, names)]
    if hidden is not None:
        hidden, terms = set(hidden), list(find_terms(text, spans))
        spans += [
            Span(
                "term",
                start,
                end,
                (
                    generalised(term)
                    if hidden.isdisjoint(_hash_values([generalised(term)]))
                    else REDACTION_PLACEHOLDER
                ),
            )
            for (term, start, end), term_hash in zip(
                terms, _hash_values(term for term, _, _ in terms)
            )
            if term_hash in hidden
        ]
    spans.sort(key=lambda span: span.start)
    return replace_spans(text, spans) if spans else None, spans
