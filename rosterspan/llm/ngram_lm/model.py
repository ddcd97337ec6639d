"""Train the trigram model and score texts with it.

No trigrams are pruned, so the model grows with the corpus and no single machine holds all of it. Scoring shuffles
trigrams to the shards that store them, then shuffles the partial sums back for aggregation.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.llm.batches import (
    Ragged,
    group_indexes,
    pack_into_buckets,
    run_bounds,
    slice_batches,
    unpack_binary_column,
)
from rosterspan.llm.cluster import (
    Batches,
    bucket_count,
    map_batches,
    map_groups,
    release_shuffles,
)
from rosterspan.llm.expressions import clean_text
from rosterspan.llm.ngram_lm.shards import (
    ShardLayout,
    look_up,
    open_shard,
    pack_integers,
    pack_trigrams,
    unpack_integers,
    unpack_trigrams,
    write_shard,
)
from rosterspan.llm.ngram_lm.smoothing import (
    COUNT_CAP,
    Contexts,
    SmoothingStats,
    counts_of_counts,
    estimate_discounts,
    lookup_discounts,
)
from rosterspan.llm.ngram_lm.trie import ID_BITS, ID_MASK, build_trie, pack_bigram_keys
from rosterspan.llm.ngram_lm.trigrams import Lexicon, Trigrams, merge_trigram_counts
from rosterspan.llm.ngram_lm.vocabulary import (
    MAX_WORDS,
    PSEUDO_COUNT,
    RARE,
    build_vocabulary,
    count_words,
)
from rosterspan.operators.groups import join_groups
from rosterspan.storage import (
    list_names,
    qualify_path,
    read_bytes,
    create_scratch_folder,
    scratch_scope,
    stage,
    write_bytes,
)

TOKENS_PER_SHARD = 1_500_000

# Saved with the model, because its trigrams can only be located with the ``ShardLayout`` that partitioned them.
_LAYOUT_VERSION = 2
_BLOCK_BYTES = 8 << 20
_GAIN_DTYPE = np.dtype([("row", np.int64), ("gain", np.float32)])
_TRIGRAM_SCHEMA = "shard int, contexts binary, words binary, counts binary, rare binary"


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``folder`` contains one trie file per shard, the word counts and the settings."""

    folder: str
    word_counts: DataFrame
    vocabulary: Broadcast
    tokens_per_shard: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens: all words plus one end token per text."""
        return self.vocabulary.value.n_tokens


def train(
    docs: DataFrame,
    location: str | None = None,
    max_words: int = MAX_WORDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> TrigramModel:
    """Train a model on the full ``text`` of every row, lowercasing ASCII letters. Other columns are ignored.

    The model is saved to the new folder ``location``, or to scratch space that lasts until the application ends.
    Duplicate rows are each counted, and a null or empty text is a single end token. A model trained on empty input
    scores every text as 0. ``max_words`` limits the word table broadcast to every task, not the model's vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(clean_text().alias("text"))
    folder = (
        qualify_path(spark, location)
        if location
        else create_scratch_folder(spark, "trigram-model")
    )
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    count_words(texts).write.parquet(f"{folder}/word_counts")
    settings = {
        "n_texts": texts.count(),
        "max_words": max_words,
        "tokens_per_shard": tokens_per_shard,
    }
    model = _open_model(spark, folder, **settings)
    with scratch_scope(spark):
        _write_shards(texts, model)
    release_shuffles(spark)
    write_bytes(
        spark,
        f"{folder}/settings.json",
        json.dumps(settings | {"layout": _LAYOUT_VERSION}).encode(),
    )
    return model


def load(spark: SparkSession, location: str) -> TrigramModel:
    """Load a model saved by ``train``. The settings file is written last, so an incomplete model fails to load."""
    settings = json.loads(read_bytes(spark, f"{location}/settings.json"))
    if settings.pop("layout", None) != _LAYOUT_VERSION:
        raise ValueError(
            f"the model in {location} has another layout of shards and must be trained again"
        )
    return _open_model(spark, qualify_path(spark, location), **settings)


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Score each row of ``doc_id`` and ``text`` independently, including null ids, duplicate ids and duplicate rows.

    Returns ``doc_id``; ``n_tokens``, the word count plus the end token; ``n_known``, the number of tokens seen in
    training; ``unigram_score``, the log10 unigram probability with additive smoothing by ``PSEUDO_COUNT``; and
    ``score``, the log10 probability under the trigram model. Both scores treat all out-of-vocabulary words as one word.
    A null or empty text is a single end token, and long texts are never truncated. Other columns are ignored, and
    empty input produces an empty result.
    """
    spark = docs.sparkSession
    vocabulary = model.vocabulary
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    schema = "doc_id long, row long, n_tokens long, n_known long, log_count double, rare array<long>"
    doc_stats = stage(
        map_batches(texts, _sum_frequent_words, schema, vocabulary=vocabulary),
        "scored-rows",
    )

    rare_stats = join_groups(
        doc_stats.select("row", F.explode("rare").alias("word")),
        model.word_counts,
        ["word"],
        "left",
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("n").alias("n_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + PSEUDO_COUNT)).alias("log_count"),
    )
    frequent_stats = doc_stats.drop("rare").withColumn("n_copies", F.lit(1))
    n_buckets = bucket_count(
        spark, doc_stats.agg(F.sum("n_tokens")).first()[0] or 0, TOKENS_PER_SHARD
    )
    release_shuffles(spark)
    totals = _sum_partial_scores(
        [frequent_stats, rare_stats, _compute_context_gains(texts, model, n_buckets)]
    )

    unigram_score = F.col("log_count") - F.col("n_tokens") * math.log10(
        vocabulary.value.smoothed_total
    )
    scores = unigram_score.alias("unigram_score"), (
        unigram_score + F.col("gain")
    ).alias("score")
    return join_groups(doc_stats.select("doc_id", "row"), totals, ["row"]).select(
        "doc_id", "n_tokens", "n_known", *scores
    )


def _open_model(
    spark: SparkSession,
    folder: str,
    n_texts: int,
    max_words: int,
    tokens_per_shard: int,
) -> TrigramModel:
    word_counts = spark.read.parquet(f"{folder}/word_counts")
    vocabulary = spark.sparkContext.broadcast(
        build_vocabulary(word_counts, n_texts, max_words)
    )
    return TrigramModel(folder, word_counts, vocabulary, tokens_per_shard)


def _write_shards(texts: DataFrame, model: TrigramModel) -> None:
    """Count each shard's trigrams, attach the corpus-wide statistics it needs, and write its trie."""
    spark = texts.sparkSession
    vocabulary = model.vocabulary
    task_kwargs = {"vocabulary": vocabulary, "tokens_per_shard": model.tokens_per_shard}
    n_shards = ShardLayout(vocabulary.value.counts, model.tokens_per_shard).n_shards
    partial_counts = map_batches(
        texts, _count_trigrams, _TRIGRAM_SCHEMA, **task_kwargs
    ).repartitionById(n_shards, "shard")
    array_cols = (
        "rare_followers",
        "of_bigram_counts",
        "of_trigram_counts",
        "middle",
        "word",
        "n",
        "home",
    )
    schema = ", ".join(
        [_TRIGRAM_SCHEMA, *(f"{name} array<long>" for name in array_cols)]
    )
    merged = stage(
        map_groups(partial_counts, "shard", _merge_shard, schema, **task_kwargs),
        "trigram-counts",
    )
    release_shuffles(spark)

    split_bigrams = stage(
        merged.select("shard", F.inline(F.arrays_zip("middle", "word", "n", "home")))
        .groupBy("middle", "word", F.col("home").cast("int").alias("home"))
        .agg(F.sum("n").alias("n"), F.collect_list("shard").alias("shards")),
        "split-bigrams",
    )
    smoothing = spark.sparkContext.broadcast(_estimate_smoothing(merged, split_bigrams))
    release_shuffles(spark)

    rare_split_bigrams = split_bigrams.where(
        ~F.col("word").between(0, len(vocabulary.value.counts) - 1)
    )
    rare_words = merged.select(
        "shard", F.explode("rare_followers").alias("word")
    ).union(rare_split_bigrams.select("home", "word"))
    shard_inputs = [
        merged.drop(*array_cols),
        split_bigrams.select(
            F.explode(F.array_union("shards", F.array("home"))).alias("shard"),
            "middle",
            "word",
            "n",
        ),
        join_groups(rare_words, model.word_counts, ["word"]),
        # Write a file for empty shards too, so a missing file raises an error instead of silently degrading scores.
        spark.range(n_shards).select(F.col("id").cast("int").alias("shard")),
    ]
    by_shard = _union_all(shard_inputs).repartitionById(n_shards, "shard")
    task_kwargs |= {"smoothing": smoothing, "folder": model.folder}
    shard_sizes = map_groups(
        by_shard, "shard", _build_shard, "n_trigrams long", **task_kwargs
    )
    shard_sizes.write.format("noop").mode("append").save()


def _estimate_smoothing(merged: DataFrame, split_bigrams: DataFrame) -> SmoothingStats:
    """Aggregate statistics across shards. Collects a few values per split word; there are fewer of those than shards."""

    def sum_histograms(name: str) -> np.ndarray:
        return np.array(
            merged.agg(
                *(F.zeroifnull(F.sum(F.col(name)[i])) for i in range(COUNT_CAP + 1))
            ).first()
        )

    count_bins = split_bigrams.groupBy("middle", F.least("n", F.lit(COUNT_CAP))).agg(
        F.count("*"), F.sum("n")
    )
    middle, count, n_bigrams, total = (
        np.array(sorted(count_bins.collect()), np.int64).reshape(-1, 4).T
    )
    bigram_discounts = estimate_discounts(
        sum_histograms("of_bigram_counts")
        + np.bincount(count, n_bigrams, COUNT_CAP + 1)
    )
    middles, inverse = np.unique(middle, return_inverse=True)
    contexts = Contexts(
        np.bincount(inverse, total),
        np.bincount(inverse, n_bigrams * lookup_discounts(count, bigram_discounts)),
    )
    return SmoothingStats(
        bigram_discounts,
        estimate_discounts(sum_histograms("of_trigram_counts")),
        middles,
        contexts,
    )


def _compute_context_gains(
    texts: DataFrame, model: TrigramModel, n_buckets: int
) -> DataFrame:
    """Compute each row's context gain: its trigram log10 probability minus its unigram log10 probability."""
    vocabulary = model.vocabulary
    requests = map_batches(
        texts.select("row", "text"),
        _request_trigrams,
        f"{_TRIGRAM_SCHEMA}, askers binary, rows binary",
        vocabulary=vocabulary,
        tokens_per_shard=model.tokens_per_shard,
    )
    # Any task can open any shard, so requests for a hot shard can be split across tasks to reduce skew.
    by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    task_kwargs = {
        "vocabulary": vocabulary,
        "folder": model.folder,
        "n_buckets": n_buckets,
    }
    task_kwargs["tokens_per_shard"] = model.tokens_per_shard
    results = map_batches(
        by_shard, _answer_requests, "bucket int, parcel binary", **task_kwargs
    )
    return map_groups(results, "bucket", _add_answers, "row long, gain double")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def _sum_partial_scores(partial_scores: Sequence[DataFrame]) -> DataFrame:
    """Sum partial scores by row hash. Duplicate rows share a hash and contribute equally, so divide by their count."""

    def sum_per_copy(name: str) -> Column:
        return F.sum(name) / F.sum("n_copies")

    return (
        _union_all(partial_scores)
        .groupBy("row")
        .agg(
            *(
                sum_per_copy(name).cast("long").alias(name)
                for name in ("n_tokens", "n_known")
            ),
            *(sum_per_copy(name).alias(name) for name in ("log_count", "gain")),
        )
    )


def _count_trigrams(
    batches: Batches, vocabulary: Broadcast, tokens_per_shard: int
) -> Batches:
    layout = ShardLayout(vocabulary.value.counts, tokens_per_shard)
    for batch in slice_batches(batches, _BLOCK_BYTES):
        trigrams, counts = vocabulary.value.trigrams(batch["text"])[0].added_up()
        first, middle, _ = trigrams.ids
        shard_groups = group_indexes(layout.shards_of(middle, first, trigrams.lexicon))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": np.int32(shard),
                    **pack_trigrams(trigrams.take(indexes), counts[indexes]),
                }
                for shard, indexes in shard_groups
            ]
        )


def _merge_shard(
    batches: Batches, vocabulary: Broadcast, tokens_per_shard: int
) -> Batches:
    """Merge a shard's counts incrementally, so that memory usage scales with its number of distinct trigrams.

    The output row also holds the counts of counts that are already final, and the partial count ``n`` of each bigram
    that starts with a split word.
    """
    partial_counts = []
    n_unmerged = 0
    n_shared = len(vocabulary.value.counts)
    for row in _iter_rows(batches):
        partial_counts.append(unpack_trigrams(row, n_shared))
        n_unmerged += len(partial_counts[-1][1])
        if n_unmerged > 2 * TOKENS_PER_SHARD:
            partial_counts = [merge_trigram_counts(partial_counts, n_shared)]
            n_unmerged = 0
    trigrams, counts = merge_trigram_counts(partial_counts, n_shared)
    partial_counts.clear()
    (_, middle, last), lexicon = trigrams
    layout = ShardLayout(vocabulary.value.counts, tokens_per_shard)
    bigrams, continuation_counts = np.unique(
        pack_bigram_keys(middle, last), return_counts=True
    )
    is_split = layout.is_split(bigrams >> ID_BITS)
    middles = bigrams[is_split] >> ID_BITS
    next_words = bigrams[is_split] & ID_MASK
    array_cols = {
        "rare_followers": lexicon.rare[np.flatnonzero(np.bincount(last)[n_shared:])],
        "of_bigram_counts": counts_of_counts(continuation_counts[~is_split]),
        "of_trigram_counts": counts_of_counts(counts),
        "middle": middles,
        "word": lexicon.names_of(next_words),
        "n": continuation_counts[is_split],
        "home": layout.shards_of(middles, next_words, lexicon),
    }
    merged = pa.RecordBatch.from_pylist(
        [{"shard": np.int32(row["shard"]), **pack_trigrams(trigrams, counts)}]
    )
    for name, values in array_cols.items():
        merged = merged.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    yield merged


def _build_shard(
    batches: Batches,
    vocabulary: Broadcast,
    tokens_per_shard: int,
    smoothing: Broadcast,
    folder: str,
) -> Batches:
    """Build and write a shard's trie from its packed trigram row and rows of corpus-wide bigram and rare word counts."""
    table = pa.Table.from_batches(batches)
    n_shared = len(vocabulary.value.counts)
    shard = table["shard"][0].as_py()
    packed = table.filter(table["counts"].is_valid()).to_pylist()
    trigrams, counts = (
        unpack_trigrams(packed[0], n_shared)
        if packed
        else merge_trigram_counts([], n_shared)
    )
    middle, word, n = (
        column.to_numpy()
        for column in table.select(["middle", "word", "n"]).drop_null().columns
    )
    rare_words = (
        table.select(["word", "n"])
        .filter(table["middle"].is_null())
        .drop_null()
        .sort_by("word")
    )

    hashes = np.sort(
        np.concatenate([trigrams.lexicon.rare, rare_words["word"].to_numpy()])
    )
    lexicon = Lexicon(n_shared, hashes[run_bounds(hashes)[:-1]])
    trigrams = Trigrams(trigrams.ids_in(lexicon), lexicon)
    rare_counts = np.zeros(len(lexicon.rare), np.int64)
    rare_counts[lexicon.ids_of(rare_words["word"].to_numpy()) - n_shared] = rare_words[
        "n"
    ].to_numpy()

    global_stats, levels = smoothing.value, None
    in_shard = ShardLayout(vocabulary.value.counts, tokens_per_shard).reaches(
        global_stats.middles, shard
    )
    if packed or in_shard.any():
        shard_stats = global_stats._replace(
            middles=global_stats.middles[in_shard],
            contexts=Contexts(*(sums[in_shard] for sums in global_stats.contexts)),
        )
        split_bigrams = pack_bigram_keys(middle, lexicon.ids_of(word)), n
        levels = build_trie(
            trigrams,
            counts,
            split_bigrams,
            shard_stats,
            vocabulary.value.unigram(rare_counts),
            rare_counts,
        )
    write_shard(folder, shard, levels)
    yield pa.record_batch({"n_trigrams": [len(counts)]})


def _sum_frequent_words(batches: Batches, vocabulary: Broadcast) -> Batches:
    counts = vocabulary.value.counts
    is_known = counts > 0
    log_counts = np.log10(counts + PSEUDO_COUNT)
    is_known[RARE], log_counts[RARE] = False, 0.0
    for batch in slice_batches(batches):
        tokens, rare_words = vocabulary.value.tokenize(batch["text"])
        sums = {
            "n_tokens": tokens.lengths,
            "n_known": Ragged(is_known[tokens.values], tokens.offsets).totals(),
            "log_count": np.add.reduceat(
                log_counts[tokens.values], tokens.offsets[:-1]
            ),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row": batch["row"],
                **sums,
                "rare": rare_words.to_lists(),
            }
        )


def _request_trigrams(
    batches: Batches, vocabulary: Broadcast, tokens_per_shard: int
) -> Batches:
    """Build one request per text block and shard, with its distinct trigrams and each occurrence's index in ``rows``."""
    layout = ShardLayout(vocabulary.value.counts, tokens_per_shard)
    for batch in slice_batches(batches, _BLOCK_BYTES):
        trigrams, row_indexes, shards = layout.lookups(
            *vocabulary.value.trigrams(batch["text"])
        )
        row_hashes, requests = batch["row"].to_numpy(), []
        for shard, indexes in group_indexes(shards):
            queries = trigrams.take(indexes)
            by_row = Ragged(indexes, run_bounds(row_indexes[indexes]))
            order, bounds = queries.runs()
            requests.append(
                {
                    "shard": np.int32(shard),
                    **pack_trigrams(queries.take(order[bounds[:-1]]), np.diff(bounds)),
                    "askers": pack_integers(by_row.rows[order]),
                    "rows": row_hashes[
                        row_indexes[indexes[by_row.offsets[:-1]]]
                    ].tobytes(),
                }
            )
        yield pa.RecordBatch.from_pylist(requests)


def _answer_requests(
    batches: Batches,
    vocabulary: Broadcast,
    tokens_per_shard: int,
    folder: str,
    n_buckets: int,
) -> Batches:
    layout = ShardLayout(vocabulary.value.counts, tokens_per_shard)
    n_shared = len(vocabulary.value.counts)
    for batch in batches:
        row_hashes, row_gains = [], []
        for shard, requests in groupby(_iter_rows([batch]), itemgetter("shard")):
            trie = open_shard(folder, shard)
            unigram = vocabulary.value.unigram(trie.rare_counts) if trie else None
            for request in requests:
                queries, counts = unpack_trigrams(request, n_shared)
                gains = (
                    look_up(queries, trie, unigram, layout, shard)
                    if trie
                    else np.zeros(len(counts))
                )
                row_gains.append(
                    np.bincount(
                        unpack_integers(request["askers"]), np.repeat(gains, counts)
                    )
                )
                row_hashes.append(np.frombuffer(request["rows"], np.int64))
        yield pack_into_buckets(
            np.rec.fromarrays(
                _sum_gains_by_row(
                    np.concatenate(row_hashes), np.concatenate(row_gains)
                ),
                _GAIN_DTYPE,
            ),
            "row",
            n_buckets,
        )


def _add_answers(batches: Batches) -> Batches:
    results = unpack_binary_column(
        pa.Table.from_batches(batches)["parcel"], _GAIN_DTYPE
    )
    yield pa.record_batch(
        _sum_gains_by_row(results["row"], results["gain"]), ["row", "gain"]
    )


def _sum_gains_by_row(row_hashes: np.ndarray, gains: np.ndarray) -> list[np.ndarray]:
    unique_hashes, inverse = np.unique(row_hashes, return_inverse=True)
    return [unique_hashes, np.bincount(inverse, gains)]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
