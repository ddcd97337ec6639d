import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterspan.llm.batches import group_indexes
from rosterspan.llm.ngram_lm.elias_fano import EliasFano, encode
from rosterspan.llm.ngram_lm.model import load, score, train
from rosterspan.llm.ngram_lm.shards import (
    ShardLayout,
    look_up,
    open_shard,
    pack_integers,
    pack_trigrams,
    unpack_integers,
    unpack_trigrams,
)
from rosterspan.llm.ngram_lm.smoothing import counts_of_counts, estimate_discounts
from rosterspan.llm.ngram_lm.trigrams import UNKNOWN_WORD_ID, Lexicon, Trigrams
from rosterspan.llm.queries import language_model_scores
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

END_TOKEN = ""


def tokenize_text(text):
    return [*split_words(text, lower=True), END_TOKEN]


def get_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize_text(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_markov_texts(seed, n_texts):
    """Generate texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        word_ids = [rng.randrange(15), rng.randrange(15)]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                (word_ids[-1] + 2 * word_ids[-2]) % 15
                if rng.random() < 0.8
                else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids))
    return texts


def fit_reference_kneser_ney(texts):
    """Fit a dictionary-based Kneser-Ney model without quantisation.

    Return the unigram counts and the unigram and trigram probability functions.
    """
    unigrams = Counter(token for text in texts for token in tokenize_text(text))
    trigrams = Counter(trigram for text in texts for trigram in get_trigrams(text))
    total = unigrams.total() + 0.1 * (len(unigrams) + 1)

    def interpolate(counts, lower_order):
        discounts = [
            0,
            *estimate_discounts(counts_of_counts(np.array(list(counts.values())))),
        ]
        counts_by_context = defaultdict(list)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]].append(count)
        context_totals = {
            context: (
                sum(ngram_counts),
                sum(discounts[min(count, 3)] for count in ngram_counts),
            )
            for context, ngram_counts in counts_by_context.items()
        }

        def probability(ngram):
            context_count, discount_mass = context_totals.get(ngram[:-1], (1, 1))
            return (
                counts[ngram]
                - discounts[min(counts[ngram], 3)]
                + discount_mass * lower_order(ngram[1:])
            ) / context_count

        return probability

    def unigram_prob(ngram):
        return (unigrams[ngram[-1]] + 0.1) / total

    return (
        unigrams,
        unigram_prob,
        interpolate(
            trigrams,
            interpolate(Counter(ngram[1:] for ngram in trigrams), unigram_prob),
        ),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 70), st.integers(0, 1 << 45)), min_size=1, max_size=300
    )
)
def test_elias_fano_round_trip_and_lookup(values):
    values.sort()
    encoded = EliasFano(encode(np.array(values)))
    assert encoded[np.arange(len(values))].tolist() == values
    targets = [*values, *(value + 1 for value in values), 0, 1 << 50]
    assert encoded.index_of(np.array(targets)).tolist() == [
        values.index(n) if n in values else -1 for n in targets
    ]
    assert unpack_integers(pack_integers(np.array(values))).tolist() == values


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 << 10, 100_000))
    assert 8 * len(encode(values)) / len(values) < 12.1


def test_scores_match_reference_kneser_ney_within_quantisation_error(spark):
    texts = [
        *generate_markov_texts(1, 300),
        None,
        "",
        generate_text(random.Random(1), 500),
    ]
    model = train(create_documents_df(spark, list(enumerate(texts))))
    counts, unigram_prob, trigram_prob = fit_reference_kneser_ney(texts)
    assert model.n_tokens == counts.total()

    rows = [
        *enumerate(texts[:30] + generate_markov_texts(2, 60)),
        *make_edge_case_rows(),
    ]
    scored = score(create_documents_df(spark, rows), model).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scored) == Counter(
        (doc_id, len(tokenize_text(text))) for doc_id, text in rows
    )
    text_by_key = {(doc_id, len(tokenize_text(text))): text for doc_id, text in rows}
    for row in scored:
        trigrams = get_trigrams(text_by_key[row.doc_id, row.n_tokens])
        assert row.n_known == sum(trigram[-1] in counts for trigram in trigrams)
        assert row.unigram_score == pytest.approx(
            sum(math.log10(unigram_prob(trigram)) for trigram in trigrams), rel=1e-9
        )
        assert row.score == pytest.approx(
            sum(math.log10(trigram_prob(trigram)) for trigram in trigrams),
            abs=0.01 * len(trigrams),
        )


def test_probabilities_sum_to_one_when_frequent_words_span_shards(spark):
    texts = generate_markov_texts(3, 150) + ["hot " * 1500 + "pair"]
    model = train(
        create_documents_df(spark, list(enumerate(texts))),
        max_words=20,
        tokens_per_shard=300,
    )
    vocabulary = model.vocabulary.value
    layout = ShardLayout(vocabulary.counts, 300)
    assert vocabulary.n_rare_words > 0 and layout.n_shards > 10
    unseen_word = (1 << 40, 0)
    rare_words = sorted(
        [
            unseen_word,
            *(
                (word, n)
                for word, n in model.word_counts.collect()
                if word not in vocabulary.hashes
            ),
        ]
    )
    hashes, rare_counts = np.array(rare_words).T
    unigram_probs = vocabulary.unigram(rare_counts)
    ids = np.delete(np.arange(len(unigram_probs)), UNKNOWN_WORD_ID)
    all_trigrams = np.stack(np.meshgrid(ids, ids, ids, indexing="ij")).reshape(3, -1)
    log_probs = np.log10(unigram_probs[all_trigrams[2]])
    lookups, rows, shards = layout.lookups(
        Trigrams(all_trigrams, Lexicon(len(vocabulary.counts), hashes)),
        np.arange(len(log_probs)),
    )
    for shard, indexes in group_indexes(shards):
        if trie := open_shard(model.folder, shard):
            log_probs[rows[indexes]] += look_up(
                lookups.take(indexes),
                trie,
                vocabulary.unigram(trie.rare_counts),
                layout,
                shard,
            )
    assert (10**log_probs).reshape(-1, len(ids)).sum(axis=1) == pytest.approx(
        1, abs=0.03
    )


def assert_scores_match_reference(spark, **train_kwargs):
    texts = generate_markov_texts(8, 200)
    eval_texts, (_, _, trigram_prob) = texts[:30] + generate_markov_texts(
        9, 60
    ), fit_reference_kneser_ney(texts)
    model = train(create_documents_df(spark, list(enumerate(texts))), **train_kwargs)
    scored = score(
        create_documents_df(spark, list(enumerate(eval_texts))), model
    ).collect()
    assert len(scored) == len(eval_texts)
    for row in scored:
        trigrams = get_trigrams(eval_texts[row.doc_id])
        assert row.score == pytest.approx(
            sum(math.log10(trigram_prob(trigram)) for trigram in trigrams),
            abs=0.01 * len(trigrams),
        )


def test_words_outside_shared_vocabulary_keep_distinct_contexts(spark):
    assert_scores_match_reference(spark, max_words=5)


@pytest.mark.parametrize(
    "settings", [{"tokens_per_shard": 100}, {"tokens_per_shard": 170, "max_words": 12}]
)
def test_scores_are_independent_of_shard_size(spark, settings):
    assert_scores_match_reference(spark, **settings)


def test_trigrams_do_not_collide_when_packed_ids_would_overflow():
    n_shared = 1 << 24
    hashes = np.array([-(1 << 62), 1 << 40, 1 << 62])
    ids = (
        np.random.default_rng(3)
        .choice([0, 2, 1 << 20, 1 << 23, n_shared, n_shared + 2], (3, 1000))
        .astype(np.int32)
    )
    trigrams = Trigrams(ids, Lexicon(n_shared, hashes))
    unpacked, counts = unpack_trigrams(pack_trigrams(*trigrams.added_up()), n_shared)
    expected = Counter(zip(*trigrams.lexicon.names_of(trigrams.ids)))
    assert dict(zip(zip(*unpacked.lexicon.names_of(unpacked.ids)), counts)) == expected


def test_small_vocabulary_and_shards_preserve_word_counts_and_model_quality(spark):
    train_df, held_out_df = (
        create_documents_df(spark, list(enumerate(generate_markov_texts(seed, 400))))
        for seed in (4, 5)
    )
    baseline, sharded = (
        score(held_out_df, model).orderBy("doc_id").toPandas()
        for model in (
            train(train_df),
            train(train_df, max_words=16, tokens_per_shard=500),
        )
    )
    assert sharded.n_known.tolist() == baseline.n_known.tolist()
    assert sharded.unigram_score.tolist() == pytest.approx(
        baseline.unigram_score.tolist()
    )
    assert sharded.score.sum() == pytest.approx(baseline.score.sum(), rel=0.05)
    assert sharded.score.sum() > 0.7 * sharded.unigram_score.sum()


def test_open_shard_memory_maps_file_and_raises_if_missing(spark):
    model = train(
        create_documents_df(spark, [(1, generate_text(random.Random(6), 20_000))])
    )
    allocated_before = pa.total_allocated_bytes()
    trie = open_shard(model.folder, 0)
    assert trie and pa.total_allocated_bytes() - allocated_before < 1000
    with pytest.raises(FileNotFoundError):
        open_shard(model.folder, 1)


def test_saved_model_reproduces_scores_and_is_not_overwritten(spark, tmp_path):
    docs = create_documents_df(spark, list(enumerate(generate_markov_texts(7, 50))))
    model_path = str(tmp_path / "my model")
    trained = train(docs, model_path, max_words=10, tokens_per_shard=400)
    before, after = (
        score(docs, model).orderBy("doc_id").toPandas()
        for model in (trained, load(spark, model_path))
    )
    assert after.score.tolist() == pytest.approx(before.score.tolist())
    with pytest.raises(FileExistsError):
        train(docs, model_path)


def test_train_and_score_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = train(empty_df)
    assert score(empty_df, model).count() == 0
    assert tuple(
        score(create_documents_df(spark, [(1, "two words")]), model).first()
    ) == pytest.approx((1, 3, 0, 0, 0))


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out = (
        language_model_scores(spark, f"{data_root}/sf0.01").where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_each_word_spans_minimum_number_of_shards():
    counts = np.array([0, 0, 0, *(3000 // rank for rank in range(1, 400))])
    layout = ShardLayout(counts, 500)
    word_ids = np.arange(3, len(counts))
    shards_per_word = sum(
        layout.reaches(word_ids, shard) for shard in range(layout.n_shards)
    )
    assert shards_per_word.tolist() == np.ceil(counts[word_ids] / 500).tolist()
    unsplit_ids = word_ids[~layout.is_split(word_ids)]
    assert (
        max(
            counts[unsplit_ids[layout.reaches(unsplit_ids, shard)]].sum()
            for shard in range(layout.n_shards)
        )
        <= 500
    )


def test_load_rejects_incompatible_model_layout(spark, tmp_path):
    (tmp_path / "settings.json").write_text(
        '{"n_texts": 1, "max_words": 10, "tokens_per_shard": 100}'
    )
    with pytest.raises(ValueError, match="trained again"):
        load(spark, str(tmp_path))
