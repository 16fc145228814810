import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyseal.llm import language_model, queries, routing
from tallyseal.llm.elias_fano import EliasFano
from tallyseal.llm.hashed_words import split_hashed
from tallyseal.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tallyseal.llm.shared_files import mmap_arrays, write_arrays
from tallyseal.llm.trigram_trie import build_trie, lookup_log_gains, sum_by_ngram
from tallyseal.sources.scratch import stored
from tests.llm.corpus import collect_sorted_by_id, documents, prose
from tests.support import session_settings

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 10**4) | st.integers(0, 2**45), max_size=300
)


def patterned(seed, words=60):
    """Generate synthetic text in which each word depends on the previous two."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(words):
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + rng.choice([0, 0, 0, 1, 5])) % 13
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def extract_trigrams(text):
    tokens = ["<s>", "<s>", *(text or "").lower().split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def build_kneser_ney_scorer(texts, min_count):
    """Return a reference Kneser-Ney scorer that maps a text to its log10 probability."""
    trigram_counts = Counter(
        trigram for text in texts for trigram in extract_trigrams(text)
    )
    unigrams = Counter()
    successors = defaultdict(Counter)
    for (first, second, word), count in trigram_counts.items():
        unigrams[word] += count
        successors[second][word] += 1
        successors[first, second][word] = count

    def trigram_probability(first, second, word):
        probability = (unigrams[word] + 0.1) / (
            unigrams.total() + 0.1 * (len(unigrams) + 1)
        )
        for counts in (successors[second], successors[first, second]):
            discounted = {
                token: (count - 0.75) / counts.total()
                for token, count in counts.items()
                if count >= min_count
            }
            probability = (
                discounted.get(word, 0) + (1 - sum(discounted.values())) * probability
            )
        return probability

    return lambda text: sum(
        math.log10(trigram_probability(*trigram)) for trigram in extract_trigrams(text)
    )


@settings(database=None, deadline=None, derandomize=True)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        [*targets, *values], np.int64
    )
    sequence = EliasFano.of(values)
    indices, is_exact_match = sequence.successor(targets)
    assert list(sequence.at(np.arange(len(values)))) == list(values)
    assert list(indices) == list(np.searchsorted(values, targets))
    assert list(is_exact_match) == list(np.isin(targets, values))


@pytest.mark.parametrize("asked", [20, 20_000])
def test_elias_fano_sparse_and_dense_lookups_match_numpy(asked):
    rng = np.random.default_rng(asked)
    values = np.sort(rng.integers(10**6, size=30_000))
    targets = rng.integers(10**6, size=asked)
    sequence = EliasFano.of(values)
    assert (sequence.at(targets % 30_000) == values[targets % 30_000]).all()
    assert (sequence.successor(targets)[0] == np.searchsorted(values, targets)).all()


def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    word_ids = np.random.default_rng(0).zipf(1.3, size=(3, 200_000)) % 500 + 1
    trigrams, counts = sum_by_ngram(word_ids, np.ones(200_000, int))
    (bigrams, context_counts), path = (
        sum_by_ngram(trigrams[:2], counts),
        tmp_path / "trie.arrow",
    )
    uniform_probs = np.full(len(counts), 1 / 500)
    write_arrays(
        str(path),
        build_trie(
            bigrams,
            context_counts,
            np.zeros(len(context_counts)),
            trigrams,
            counts - 0.75,
            uniform_probs,
        ),
    )
    trie = mmap_arrays(str(path))

    assert path.stat().st_size < 4 * (len(trie["pairs"]) + len(trie["trigrams"]))
    assert not any(
        values.flags.writeable or values.flags.owndata for values in trie.values()
    )
    for context in [(2, 2), (3, 40), (499, 2), (2, 999)]:
        log_gains = lookup_log_gains(
            trie, np.array(np.broadcast_arrays(*context, np.arange(1, 501)))
        )
        assert np.mean(10**log_gains) == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("shard_tokens", [TrainingConfig.shard_tokens, 200])
@pytest.mark.parametrize("min_count", [1, 2])
def test_scores_match_reference_within_quantization_error(
    spark, tmp_path, min_count, shard_tokens
):
    train_texts = [*map(patterned, range(60)), None, "W1 once"]
    texts = [*train_texts, *map(patterned, range(100, 110)), "never seen w1 w2"]
    config = TrainingConfig(min_count=min_count, shard_tokens=shard_tokens)
    train_language_model(documents(spark, train_texts), str(tmp_path), config)

    reference_scorer = build_kneser_ney_scorer(train_texts, min_count)
    for row, text in zip(
        collect_sorted_by_id(score_texts(documents(spark, texts), str(tmp_path))),
        texts,
        strict=True,
    ):
        assert row.score == pytest.approx(
            reference_scorer(text), abs=0.05 + 0.008 * row.n_tokens
        )


def test_query_does_not_prune_ngrams_so_duplicates_of_training_texts_score_higher(
    spark, tmp_path
):
    texts = [
        prose(doc_id % 150 if doc_id < 225 else doc_id, 80) for doc_id in range(300)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.language_model_scores(spark, str(tmp_path)))

    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    reference_scorer = build_kneser_ney_scorer(train_texts, 1)
    held_out = [(row.score, texts[row.doc_id]) for row in rows if row.held_out]
    assert [score for score, _ in held_out] == pytest.approx(
        [reference_scorer(text) for _, text in held_out], abs=0.7
    )
    duplicate_scores, unseen_scores = (
        [score for score, text in held_out if (text in train_texts) == is_duplicate]
        for is_duplicate in (True, False)
    )
    assert min(duplicate_scores) > max(unseen_scores) / 2


def test_relay_routing_keeps_packet_count_linear_and_preserves_scores(
    spark, tmp_path, monkeypatch
):
    texts = list(map(patterned, range(64)))
    packet_counts = []
    original_delivered = routing.ShardRouter.delivered

    def spy_delivered(router, packets_df):
        packet_counts.append((sent_df := stored(packets_df)).count())
        packet_counts.append(
            (received_df := stored(original_delivered(router, sent_df))).count()
        )
        return received_df

    # Each text is one slice and fills one shard, so all-to-all routing would produce thousands of packets.
    monkeypatch.setattr(routing.ShardRouter, "delivered", spy_delivered)
    monkeypatch.setattr(language_model, "_SLICE_BYTES", 1)
    corpus_df = stored(documents(spark, texts).repartition(8))
    train_language_model(
        corpus_df, str(tmp_path), TrainingConfig(shard_tokens=64, fan_out=8)
    )
    rows = collect_sorted_by_id(score_texts(corpus_df, str(tmp_path)))

    assert len(list(tmp_path.glob("trigrams-*"))) == 64 and max(packet_counts) <= 64 * (
        8 + 1
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(build_kneser_ney_scorer(texts, 1), texts)), abs=0.55
    )


def test_sharded_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    train_language_model(
        documents(spark, list(map(patterned, range(200)))),
        str(tmp_path),
        TrainingConfig(shard_tokens=700),
    )
    held_out_texts = list(map(patterned, range(300, 320)))
    corpus_df = documents(
        spark,
        [
            *held_out_texts,
            *(
                " ".join(random.Random(0).sample(text.split(), 62))
                for text in held_out_texts
            ),
        ],
    )

    rows = collect_sorted_by_id(score_texts(corpus_df, str(tmp_path)))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            collect_sorted_by_id(score_texts(corpus_df.repartition(3), str(tmp_path)))
            == rows
        )

    assert len(list(tmp_path.glob("trigrams-*"))) > 10
    for original, shuffled in zip(rows[:20], rows[20:], strict=True):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > original.base_score > shuffled.score


@pytest.mark.parametrize("shard_tokens", [TrainingConfig.shard_tokens, 10])
def test_words_with_partial_hash_collisions_do_not_share_ngrams(
    spark, tmp_path, shard_tokens
):
    words = [f"w{i}" for i in range(8000)]
    buckets = defaultdict(list)
    for word, word_hash in zip(
        words, split_hashed(pa.array(words)).hashes.view(np.int64), strict=True
    ):
        buckets[word_hash % (2**20 - 3)].append(word)
    colliding_pairs = [bucket for bucket in buckets.values() if len(bucket) == 2][:6]
    train_texts = [
        f"{prefix} {word} follows" for word, _ in colliding_pairs for prefix in "aabb"
    ] + [other_word for _, other_word in colliding_pairs[:3]]
    texts = [f"a {word} follows" for pair in colliding_pairs for word in pair]
    train_language_model(
        documents(spark, train_texts),
        str(tmp_path),
        TrainingConfig(shard_tokens=shard_tokens),
    )

    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_texts(documents(spark, texts), str(tmp_path))
        )
    ]
    assert len(scores) == 12
    assert scores == pytest.approx(
        list(map(build_kneser_ney_scorer(train_texts, 1), texts)), abs=0.05 + 0.008 * 4
    )


@pytest.mark.parametrize("bits", [20, 24, 40])
def test_trie_distinguishes_ids_that_differ_only_in_high_bits(bits):
    word_ids = np.random.default_rng(0).integers(1, 4, size=(3, 500)) << bits | 5
    trigrams, counts = sum_by_ngram(word_ids, np.ones(500, int))
    bigrams, context_counts = sum_by_ngram(trigrams[:2], counts)
    trie = build_trie(
        bigrams,
        context_counts,
        np.zeros(len(context_counts)),
        trigrams,
        counts - 0.75,
        np.full(len(counts), 0.001),
    )

    assert trigrams.tolist() == np.unique(word_ids, axis=1).tolist()
    assert (lookup_log_gains(trie, trigrams) > 1).all()
    assert (lookup_log_gains(trie, trigrams + [[0], [0], [4 << bits]]) < 0).all()
