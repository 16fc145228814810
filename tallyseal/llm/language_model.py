"""Train a trigram language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text. Words are identified by
a 64-bit hash, and each has an exact count and a unique id. The model uses interpolated Kneser-Ney smoothing over all
n-grams in the corpus, regardless of the number of shards.

A model is a folder of shards that grows with the corpus and is never broadcast or collected. Each task memory-maps the
word shards to look up the words in a slice of texts. Scoring then routes the slice's trigrams to the shards that own
them. Each shard batches lookup requests from many slices and returns one partial sum per text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tallyseal.llm.arrays import offsets_of, indices_by_key, find_runs
from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.hashed_words import split_hashed
from tallyseal.llm.ngram_cargo import (
    COUNTS_CODEC,
    GAINS_CODEC,
    POSITION_BITS,
    LOOKUPS_CODEC,
    TOTALS_CODEC,
    TRIGRAMS_CODEC,
    delta_decode,
    delta_encode,
)
from tallyseal.llm.packets import pack, unpack
from tallyseal.llm.routing import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShardRouter,
    map_messages_by_address,
    map_shards,
    packets_to_messages,
    write_shards,
)
from tallyseal.llm.shared_files import mmap_arrays, create_shared_folder, write_arrays
from tallyseal.llm.tasks import (
    map_batches,
    map_groups,
    map_slices,
    release_shuffles,
    slice_batches,
)
from tallyseal.llm.trigram_trie import (
    QUANTIZATION_STEP,
    backoff_weights,
    build_trie,
    lookup_log_gains,
    argsort_ngrams,
    find_ngram_runs,
    sum_by_ngram,
)
from tallyseal.llm.words import Words
from tallyseal.sources.scratch import stored
from tallyseal.sources.storage import Storage

_UNSEEN, _START, _END, _FIRST_WORD_PLACE = range(4)
_ADDITIVE_SMOOTHING = 0.1
_SLICE_BYTES = 6 << 20

# Log10 quantization step for shuffled bigram probabilities, much finer than the step used in the trie.
_FINE_STEP = QUANTIZATION_STEP / 8

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``discount`` is subtracted from each count; raising ``min_count`` prunes rare n-grams.

    Each shard covers about ``shard_tokens`` training tokens or vocabulary words, and each task sends to at most
    ``fan_out`` others. These two settings affect file sizes and the number of shuffles, but not the probabilities.
    """

    discount: float = 0.75
    min_count: int = 1
    shard_tokens: int = 1_000_000
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class _Vocabulary:
    """Model size metadata and lookups into the sharded vocabulary.

    A word's id is its index within its shard times the number of shards, plus the shard number. Frequent words get
    the lowest indices and therefore the smallest ids, which keeps both packets and tries compact.
    """

    folder: str
    train_texts: int
    train_tokens: int
    distinct_tokens: int
    word_shards: int
    trigram_shards: int
    fan_out: int

    def save(self) -> None:
        sizes = {
            name: np.atleast_1d(value)
            for name, value in vars(self).items()
            if name != "folder"
        }
        write_arrays(f"{self.folder}/vocabulary.arrow", sizes)

    @classmethod
    def load(cls, folder: str) -> "_Vocabulary":
        return cls(
            folder,
            **{
                name: size.item()
                for name, size in mmap_arrays(f"{folder}/vocabulary.arrow").items()
            },
        )

    def base_chances(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _ADDITIVE_SMOOTHING) / (
            self.train_tokens + _ADDITIVE_SMOOTHING * (self.distinct_tokens + 1)
        )

    def ids(self, words: Words) -> np.ndarray:
        """Return the id of each distinct word. Out-of-vocabulary words share one id that appears in no n-gram."""
        hashes = words.hashes.view(np.int64)
        ids = np.full(len(hashes), _UNSEEN)
        for shard, indices in indices_by_key(hashes % self.word_shards):
            table = mmap_arrays(f"{self.folder}/words-{shard}.arrow")
            order = indices[np.argsort(hashes[indices])]
            if len(table["word"]):
                rows = np.searchsorted(table["word"][:-1], hashes[order])
                ids[order] = np.where(
                    table["word"][rows] == hashes[order], table["id"][rows], _UNSEEN
                )
        return ids

    def look_up(self, table: str, ids: np.ndarray, *columns: str) -> np.ndarray:
        """Look up ``ids`` in the ``words`` or ``contexts`` shards, returning one row of values per column."""
        values = np.zeros((len(columns), len(ids)))
        for shard, indices in indices_by_key(ids % self.word_shards):
            arrays = mmap_arrays(f"{self.folder}/{table}-{shard}.arrow")
            values[:, indices] = [
                arrays[name][ids[indices] // self.word_shards] for name in columns
            ]
        return values


def train_language_model(
    documents: DataFrame, folder: str, training: TrainingConfig = TrainingConfig()
) -> None:
    """Train on every ``text``, including duplicate rows, and write the model to a new folder on shared storage.

    A null or empty text counts as one end token. A model trained on an empty table assigns every token probability 1.
    """
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession)
    texts = documents.select("text")
    word_counts = stored(_word_counts(texts))
    vocabulary = _fit_vocabulary(
        word_counts, texts.count(), storage.qualified(folder), training
    )
    vocabulary.save()
    _write_word_shards(word_counts, vocabulary)
    with storage.draft_beside(create_shared_folder(spark, "ngram-counts")) as scratch:
        _write_context_shards(
            _count_ngrams(texts, scratch, vocabulary, training), vocabulary, training
        )
        release_shuffles(spark)
        _write_trigram_shards(spark, scratch, vocabulary, training)
    release_shuffles(spark)


def score_texts(documents: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its text under the model in ``folder``.

    ``base_score`` uses only add-0.1 smoothed unigrams. ``n_tokens`` includes the end token, ``n_known`` counts the
    in-vocabulary tokens, and ``train_tokens`` is the size of the training corpus. A null or empty text is scored as a
    single end token. Long texts are not truncated; they take roughly linear time and thirty times their size in
    memory. Duplicate rows are scored separately, and other columns are not read. Texts seen in training score much
    higher than unseen ones, so only compare scores on held-out texts.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    vocabulary = _Vocabulary.load(Storage(documents.sparkSession).qualified(folder))
    request_router = ShardRouter(
        LOOKUPS_CODEC, vocabulary.trigram_shards, vocabulary.fan_out
    )
    response_router = ShardRouter(
        GAINS_CODEC, max(texts.rdd.getNumPartitions(), 1), vocabulary.fan_out
    )

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        first_key = partition_id << POSITION_BITS
        for part in slice_batches(batches, _SLICE_BYTES):
            manifest, requests = _build_shard_requests(
                part, first_key + np.arange(len(part)), vocabulary
            )
            first_key += len(part)
            # A negative address passes the manifest through all relays and shards to the final aggregation.
            yield packets_to_messages(
                {~(partition_id % response_router.shards): manifest}
            )
            yield request_router.send(requests)

    def handle_requests(
        shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        trie = mmap_arrays(f"{vocabulary.folder}/trigrams-{shard}.arrow")
        return (
            response_router.send(_compute_score_gains(trie, requests))
            for requests in request_router.received(batches)
        )

    # Sort so that row keys are deterministic across task retries.
    requests_df = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), send_requests, MESSAGE_SCHEMA
    )
    responses_df = response_router.delivered(
        map_messages_by_address(request_router.delivered(requests_df), handle_requests)
    )
    scores = map_groups(
        responses_df.withColumn("home", expr("greatest(shard, ~shard)")),
        ["home"],
        _aggregate_scores,
        _SCORES_SCHEMA,
    )
    return scores.withColumn("train_tokens", lit(vocabulary.train_tokens).cast("long"))


def _tokens(texts: pa.Array) -> Words:
    return split_hashed(pc.ascii_lower(texts))


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_words(part: pa.RecordBatch) -> Iterator[dict]:
        words = _tokens(part["text"])
        yield {"word": words.hashes.view(np.int64), "uses": np.bincount(words.ids)}

    partial_counts = map_slices(
        texts, count_words, "word bigint, uses bigint", _SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _fit_vocabulary(
    word_counts: DataFrame, n_texts: int, folder: str, training: TrainingConfig
) -> _Vocabulary:
    n_words, n_distinct_words = word_counts.selectExpr(
        "coalesce(sum(uses), 0)", "count(*)"
    ).first()
    n_tokens = n_words + n_texts
    n_distinct = n_distinct_words + (n_texts > 0)
    shard_size = training.shard_tokens
    return _Vocabulary(
        folder,
        n_texts,
        n_tokens,
        n_distinct,
        1 + n_distinct // shard_size,
        1 + n_tokens // shard_size,
        training.fan_out,
    )


def _bigram_keys(words: Words, ids: np.ndarray) -> np.ndarray:
    """Return a (previous, current) column for each token. Each text begins with a pair of start tokens."""
    word = np.full(len(words.ids) + 2 * len(words.counts), _END)
    word[np.arange(len(words.ids)) + 2 * words.owners + 1] = ids[words.ids]
    word[words.offsets[:-1] + 2 * np.arange(len(words.counts))] = _START
    return np.array([np.where(word == _START, _START, np.roll(word, 1)), word])


def _write_word_shards(word_counts: DataFrame, vocabulary: _Vocabulary) -> None:
    n_shards = vocabulary.word_shards

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(batches).sort_by("word")
        hashes, counts = (table[name].to_numpy() for name in ("word", "uses"))
        frequency_order = np.argsort(-counts, kind="stable")
        ids = (_FIRST_WORD_PLACE + np.argsort(frequency_order)) * n_shards + shard
        reserved_counts = vocabulary.train_texts * (
            np.arange(_FIRST_WORD_PLACE) * n_shards + shard == _END
        )
        arrays = {
            "word": hashes,
            "id": ids,
            "uses": np.append(reserved_counts, counts[frequency_order]),
        }
        write_arrays(f"{vocabulary.folder}/words-{shard}.arrow", arrays)

    write_shards(
        word_counts.withColumn("shard", pmod("word", lit(n_shards)).cast("int")),
        n_shards,
        write_shard,
    )


def _count_ngrams(
    texts: DataFrame, scratch: str, vocabulary: _Vocabulary, training: TrainingConfig
) -> DataFrame:
    """Write the counts of n-grams that reach ``min_count`` and route partial context totals to the word shards.

    Trigrams are partitioned by their last two words, so one shard sees every occurrence of a bigram and can compute
    its continuation count: the number of distinct preceding words. Totals are keyed by a bigram's first word and
    include pruned bigrams.
    """
    counts_router = ShardRouter(
        COUNTS_CODEC, vocabulary.trigram_shards, vocabulary.fan_out
    )
    totals_router = ShardRouter(
        TOTALS_CODEC, vocabulary.word_shards, vocabulary.fan_out
    )

    def count_trigrams(part: pa.RecordBatch) -> Iterator[dict]:
        words = _tokens(part["text"])
        prev, word = _bigram_keys(words, vocabulary.ids(words))
        prev2 = np.where(prev == _START, _START, np.roll(prev, 1))
        yield counts_router.send(np.array([prev, word, prev2, np.ones_like(word)]))

    def aggregate_counts(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        trigrams = np.empty((3, 0), np.int64)
        counts = np.empty(0, np.int64)
        for records in counts_router.received(batches):
            trigrams, counts = sum_by_ngram(
                np.hstack([trigrams, records[:3]]), np.append(counts, records[3])
            )
        starts, sizes = find_ngram_runs(trigrams[:2])
        (prev, word), bigram_counts = trigrams[:2, starts], np.add.reduceat(
            counts, starts
        )
        # The two start tokens only serve as context; they are never predicted.
        continuations = sizes * (word != _START)
        keep_mask = (counts >= training.min_count) & (trigrams[1] != _START)
        bigrams = np.array(
            [
                prev,
                word,
                bigram_counts,
                continuations,
                np.add.reduceat(keep_mask, starts, dtype=np.int64),
            ]
        )
        encoded_bigrams = delta_encode(
            bigrams[:, bigram_counts >= training.min_count], 2
        )
        _write_packet(f"{scratch}/pairs-{shard}.arrow", pack(*encoded_bigrams))
        _write_packet(
            f"{scratch}/trigrams-{shard}.arrow",
            pack(trigrams[2, keep_mask], counts[keep_mask]),
        )

        meets_min_count = continuations >= training.min_count
        yield totals_router.send(
            np.array(
                [prev, continuations, continuations * meets_min_count, meets_min_count]
            )
        )

    partial_counts = map_slices(texts, count_trigrams, MESSAGE_SCHEMA, _SLICE_BYTES)
    return totals_router.delivered(
        map_shards(
            counts_router.delivered(partial_counts),
            counts_router.shards,
            aggregate_counts,
        )
    )


def _write_context_shards(
    partial_totals: DataFrame, vocabulary: _Vocabulary, training: TrainingConfig
) -> None:
    """Write each word's backoff weight and the total continuation count of the bigrams that start with it."""

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> None:
        sums = np.zeros(
            (3, len(mmap_arrays(f"{vocabulary.folder}/words-{shard}.arrow")["uses"])),
            np.int64,
        )
        for batch in batches:
            for records in map(TOTALS_CODEC.decoded, unpack(batch["packet"])):
                sums[:, records[0] // vocabulary.word_shards] += records[1:]
        total, retained_total, n_bigrams = sums
        backoff = backoff_weights(retained_total - training.discount * n_bigrams, total)
        downcast_total = total.astype(np.min_scalar_type(total.max()))
        write_arrays(
            f"{vocabulary.folder}/contexts-{shard}.arrow",
            {"total": downcast_total, "backoff": backoff},
        )

    write_shards(partial_totals, vocabulary.word_shards, write_shard)


def _write_trigram_shards(
    spark: SparkSession, scratch: str, vocabulary: _Vocabulary, training: TrainingConfig
) -> None:
    """Route each stored trigram and its bigram probability to its context's shard, then build and write the tries."""
    router = ShardRouter(TRIGRAMS_CODEC, vocabulary.trigram_shards, vocabulary.fan_out)

    def load_bigrams(shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's bigram records, their interpolated probabilities and their backoff-only probabilities."""
        prev, word, _, continuations, _ = bigrams = delta_decode(
            _read_packet(f"{scratch}/pairs-{shard}.arrow"), 2
        )
        starts, sizes = find_runs(prev)
        total, backoff = vocabulary.look_up(
            "contexts", prev[starts], "total", "backoff"
        ).repeat(sizes, axis=1)
        backoff_probs = backoff * vocabulary.base_chances(
            *vocabulary.look_up("words", word, "uses")
        )
        discounted_probs = (
            np.where(
                continuations >= max(training.min_count, 1),
                continuations - training.discount,
                0,
            )
            / total
        )
        return bigrams, discounted_probs + backoff_probs, backoff_probs

    def send_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            (prev, word, _, _, sizes), probs, _ = load_bigrams(shard)
            prev2, counts = _read_packet(f"{scratch}/trigrams-{shard}.arrow")
            surprisal = (
                np.rint(-np.log10(probs) / _FINE_STEP).astype(np.int64).repeat(sizes)
            )
            yield router.send(
                np.array(
                    [prev2, prev.repeat(sizes), word.repeat(sizes), counts, surprisal]
                )
            )

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> None:
        rows = np.hstack([np.empty((5, 0), np.int64), *router.received(batches)])
        rows = rows.take(argsort_ngrams(rows[:3]), axis=1)
        bigrams, probs, backoff_probs = load_bigrams(shard)
        discounted_counts = rows[3] - training.discount
        prob_table = 10 ** (-_FINE_STEP * np.arange(rows[4].max(initial=0) + 1))
        trie = build_trie(
            bigrams[:2],
            bigrams[2],
            np.log10(probs / backoff_probs),
            rows[:3],
            discounted_counts,
            prob_table[rows[4]],
        )
        write_arrays(f"{vocabulary.folder}/trigrams-{shard}.arrow", trie)

    messages = map_batches(
        spark.range(router.shards, numPartitions=router.shards),
        send_trigrams,
        MESSAGE_SCHEMA,
    )
    write_shards(router.delivered(messages), router.shards, write_shard)


def _write_packet(path: str, packet: list[bytes]) -> None:
    write_arrays(
        path,
        {
            "bytes": np.frombuffer(b"".join(packet), np.uint8),
            "ends": offsets_of(list(map(len, packet))),
        },
    )


def _read_packet(path: str) -> list[np.ndarray]:
    arrays = mmap_arrays(path)
    return next(
        unpack(
            pa.array(
                [
                    [
                        blob.tobytes()
                        for blob in np.split(arrays["bytes"], arrays["ends"][1:-1])
                    ]
                ]
            )
        )
    )


def _build_shard_requests(
    part: pa.RecordBatch, keys: np.ndarray, vocabulary: _Vocabulary
) -> tuple[list[bytes], np.ndarray]:
    """Return a manifest of the texts with their unigram-level sums, and the lookup requests for the trigram shards."""
    words = _tokens(part["text"])
    doc_ids = part["doc_id"]
    ids = vocabulary.ids(words)
    (counts,) = vocabulary.look_up("words", np.append(ids, _END), "uses")
    (backoffs,) = vocabulary.look_up("contexts", np.append(ids, _START), "backoff")
    word_stats = (
        np.log10(vocabulary.base_chances(counts)),
        (counts > 0).astype(float),
        np.log10(backoffs),
    )
    # The end token maps to the last entry. NumPy uses pairwise summation, which limits rounding error on long texts.
    token_indices = np.insert(words.ids, words.offsets[1:], -1)
    starts = offsets_of(words.counts + 1)[:-1]
    sums = (np.add.reduceat(values[token_indices], starts) for values in word_stats)
    is_null = doc_ids.is_null().cast(pa.int64()).to_numpy()
    manifest = pack(
        keys, doc_ids.fill_null(0).to_numpy(), is_null, words.counts + 1, *sums
    )

    prev, word = _bigram_keys(words, ids)
    return manifest, np.array(
        [prev, word, np.roll(word, -1), np.repeat(keys, words.counts + 2)]
    )


def _compute_score_gains(
    trie: dict[str, np.ndarray], requests: np.ndarray
) -> np.ndarray:
    """Return (text key, gain) records. Gains are quantized to integers so their sums do not depend on sharding."""
    order = argsort_ngrams(requests[:3])
    gains = np.empty(requests.shape[1], np.int64)
    gains[order] = np.rint(
        lookup_log_gains(trie, requests[:3].take(order, axis=1)) / QUANTIZATION_STEP
    )
    starts, _ = find_runs(requests[3])
    return np.array([requests[3, starts], np.add.reduceat(gains, starts)])


def _aggregate_scores(_home: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Combine one partition's manifests with the gains returned by the shards into per-text scores."""
    manifests = []
    keys = np.empty((1, 0), np.int64)
    gains = np.empty(0, np.int64)
    for batch in batches:
        is_manifest = batch["shard"].to_numpy() < 0
        manifests += unpack(batch["packet"].filter(is_manifest))
        responses = map(
            GAINS_CODEC.decoded, unpack(batch["packet"].filter(~is_manifest))
        )
        records = np.hstack([np.vstack([keys, gains]), *responses])
        keys, gains = sum_by_ngram(records[:1], records[1])
    for text_keys, doc_ids, is_null, n_tokens, *sums in manifests:
        base_score, n_known, backoff = (values.view(float) for values in sums)
        yield {
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "n_tokens": n_tokens,
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": base_score
            + backoff
            + QUANTIZATION_STEP * gains[np.searchsorted(keys[0], text_keys)],
        }
