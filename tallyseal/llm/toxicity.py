"""Score documents for toxicity using fuzzy lexicon matching and the context of each hit.

The lexicon is learned from labelled documents, so it covers their languages. A hit is down-weighted if it is
misspelled, quoted or reported speech, and up-weighted if it addresses the reader. A logistic model fitted on the same
documents converts the weighted hits into a probability.

Only the number of examples bounds the size of a learned lexicon. It is stored in the shared folder for tasks to read.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    first,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyseal.llm.arrays import matrix_to_list_array, mix64
from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from tallyseal.llm.labels import sample_labels
from tallyseal.llm.logistic import Logistic, sigmoid
from tallyseal.llm.shared_files import create_shared_folder
from tallyseal.llm.tasks import map_slices, per_text
from tallyseal.llm.words import PUNCTUATION, WHITESPACE, Words, shingles, split_words
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import with_group_totals
from tallyseal.session import run_concurrently
from tallyseal.sources.scratch import stored
from tallyseal.sources.tables import create_literal_df
from tallyseal.sources.task_files import resolve_filesystem

# Leetspeak substitutions, quotation marks, and cue words that indicate the intent of a nearby insult.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_QUOTES = "\"'«»‘’‚“”„"
_REPORTED_SPEECH_WORDS = (
    "said",
    "says",
    "called",
    "wrote",
    "quoted",
    "word",
    "term",
    "insult",
    "slur",
    "sagte",
    "dit",
    "dijo",
)
_SECOND_PERSON_WORDS = (
    "you",
    "your",
    "youre",
    "bist",
    "dich",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
)

_SEPARATORS = WHITESPACE + PUNCTUATION.translate(None, b"\"'@$")

# Hit weight multipliers: per edit, inside quotes, near a reported-speech word and near a second-person word.
_PER_EDIT = 0.6
_QUOTED = 0.15
_REPORTED = 0.4
_ADDRESSED = 1.5
_CUE_WINDOW = 4
_QUOTE_WINDOW = 20
_BURST_WINDOW = 100
_PASSAGE_WINDOW = 1000

# Priors: the probability that a document with a true term is toxic, and the approximate number of terms in a corpus.
_TERM_PRECISION, _EXPECTED_TERMS = 0.9, 40
_MIN_TERM_WEIGHT = 0.1

# MinHash LSH settings. A pair exactly at the similarity threshold matches in no band with probability 2e-4.
_COPY_SHINGLE_WORDS = 4
_COPY_SIMILARITY = 0.8
_COPY_BANDS = 12
_BAND_HASHES = 3

# Coefficients for the three text features, chosen so that a single plain hit is borderline.
_DEFAULT_CALIBRATION = Logistic((1.5, 1.5, 0.0), -2.0)


class StoredWords(Mapping[str, float]):
    """Word-to-weight mapping in descending weight order, loaded lazily from a Parquet table."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @classmethod
    def of(cls, df: DataFrame) -> "StoredWords":
        """Write (word, weight) rows to the shared folder and return their mapping. Words must be distinct."""
        df.write.parquet(folder := create_shared_folder(df.sparkSession, "lexicon"))
        return cls(folder)

    def __getitem__(self, word: str) -> float:
        return self._weights[word]

    def __iter__(self) -> Iterator[str]:
        return iter(self._weights)

    def __len__(self) -> int:
        return len(self._weights)

    def __reduce__(self) -> tuple:
        return StoredWords, (self.folder,)

    @cached_property
    def _weights(self) -> dict[str, float]:
        filesystem, path = resolve_filesystem(self.folder)
        table = pq.read_table(path, filesystem=filesystem, use_threads=False)
        return dict(
            sorted(
                zip(*table.to_pydict().values(), strict=True),
                key=lambda entry: (-entry[1], entry[0]),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` maps lowercase words to weights up to 1. ``ordinary`` words are excluded from fuzzy matching."""

    terms: Mapping[str, float]
    ordinary: Collection[str] = ()
    calibration: Logistic = _DEFAULT_CALIBRATION

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(list(self.terms))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: log1p of its max passage score, max burst score and passage length in words.

        Takes the maximum over all sliding windows rather than a sum, or weak hits alone would flag a long text.
        """
        words = split_words(texts, _SEPARATORS)
        spellings = _normalize_spellings(words.vocabulary)
        term_ids, edits = self.lexicon.match(spellings)
        is_hit = (term_ids != NO_TERM) & (
            (edits == 0) | ~_is_in(spellings, self.ordinary)
        )
        hits = np.flatnonzero(is_hit[words.ids])
        text_indices = words.owners[hits]
        word_ids = words.ids[hits]

        hit_weights = (
            np.array(list(self.terms.values()))[term_ids[word_ids]]
            * _PER_EDIT ** edits[word_ids]
        )
        # Integer thousandths sum exactly, so a text's score does not depend on the other texts in the batch.
        hit_scores = np.rint(
            1000 * hit_weights * _compute_context_weights(words, spellings, hits)
        )
        prefix_sums = np.append(0, np.cumsum(hit_scores))
        max_scores = np.zeros((2, len(texts)))
        for max_per_text, window in zip(
            max_scores, (_PASSAGE_WINDOW, _BURST_WINDOW), strict=True
        ):
            window_ends = np.searchsorted(
                hits, np.minimum(hits + window, words.offsets[text_indices + 1])
            )
            np.maximum.at(
                max_per_text, text_indices, prefix_sums[window_ends] - prefix_sums[:-1]
            )
        return np.log1p(
            np.column_stack(
                [*max_scores / 1000, np.minimum(words.counts, _PASSAGE_WINDOW)]
            )
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.calibration.logits(self.features(texts)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Collection[str] = (),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the texts of up to ``max_examples`` of the ``labels`` (doc_id, label), where 1 means toxic.

    Duplicates and near-duplicates count once. The lexicon contains ``known_terms`` and every predictive word in the
    examples, regardless of length, plus all their benign lookalikes. Without usable labels it contains only the known
    terms. Other columns of both tables are not read.
    """
    labelled = documents.select("doc_id", "text").join(
        sample_labels(labels, max_examples), "doc_id"
    )
    examples = stored(_deduplicate_examples(labelled))
    word_counts = stored(_count_words_by_label(examples))
    weight = _term_weight(examples, word_counts).alias("weight")
    known = create_literal_df(
        documents.sparkSession,
        [(term, 1.0) for term in known_terms],
        "word string, weight double",
    )

    def fit_lexicon(counts: DataFrame) -> ToxicityModel:
        predictive_terms = counts.select("word", weight).filter(
            col("weight") >= _MIN_TERM_WEIGHT
        )
        terms = StoredWords.of(
            predictive_terms.union(known)
            .groupBy("word")
            .agg(F.max("weight").alias("weight"))
        )
        return ToxicityModel(
            terms, _find_benign_lookalikes(counts, ToxicityModel(terms))
        )

    # Calibrate on leave-one-out lexicons, so that each example is scored as if it were unseen text.
    loo_counts = [
        word_counts.filter(col(name) > 0).withColumn(name, col(name) - 1)
        for name in ("clean", "toxic")
    ]
    fit_jobs = [partial(fit_lexicon, counts) for counts in (word_counts, *loo_counts)]
    model, *model_by_label = run_concurrently(documents.sparkSession, fit_jobs)
    return replace(model, calibration=_fit_calibration(examples, model_by_label))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the text, so duplicate rows get the same score and other columns are not read. A null or
    empty text is scored as having no hits. Long texts are scanned in full, in linear time.
    """
    scored = documents.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return documents.filter(_score(model) < 0.5)


def _score(model: ToxicityModel) -> Column:
    return per_text(lambda texts: pa.array(model.scores(texts)), "double")


def _normalize_spellings(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak in those that contain a letter, and strip symbols."""
    lower = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lower))
    cleaned = pc.replace_substring_regex(
        lower.filter(has_non_alpha), r"^\PL+$|[^\pL\pM\pN]{2,}$", ""
    )
    for symbol, letter in _LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, symbol, letter)
    return pc.replace_with_mask(
        lower, has_non_alpha, pc.replace_substring_regex(cleaned, r"[^\pL\pM\pN]+", "")
    )


def _is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), words.type)).to_numpy(
        zero_copy_only=False
    )


def _compute_context_weights(
    words: Words, spellings: pa.Array, hits: np.ndarray
) -> np.ndarray:
    """Return a weight multiplier for each hit, based on the surrounding words in the same text."""
    start = words.offsets[words.owners[hits]]
    end = words.offsets[words.owners[hits] + 1]

    def get_cue_distances(
        is_cue: np.ndarray, skip: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's distance to the last cue at least ``skip`` words before it and the first at or after it."""
        cues = np.concatenate(
            [[-1], np.flatnonzero(is_cue[words.ids]), [len(words.ids)]]
        )
        before = cues[np.searchsorted(cues, hits - skip, "right") - 1]
        after = cues[np.searchsorted(cues, hits)]
        return np.where(before >= start, hits - before, np.inf), np.where(
            after < end, after - hits, np.inf
        )

    def matches_regex(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    prev_open_dist, _ = get_cue_distances(matches_regex(f"^[{_QUOTES}]."))
    prev_close_dist, next_close_dist = get_cue_distances(
        matches_regex(f"[{_QUOTES}]$"), skip=1
    )
    is_quoted = (prev_open_dist < prev_close_dist) & (
        prev_open_dist + next_close_dist <= _QUOTE_WINDOW
    )
    is_reported = (
        np.minimum(*get_cue_distances(_is_in(spellings, _REPORTED_SPEECH_WORDS)))
        <= _CUE_WINDOW
    )
    is_addressed = (
        np.minimum(*get_cue_distances(_is_in(spellings, _SECOND_PERSON_WORDS)))
        <= _CUE_WINDOW
    )
    return np.select(
        [is_quoted, is_reported, is_addressed], [_QUOTED, _REPORTED, _ADDRESSED], 1.0
    )


def _split_and_normalize(texts: pa.Array) -> Words:
    words = split_words(texts, _SEPARATORS)
    return words.respelled(_normalize_spellings(words.vocabulary))


def _compute_dedup_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingles(split_words(pc.ascii_lower(texts)), _COPY_SHINGLE_WORDS)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Drop duplicates of earlier rows with the same label, returning at most one (``text``, ``label``) per doc id.

    Otherwise every rare word in a frequently duplicated toxic text would be learned as a term. A text is compared with
    the first text in each of its MinHash buckets, and dropped only if their exact similarity confirms a near-duplicate.
    """

    def compute_band_keys(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = _compute_dedup_shingles(texts)
        keys = np.zeros((len(texts), _COPY_BANDS), np.uint64)
        has_words = np.diff(offsets) > 0
        for band in np.repeat(np.arange(_COPY_BANDS), _BAND_HASHES):
            min_hashes = np.minimum.reduceat(
                hashes := mix64(hashes), offsets[:-1][has_words]
            )
            keys[has_words, band] = mix64(keys[has_words, band]) + min_hashes
        return matrix_to_list_array(keys.view(np.int64))

    keyed = labelled.withColumn(
        "row", struct("doc_id", xxhash64("text").alias("digest"))
    )
    signatures = stored(
        keyed.select(
            "row", "label", per_text(compute_band_keys, "array<bigint>").alias("bands")
        )
        .groupBy("label", col("row.digest").alias("digest"))
        .agg(F.min("row").alias("row"), first("bands").alias("bands"))
    )
    band_keys = signatures.select(
        "row", "label", posexplode("bands").alias("band", "key")
    )
    buckets = band_keys.selectExpr(
        "row AS later", "xxhash64(label, band, key) AS bucket"
    )
    aggregations = {"earlier": F.min("later"), "size": count("*")}
    collisions = with_group_totals(
        buckets, "bucket", "later", aggregations, having="size > 1"
    )
    candidate_pairs = stored(
        collisions.select("later", "earlier").filter("later != earlier").distinct()
    )
    retained_keys = (
        signatures.join(
            _find_near_duplicates(keyed, candidate_pairs), "row", "left_anti"
        )
        .groupBy(col("row.doc_id"))
        .agg(F.min("row").alias("row"))
    )
    # Safe to broadcast: the row count is bounded by the number of sampled labels.
    retained = keyed.join(broadcast(stored(retained_keys.select("row"))), "row")
    return retained.dropDuplicates(["doc_id"]).select("text", "label")


def _find_near_duplicates(keyed: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Return the ``later`` row of each pair whose shingle Jaccard similarity to ``earlier`` meets the threshold."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
        hashes, offsets = _compute_dedup_shingles(texts)
        return (set(hashes[start:end].tolist()) for start, end in pairwise(offsets))

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        pairs = zip(
            iter_shingle_sets(batch["text"]),
            iter_shingle_sets(batch["other"]),
            strict=True,
        )
        is_duplicate = [
            len(left & right) >= _COPY_SIMILARITY * len(left | right)
            for left, right in pairs
        ]
        yield {"row": batch["later"].filter(is_duplicate)}

    sides = candidate_pairs.withColumn("row", explode(array("later", "earlier")))
    texts = keyed.join(broadcast(sides.select("row").distinct()), "row").select(
        "row", sanitize_text().alias("text")
    )
    # Put the longer text of each pair in the "text" column, which determines the slice size.
    by_length = struct(octet_length("text"), "text")
    text_pairs = (
        texts.dropDuplicates(["row"])
        .join(sides, "row")
        .groupBy("later", "earlier")
        .agg(
            F.max(by_length)["text"].alias("text"),
            F.min(by_length)["text"].alias("other"),
        )
    )
    return map_slices(
        text_pairs,
        verify_candidates,
        f"row {candidate_pairs.schema['later'].dataType.simpleString()}",
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        words = _split_and_normalize(batch["text"])
        word_ids, text_indices, _ = words.per_text()
        counts = np.bincount(
            2 * word_ids + batch["label"].to_numpy()[text_indices],
            minlength=2 * len(words.vocabulary),
        )
        yield {"word": words.vocabulary, "clean": counts[0::2], "toxic": counts[1::2]}

    partial_counts = map_slices(
        examples, count_batch, "word string, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _term_weight(examples: DataFrame, word_counts: DataFrame) -> Column:
    """Return a weight from 0 to 1 that combines the confidence and precision with which a word predicts toxicity."""
    (base_rate,) = examples.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()
    prior_odds = _EXPECTED_TERMS / (
        _EXPECTED_TERMS + word_counts.filter("toxic + clean >= 2").count()
    )
    evidence_for = col("toxic") * math.log(_TERM_PRECISION / base_rate) + math.log(
        prior_odds
    )
    evidence_against = col("clean") * math.log((1 - base_rate) / (1 - _TERM_PRECISION))
    weight = expr("pow(toxic / (toxic + clean), 2)") / (
        1 + exp(evidence_against - evidence_for)
    )
    return when(col("toxic") >= 2, weight).otherwise(0.0)


def _find_benign_lookalikes(
    word_counts: DataFrame, model: ToxicityModel
) -> StoredWords:
    """Find words that fuzzy-match a model term but occur in at least as many clean examples as toxic ones."""
    matches_term = per_text(
        lambda words: pa.array(model.lexicon.match(words)[0] != NO_TERM), "boolean"
    )
    lookalikes = (
        word_counts.filter("clean >= toxic")
        .withColumnRenamed("word", "text")
        .filter(matches_term)
    )
    return StoredWords.of(
        lookalikes.selectExpr("text AS word", "0D AS weight").hint("rebalance")
    )


def _fit_calibration(
    examples: DataFrame, model_by_label: Sequence[ToxicityModel]
) -> Logistic:
    def extract_features(label: int, model: ToxicityModel) -> DataFrame:
        features = per_text(
            lambda texts: matrix_to_list_array(model.features(texts)), "array<double>"
        )
        return examples.filter(col("label") == label).select(
            features.alias("features"), "label"
        )

    table = union_by_name(
        starmap(extract_features, enumerate(model_by_label))
    ).toArrow()
    return _DEFAULT_CALIBRATION.refitted(
        pc.list_flatten(table["features"]).to_numpy(), table["label"].to_numpy()
    )
