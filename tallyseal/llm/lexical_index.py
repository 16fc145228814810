"""An inverted index stratified by document length.

A term's impact in a document depends only on its term frequency and the document's length normaliser. Documents with
the same normaliser form a stratum, and a term's postings within a stratum are grouped into runs by descending frequency.
Impacts are therefore computed once per run, and the first run gives the term's upper bound in that stratum.

The index is a Parquet table of segments, each a self-contained index over a few megabytes of documents. Segments are
built map-side, so there is no shuffle, and frequent terms and common lengths cannot become hot keys.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyseal.llm.arrays import offsets_of, run_sums, find_runs
from tallyseal.llm.packets import PACKET_TYPE, pack, unpack
from tallyseal.llm.tasks import map_slices, per_text
from tallyseal.llm.words import Words, count_words, split_words
from tallyseal.sources.tables import create_literal_df

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

_SEGMENTS_SCHEMA = f"terms array<string>, holders array<int>, packet {PACKET_TYPE}"
_TOTALS_SCHEMA = "documents bigint, terms bigint"

# Each row holds an entire segment, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Segment:
    """An index segment. A term has one posting list per stratum it occurs in, with one run per term frequency.

    ``term_lists``, ``list_runs`` and ``run_postings`` hold each level's offsets into the next. Postings are indices
    into ``doc_ids``, and strata are indices into ``normalisers``.
    """

    terms: pa.Array
    term_lists: np.ndarray
    list_runs: np.ndarray
    run_postings: np.ndarray
    list_strata: np.ndarray
    run_frequencies: np.ndarray
    postings: np.ndarray
    normalisers: np.ndarray
    doc_ids: np.ndarray
    id_is_null: np.ndarray

    @classmethod
    def of(cls, words: Words, doc_ids: pa.Array, normalisers: np.ndarray) -> "Segment":
        normalisers, strata = np.unique(normalisers, return_inverse=True)
        term, document, frequency = words.per_text()
        radix = int(frequency.max()) + 1
        sort_keys = (term * len(normalisers) + strata[document] + 1) * radix - frequency
        order = np.argsort(sort_keys, kind="stable")

        run_starts, run_sizes = find_runs(sort_keys[order])
        list_keys, remainders = np.divmod(sort_keys[order[run_starts]], radix)
        list_starts, list_sizes = find_runs(list_keys)
        list_terms, list_strata = np.divmod(list_keys[list_starts], len(normalisers))
        offsets = map(offsets_of, (np.bincount(list_terms), list_sizes, run_sizes))
        id_arrays = (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().cast(pa.int64()).to_numpy(),
        )
        return cls(
            words.vocabulary,
            *offsets,
            list_strata,
            radix - remainders,
            document[order],
            normalisers,
            *id_arrays,
        )

    @classmethod
    def from_rows(cls, batch: pa.RecordBatch) -> Iterator["Segment"]:
        for terms, arrays in zip(batch["terms"], unpack(batch["packet"]), strict=True):
            yield cls(terms.values, *map(offsets_of, arrays[:3]), *arrays[3:])

    def as_row(self) -> dict:
        """Serialise to a row. Terms and document frequencies (``holders``) can be read without the postings."""
        terms, *arrays = vars(self).values()
        doc_frequencies = run_sums(
            np.diff(self.run_postings), self.list_runs[self.term_lists]
        )
        term_arrays = {
            "terms": terms.cast(pa.string()),
            "holders": doc_frequencies.astype(np.int32),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(terms)], values)
            for name, values in term_arrays.items()
        }
        return columns | {"packet": [pack(*map(np.diff, arrays[:3]), *arrays[3:])]}


@dataclass(frozen=True)
class LexicalIndex:
    """A handle to an index stored in ``folder``."""

    spark: SparkSession
    folder: str

    def segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            f"{self.folder}/segments"
        )

    def size(self) -> int:
        """Return the number of documents with at least one term."""
        return (
            self.spark.read.schema(_TOTALS_SCHEMA)
            .parquet(f"{self.folder}/totals")
            .first()
            .documents
        )


def extract_terms(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def build_index(
    documents: DataFrame,
    folder: str,
    length_norm_percent: int = 90,
    segment_bytes: int = 8 << 20,
) -> LexicalIndex:
    """Index each row's ``text`` by ``doc_id`` and write the index to a new folder. The input is scanned twice.

    Given N documents with L terms in total, a document with n terms has the normaliser ``100 - b + b * n * N // L``,
    where b is ``length_norm_percent``. Null or empty texts have no terms and are not counted. Duplicate rows are
    counted separately, and other columns are not read. Each segment covers about ``segment_bytes`` of text and needs
    roughly thirty times that in memory to build; longer texts are not split.
    """
    texts = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    lengths = texts.select(
        per_text(
            lambda batch: pa.array(count_words(batch, _SEPARATORS)), "bigint"
        ).alias("terms")
    )
    n_documents, n_terms = totals = lengths.selectExpr(
        "count_if(terms > 0)", "coalesce(sum(terms), 0)"
    ).first()

    def build_segment(batch: pa.RecordBatch) -> Iterator[dict]:
        words = extract_terms(batch["text"])
        if len(words.ids):
            # Use Python integers because the product can overflow 64 bits on a large corpus.
            scaled_lengths = [
                length_norm_percent * length * n_documents // n_terms
                for length in words.counts.tolist()
            ]
            yield Segment.of(
                words,
                batch["doc_id"],
                100 - length_norm_percent + np.array(scaled_lengths),
            ).as_row()

    map_slices(texts, build_segment, _SEGMENTS_SCHEMA, segment_bytes).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(f"{folder}/segments")
    create_literal_df(documents.sparkSession, [totals], _TOTALS_SCHEMA).write.parquet(
        f"{folder}/totals"
    )
    return LexicalIndex(documents.sparkSession, folder)
