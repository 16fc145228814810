"""Small test corpora. All texts, insults and addresses are synthetic."""

import random
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

_COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_RARE_WORDS = [
    "".join(parts)
    for parts in product("ba ke mi no ru fa ze hi po gu ve xa".split(), repeat=3)
]

INSULTS = ("blockhead", "nincompoop", "dimwit", "numbskull")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "one",
    "?!",
    "Ünïcödé İSTANBUL \u212a 漢字かな 🙂🙂 ١٢٣ e\u0301",
    "nul\x00byte \x1c\x85 wide\u00a0 \u2003 \u3000  spaces \u2028 \n\n  end  ",
    "it's they'll I'M x'' 'd don't.'s <|endoftext|> 12,5% a--b",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "a" * 40_000,
    "la di da " * 20_000,
]

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "kept",
    "label",
    "node",
    "words",
    "position",
    "leaks",
    "measures",
    "ids",
    "_salt",
    "a.b",
)


def prose(seed: int, words: int = 200) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_COMMON_WORDS if rng.random() < 0.4 else _RARE_WORDS)
        for _ in range(words)
    )


def replace_random_words(
    text: str, seed: int, num_edits: int, words=_RARE_WORDS
) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with samples from ``words``."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(words)
    return " ".join(tokens)


def documents(spark, texts, lang="en"):
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    columns = {
        "doc_id": range(len(texts)),
        "text": pa.array(texts, pa.string()),
        "lang": [lang] * len(texts),
    }
    return spark.createDataFrame(
        pa.table(columns | {"source": ["web"] * len(texts)})
    ).coalesce(2)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row[0])


BENCHMARK_ITEM = prose(9000, 30)

# IDs of the documents in the edge-case corpus that are suitable for training.
CLEAN_IDS = [*range(40), 300, 500, 500, 501, None]


@cache
def odd_documents() -> list[tuple]:
    """Return the (doc_id, text) pairs of the edge-case corpus.

    Covers clean and toxic prose, duplicates, benchmark contamination, low-quality and edge-case texts, a 2 MB
    document, and null and duplicate IDs.
    """
    return [
        *((doc_id, prose(doc_id)) for doc_id in range(40)),
        *(
            (doc_id, replace_random_words(prose(doc_id), doc_id, 6, INSULTS))
            for doc_id in range(40, 56)
        ),
        (100, prose(0)),
        (101, replace_random_words(prose(1), 1, 1)),
        (
            102,
            f"{prose(102)} {BENCHMARK_ITEM}. Released under the MIT License, or CC BY-NC.",
        ),
        (103, "!! ".join(prose(103).upper().split())),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (300, prose(300, 400_000)),
        *[
            (500, prose(500)),
            (500, prose(499)),
            (501, prose(501)),
            (501, prose(501)),
            (None, prose(502)),
            (None, None),
        ],
    ]


def write_corpus(output_dir, empty=False) -> str:
    ids, texts = zip(*odd_documents(), strict=True)
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://a.example.org/es/3",
        "HTTP://X.COM/de/3?q",
        *["x://com/fr/7/"] * 2,
    ]
    labels = [(doc_id, 1, int(doc_id >= 40)) for doc_id in range(56)]
    labels += [
        (103, 0, 0),
        (211, 0, 0),
        (None, 1, 1),
        (200, None, None),
        (3, 1, 0),
        (500, 0, 0),
        (500, 1, 1),
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [None if index % 9 == 0 else "en" for index in range(len(ids))],
            "source": [None if index % 7 == 0 else "web" for index in range(len(ids))],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "pages": {
            "page_id": [0, 1, 2, None, 4, 4, 6, 6],
            "url": urls,
            "html": [None, "", *["<title>Hi</title>"] * 6],
        },
        "labels": dict(
            zip(("doc_id", "quality", "toxic"), zip(*labels, strict=True), strict=True)
        ),
        "benchmark": {
            "item_id": [1, 1, 2, None, 4],
            "text": [*[BENCHMARK_ITEM] * 2, None, prose(9001, 9), ""],
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        for extra_col in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(extra_col, pa.array(["extra"] * len(table)))
        pq.write_table(table[:0] if empty else table, output_dir / f"{name}.parquet")
    return str(output_dir)
