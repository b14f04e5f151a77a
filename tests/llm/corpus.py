"""Small synthetic test corpora and helpers to load them."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\v\f",
    "one",
    "naïve 😀 日本語 ǅ İ",
    "a\x00b",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "salt bucket anchor start key row page count size rate score base class_id".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_vocabulary(alphabet, size, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


WORDS = make_vocabulary("abcdefghijklmnopqrstuvwxyzé", 3000)


def make_random_text(rng, n_words, vocabulary=WORDS):
    return " ".join(rng.choices(vocabulary, k=n_words))


def apply_random_edits(rng, text, n_edits):
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
    return " ".join(words)


def make_docs_df(spark, texts):
    """Build a DataFrame of ``doc_id``, ``text`` and extra columns with conflicting names.

    Each item is either a ``(doc_id, text)`` pair or a text, whose index becomes its ID.
    """
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(pairs), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def write_corpus(output_dir, documents=(), labels=(), embeddings=()):
    """Write the three corpus tables to Parquet from dicts. Missing keys become nulls."""
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
        ("embeddings", embeddings, EMBEDDINGS_SCHEMA),
    ):
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
