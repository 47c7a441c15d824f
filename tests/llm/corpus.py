"""Synthetic documents for testing the corpus operators."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = [
    "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyzäé", k=2 + n % 9))
    for n in range(3000)
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score label digest party shard origin row cuts lines chunk node root kept start ids fold item_id "
    "term count block runs key length piece partition"
).split()


def generate_text(seed, n_words):
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=n_words))


def replace_random_words(text, fraction, seed=0):
    """Replace approximately `fraction` of the words in `text` with new random words."""
    rng = random.Random(seed)
    return " ".join(
        f"new{rng.getrandbits(40)}" if rng.random() < fraction else word
        for word in text.split(" ")
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def make_edge_case_rows(first_id):
    """Build rows with null, empty, whitespace-only, special-character and very long texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "a\xa0b\x1cc d \0 \N{GRINNING FACE} ÄB",
        "x" * 70_000,
    ]
    return list(enumerate([*texts, generate_text("long", 60_000)], first_id))


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, adding a column for each name in `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def write_documents_table(output_dir, rows):
    """Write (doc_id, text) or (doc_id, text, lang, source) rows as the `documents` table and return `output_dir`."""
    doc_ids, texts, langs, sources = (
        zip(*((*row, "en", "web")[:4] for row in rows)) if rows else [()] * 4
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    pq.write_table(pa.table(columns), f"{output_dir}/documents.parquet")
    return str(output_dir)


def generate_large_text():
    """Generate about 20 MB of synthetic text."""
    rng = np.random.default_rng(0)
    return " ".join(
        np.array(VOCABULARY, object)[
            rng.choice(
                len(_ZIPF_WEIGHTS),
                3_000_000,
                p=np.divide(_ZIPF_WEIGHTS, sum(_ZIPF_WEIGHTS)),
            )
        ]
    )
