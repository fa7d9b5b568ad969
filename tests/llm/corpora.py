"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import sample_folder

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    *"row digest document text_id block group host path label example start ids spans".split(),
    *"shard slot size file index n_bytes n_words kept report _keys _metadata".split(),
    "Score",
    "a.b",
]


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.25:
            word = rng.choice(["the", "of", "and", "to", "in", "with"])
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + "." * (rng.random() < 0.08))
    return " ".join(words)


def replace_random_words(text, seed, n_replacements):
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Build null and duplicate ids, duplicate rows, and null, blank, repetitive and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, "ONE"),
        (6, generate_prose("twice", 90)),
        (6, generate_prose("twice", 90)),
        (7, generate_prose("first", 70)),
        (7, generate_prose("second", 70)),
        (None, generate_prose("nameless", 60)),
        (None, None),
        (8, "a" * 900),
        (9, "ha " * 400),
        (10, "naïve café 😀 日本語\x00 <|endoftext|> it's 3.14 İ é\x0b\x1c\x85 end"),
        (-11, generate_prose("long", 30_000)),
    ]


def documents(spark, rows, clashing=False):
    """Create a DataFrame of ``(doc_id, text)`` rows, optionally adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def load_sample_rows(table_name, *columns, size="sf0.01"):
    """Read the given columns of a sample table as a list of row tuples."""
    table = pq.read_table(
        sample_folder(size) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def split_on_whitespace(text):
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows):
    """Return rows as sorted tuples so they can be compared as multisets."""
    return sorted(map(tuple, rows), key=repr)
