"""Small synthetic corpora and helpers for the tests."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    """a a.b bit block bucket count fit group id_hash ids kept length line number offset
    place rank rejected root row score shard spans task text_hash words _salt""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÀÉÎ İıſK ΣΑΣ ẞ\u00a0no\u2003break\x1c\x85",
    "😀 𝒳 日本語 \ufeff\x00 e\u0301",
    "line\r\nline\r\n\n\nline\n",
]


def documents(spark, texts, ids=None, **extra_columns):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(table)).repartition(2)


def create_docs_df(spark, rows):
    """Create a documents DataFrame from ``(id, text)`` pairs."""
    ids, texts = zip(*rows)
    return documents(spark, texts, ids)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(table):
    return table.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result, original):
    assert result.dtypes == original.dtypes
    assert {tuple(row[-len(CONFLICTING_COLUMNS) :]) for row in result.collect()} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def generate_text(seed, n_words, letters="etaoinshrdlucmfw"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a in components:
        for b in components:
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components
