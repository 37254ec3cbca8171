"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from staymark.operators.frames import small_table

SYLLABLES = ("an", "ble", "er", "ing", "on", "re", "sh", "th", "ti", "ü", "é", "ou")

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "key",
    "id",
    "ids",
    "tie",
    "doc_key",
    "row_key",
    "block",
    "bucket",
    "node",
    "label",
    "score",
    "kept",
    "host",
    "path",
    "start",
    "segment",
    "draw",
    "size",
    "content",
    "position",
    "_slice",
    "c",
    "col",
    "features",
    "odd.name",
    "point",
    "cluster",
    "distance",
    "nearest",
    "form",
    "removed",
    "n_words",
    "places",
)


def generate_text(seed, num_words=120):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = []
    for index in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        words.append(
            word.capitalize() if index % 9 == 0 else word + "." * (index % 9 == 8)
        )
    return " ".join(words)


def make_edge_case_docs():
    """Return ``(doc_id, text)`` edge cases.

    Covers nulls, blanks, duplicate rows, a duplicate ID, rare characters and long texts.
    """
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, None),
        (4, None),
        (5, ""),
        (6, " \n\t  "),
        (
            7,
            "It's 2024; I'll pay 3.50€ <|endoftext|> 東京 😀 é İstanbul ΟΔΟΣ\x00\x1c\x85\xa0 x  \n",
        ),
        (-8, generate_text(8, 40_000)),
        (2**40, "a" * 20_000),
    ]


def documents(spark, rows, ddl="doc_id long, text string", partitions=3):
    """Build a repartitioned DataFrame from ``rows`` with extra columns to test name collisions."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CLASHING_NAMES
        if f" {name} " not in f" {ddl}"
    ]
    return (
        small_table(spark, rows, ddl).repartition(partitions).select("*", *extra_cols)
    )


def write_corpus(spark, folder, docs=(), labels=(), benchmark=(), embeddings=()):
    """Write the corpus tables to ``folder`` as Parquet and return its path."""
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
        "embeddings": (embeddings, "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, ddl) in tables.items():
        path = Path(folder, f"{name}.parquet")
        small_table(spark, rows, ddl).coalesce(2).write.parquet(str(path))
    return str(folder)


def summarize_links(ids, adjacency):
    """Find connected components from a dense adjacency matrix.

    Return ``(id, n_links, class_id)`` for each row and the representative ID of each component.
    """
    num_nodes = len(ids)
    neighbours = [
        [j for j in range(num_nodes) if j != i and adjacency[i][j]]
        for i in range(num_nodes)
    ]
    rows, representative_ids, visited = [], [], set()
    for root in sorted(
        range(num_nodes), key=lambda node: (ids[node] is None, ids[node] or 0)
    ):
        if root not in visited:
            representative_ids.append(ids[root])
            visited.add(root)
            queue = [root]
            for node in queue:
                rows.append((ids[node], len(neighbours[node]), ids[root]))
                queue += [
                    neighbour
                    for neighbour in neighbours[node]
                    if neighbour not in visited
                ]
                visited.update(neighbours[node])
    return rows, [(id_,) for id_ in representative_ids]
