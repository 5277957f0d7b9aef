"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Callable, Sequence

import duckdb

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "identity",
        "document",
        "digest",
        "node",
        "group",
        "size",
        "copies",
        "rank",
        "key",
        "count",
    ),
    *(
        "origin",
        "removed",
        "spans",
        "shard",
        "slot",
        "fold",
        "marks",
        "score",
        "a.b",
        "_range",
    ),
)


def with_conflicting_columns(df):
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def words(seed, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(seed, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(seed, count, alphabet))


def brute_force_clusters(rows: Sequence[tuple], is_linked: Callable) -> list[tuple]:
    """Compare all pairs of (id, content) rows; return each row's ID, cluster ID and link count."""
    neighbors = [
        [j for j, (_, other) in enumerate(rows) if j != i and is_linked(content, other)]
        for i, (_, content) in enumerate(rows)
    ]
    expected = []
    for i, (row_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        expected.append((row_id, min(member_ids, default=None), len(neighbors[i])))
    return expected


def run_corpus_sql(source_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL on the corpus tables in ``source_dir`` and return the rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "embeddings", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return conn.execute(sql).fetchall()
