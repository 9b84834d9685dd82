"""Plain-SQL statements of the marts, labels and roll-ups.

Each ``<query>.sql`` file states what one query returns, written as plain
joins and aggregations over the views business, review and users (and over
the marts, for roll-ups). They are an independent statement of each query,
used to check the DataFrame operators; they are written for DuckDB.

``statement(name)`` returns a self-contained statement: the marts a roll-up
reads are put in front as common table expressions.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)

# Marts and intermediate roll-ups that other statements read by name.
DEPENDENCIES = {
    "review_count_histogram": ["user_engagement"],
    "top_categories_by_reviews": ["category_analysis"],
    "most_active_users": ["user_engagement"],
    "user_category_shares": ["user_engagement"],
    "user_category_stats": ["user_engagement"],
    "sentiment_shares": ["user_sentiment"],
    "sentiment_stats": ["user_sentiment"],
    "compliment_type_shares": ["user_compliments"],
    "top_complimented_names": ["user_compliments"],
}


def names() -> list[str]:
    """Names of all statements, one per query."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _dependency_order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES.get(name, []):
        _dependency_order(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """A self-contained statement of query ``name``."""
    deps = _dependency_order(name, [])
    body = raw(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip_comments(raw(dep))}\n)" for dep in deps)
    body = _strip_comments(body).lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
