"""SQL statements stating what some queries return, for testing the Spark
plans against DuckDB over the same tables (registered as views by name)."""

from __future__ import annotations

from importlib import resources

STATEMENTS = {
    "page_keys": "page_keys.sql",
    "parse_seen_ids": "parsed_seen_ids.sql",
    "mark_seen": "seen_list.sql",
}


def statement(query: str) -> str:
    """The SQL for ``query``, with any statement it builds on inlined."""
    text = resources.files(__package__).joinpath(STATEMENTS[query]).read_text()
    if "{parsed_seen_ids}" in text:
        text = text.replace("{parsed_seen_ids}", statement("parse_seen_ids"))
    return text
