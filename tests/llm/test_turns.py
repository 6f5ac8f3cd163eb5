"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from homerank.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, at string, part string"


def plain_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits and lines of turns (role, text, fault) by trying all of them."""

    @cache
    def best(i: int, roles: str):
        """``roles``: what the repaired roles so far come down to."""
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        if i < len(rows):
            role, text, fault = rows[i]
            late = fault == "truncated"
            options.append(add(3, "D", None, best(i + 1, roles)))
            if fault not in ("blank", "duplicate"):
                if role and allowed(roles + role[0]):
                    options.append(add(late, "K", f"{role}:{text}", best(i + 1, shorter(roles + role[0]))))
                options += [add(2 + late, "R", f"{r}:{text}", best(i + 1, shorter(roles + r[0])))
                            for r in ("user", "assistant") if allowed(roles + r[0])]
        if len(roles) < 6:
            options += [add(2, "I", f"{r}:", best(i, roles + r[0])) for r in ("user", "assistant") if allowed(roles + r[0])]
        return min(options, default=(10 ** 9, "", ()))

    def allowed(roles: str) -> bool:
        return re.fullmatch("s?(ua)*u?", roles) is not None

    def shorter(roles: str) -> str:
        return roles[:1] * roles.startswith("s") + ("ua" * (len(roles) > 1) if roles[-1:] == "a" else roles[-1:] * (roles[-1:] == "u"))

    def add(cost, edit, line, rest):
        return cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]

    cost, audit, lines = best(0, "")
    return cost, audit, list(lines)


def plain_result(rows: list) -> tuple:
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", sha256((x if x is not None else " ").encode()).digest(),
                    x if x is not None else " ") for _, t, r, x, *_ in rows))
    seen, marked = set(), []
    for *_, role, _, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = [t for known, t, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, lines = plain_repair(marked)
    return (gaps, *[sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_repair(spark):
    own = random.Random(3)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "Same.", "é ü."]
    rows = [(conv, own.choice([None, *range(8)]) if own.random() < 0.2 else i, own.choice(
        ["user", "assistant"] * 4 + ["system", "tool", "", None]), own.choice(texts), "x", "y")
        for conv in [None, *range(150)] for i in range(own.randint(1, 8))]
    found = {row[0]: tuple(row[1:]) for row in turns.repair_conversations(
        spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(found) == 151
    for conv, result in found.items():
        assert result == plain_result([row for row in rows if row[0] == conv]), conv


def test_long_runs():
    """Powers give what steps one by one give."""
    for letter in turns.LETTERS:
        after = turns.END
        for _ in range(37):
            after = turns.before(letter, 1, after)
        assert after == turns.before(letter, 37, turns.END)
    cost, audit = turns.repair("b" * 100_000)
    assert (cost, len(audit)) == (100_000, 100_000)


def test_one_large_conversation(spark):
    """A made-up conversation over several partitions."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.", "", "") for i in range(3000)]
    row = turns.repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.cost, row.audit, row.illegal) == (0, "K" * 3000, 0)
    assert row.repaired_sha256 == sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()
    assert turns.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
