"""The hash tree against one built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from homerank.llm import hash_tree

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(digests: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf's path joined."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + arity] for i in range(0, len(digests), arity)]
        for proof, place in zip(proofs, places):
            proof.append("".join(d for i, d in enumerate(runs[place // arity]) if i != place % arity))
        digests, places = [h("".join(run)) for run in runs], [place // arity for place in places]
    return digests[0], proofs


def plain_manifest(rows, arity: int) -> dict:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row[:5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = [grow([d for *_, d in sorted(sources[name])], arity) for name in names]
    root, above = grow([subroot for subroot, _ in grown], arity)
    return {(own[1] if own[0] else None, own[2]): (subroot, root, "".join(proof + top))
            for name, (subroot, proofs), top in zip(names, grown, above)
            for own, proof in zip(sorted(sources[name]), proofs)}


def odd_rows() -> list:
    """Made-up rows: nulls, an empty source, one large source, a repeated row."""
    rows = [(i, "big", "da", 2 * i, f"text {i}\n") for i in range(59)]
    rows += [(100 + i, source, None, None, text) for i, (source, text) in enumerate(
        [(None, "x"), ("", None), ("é", ""), ("z", "ø\n"), ("z", "y"), (None, "x"), ("a", "b" * 100_000)])]
    return [row + ("t", "d") for row in [*rows, (7, "big", "da", 14, "text 7\n"), (None, "z", "en", 1, "n")]]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest(spark, arity):
    rows = odd_rows()
    wanted = plain_manifest(rows, arity)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("mark", F.length("text"))
    found = hash_tree.manifest(docs, arity, keep=("mark",)).select(
        "doc_id", "mark", *[hash_tree.hexed(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        hash_tree.siblings(F.col("path")).alias("proof"),
        (hash_tree.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("fits"),
        (hash_tree.fold(F.unhex(F.sha2(F.lit("other"), 256)), F.col("path")) == F.col("root")).alias("other_fits")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id != 7:  # the repeated row has two places
            assert (row.subroot, row.root, row.proof) == wanted[row.doc_id, row.leaf]
        assert row.fits and not row.other_fits
    assert {(row[0], None if row[4] is None else len(row[4])) for row in rows} == {(row.doc_id, row.mark) for row in found}


def test_few_rows(spark):
    one = spark.createDataFrame(odd_rows()[:1], SCHEMA)
    row = hash_tree.manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert hash_tree.manifest(one.limit(0)).collect() == []
