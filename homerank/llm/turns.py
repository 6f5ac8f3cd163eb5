"""Repair conversations: the cheapest edits that make the roles alternate.

A conversation should be ``(s?(ua)+)?``: perhaps a system turn, then pairs of user
and assistant, or nothing.  Turns are kept, given another role or deleted, and empty
turns are inserted.  A turn is one letter for its role and fault, and equal letters
that follow each other are one run.  What a run of n turns costs from any state to
any other is a product in min-plus algebra of the letter's matrix to powers of two,
which are computed once per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.llm.ordering import in_order, part
from homerank.session import stage

WHITE = " \t\n\v\f\r"
#: Roles count by their initials.
INITIALS = "sua"
#: Letters of turns: four for each fault, by role (system, user, assistant, another).
LETTERS = "abcdefghijklmnop"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
USER, ASSISTANT = 2, 3
#: The state after a user or assistant turn where only that role may follow.
NEXT = (USER, USER, ASSISTANT, USER)
#: The role of an inserted or changed turn, by the state after it.
GIVEN = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
#: What it costs to end in each state, all by inserted turns.
END = (0, 4, 2, 0)

Costs = tuple[int, ...]
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def follow(state: int, edit: str, letter: str) -> int | None:
    """The state after an edit of a turn, None where the edit is not allowed."""
    fault, role = divmod(LETTERS.index(letter), 4)
    if edit == DELETE:
        return state
    if edit == INSERT:
        return NEXT[state]
    if fault in (BLANK, DUPLICATE):
        return None
    if edit == REROLE:
        return NEXT[state]
    if role == 0:
        return 1 if state == 0 else None
    return role + 1 if role + 1 == NEXT[state] else None


def price(edit: str, letter: str) -> int:
    """What an edit costs; truncated turns that stay cost one more."""
    return COSTS[edit] + (edit in (KEEP, REROLE) and LETTERS.index(letter) // 4 == TRUNCATED)


def product(left: tuple[Costs, ...], right: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Cheapest way from state to state through both."""
    return tuple(tuple(min(left[i][k] + right[k][j] for k in STATES) for j in STATES) for i in STATES)


@cache
def power(letter: str, exponent: int) -> tuple[Costs, ...]:
    """Costs from state to state of ``2 ** exponent`` turns with this letter."""
    if exponent:
        half = power(letter, exponent - 1)
        return product(half, half)
    rows = []
    for start in STATES:
        row, state, inserted = [NEVER] * 4, start, 0
        for _ in STATES:  # further insertions only return to earlier states
            for edit in (KEEP, REROLE, DELETE):
                after = follow(state, edit, letter)
                if after is not None:
                    row[after] = min(row[after], inserted + price(edit, letter))
            state, inserted = NEXT[state], inserted + COSTS[INSERT]
        rows.append(tuple(row))
    return tuple(rows)


def before(letter: str, count: int, after: Costs) -> Costs:
    """Cheapest cost to the end from each state before a run, given that after it."""
    exponent = 0
    while count:
        if count & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after)) for row in power(letter, exponent))
        count, exponent = count >> 1, exponent + 1
    return after


def turn_edits(letter: str, state: int, after: Costs) -> tuple[str, int]:
    """The least of the cheapest edits up to and with one turn, and the state after it."""
    own, edits = before(letter, 1, after), ""
    while not edits or edits[-1] == INSERT:
        for edit in sorted(COSTS):
            to = follow(state, edit, letter)
            if to is not None and price(edit, letter) + (own if edit == INSERT else after)[to] == own[state]:
                edits, state = edits + edit, to
                break
    return edits, state


def run_edits(letter: str, count: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run, half by half, and the state after it."""
    if count == 1:
        return turn_edits(letter, state, after)
    rest = count // 2
    first, state = run_edits(letter, count - rest, state, before(letter, rest, after))
    second, state = run_edits(letter, rest, state, after)
    return first + second, state


def repair(letters: str) -> tuple[int, str]:
    """Cost and edits of a conversation: of the cheapest, the first in ASCII order."""
    runs = [(letter, sum(1 for _ in run)) for letter, run in groupby(letters)]
    costs = [END]
    for letter, count in reversed(runs):
        costs.append(before(letter, count, costs[-1]))
    total, state, edits = costs.pop()[0], 0, []
    for letter, count in runs:
        own, state = run_edits(letter, count, state, costs.pop())
        edits.append(own)
    return total, "".join(edits) + INSERT * (END[state] // COSTS[INSERT])


def examine(letters: str) -> tuple:
    """The numbers of COUNTS and the edits of one conversation."""
    faults = [sum(map(letters.count, LETTERS[4 * fault:4 * fault + 4])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = [LETTERS.index(letter) % 4 for letter in letters]
    illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
    return *faults, illegal, *repair(letters)


examine_short = lru_cache(1 << 14)(examine)


def examined(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        found = [(examine if len(x) > 100 else examine_short)(x) for x in batch["letters"].to_pylist()]
        *counts, audits = zip(*found) if found else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["gaps"], *[pa.array(c, pa.int64()) for c in counts], pa.array(audits, pa.string())],
            ["conv_id", "gaps", *COUNTS, "audit"])


class RepairedText:
    """Digest of a repaired conversation, whose turns pass one by one."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.digest, self.gap = audit, 0, 0, sha256(), ""
        self._insert()

    def _add(self, role: str, text: str) -> None:
        self.digest.update(f"{self.gap}{role}:{text}".encode())
        self.gap = "\n"

    def _give(self) -> str:
        self.state = NEXT[self.state]
        return GIVEN[self.state]

    def _insert(self) -> None:
        while self.audit.startswith(INSERT, self.at):
            self._add(self._give(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        edit = self.audit[self.at]
        if edit == REROLE:
            self._add(self._give(), text)
        elif edit == KEEP:
            self.state = INITIALS.index(role[0]) + 1
            self._add(role, text)
        self.at += 1
        self._insert()


def digests(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation: a row with its edits comes first, then its turns."""
    own, conv = None, None
    for batch in source:
        done = []
        for conv_id, audit, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if audit is None:
                own.turn(role, text)
                continue
            if own:
                done.append((conv, own.digest.hexdigest()))
            own, conv = RepairedText(audit), conv_id
        yield _digest_rows(done)
    if own:
        yield _digest_rows([(conv, own.digest.hexdigest())])


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id,
    ``gaps`` (missing turn numbers), the numbers of turns by first fault (``blank``,
    ``duplicate`` of an earlier one, ``truncated``: no full stop at the end),
    ``illegal`` neighbours, ``cost`` and ``audit`` of the repair (letters K, R, D
    and I) and ``repaired_sha256`` of the repaired ``role:text`` lines.

    Turns go by number, null first; equal numbers by role and digest of the text.
    Null roles and texts count as one space, turns without conv_id as one
    conversation; other columns are ignored.  Turns are sorted and marked over all
    tasks.  One task handles a letter for each turn of a conversation, and another
    lets its texts pass one by one, since their digest has to be taken in order.
    """
    order = ["conv_id", "turn", "role", "digest"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    placed = in_order(rows.select(*order, fault.alias("fault")), order)

    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") == BLANK) | F.col("first"), F.col("fault")).otherwise(DUPLICATE)
    role = F.pmod(F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))) - 1, F.lit(4))
    letters = placed.join(first, "at", "left").select("conv_id", "at", F.char(ord(LETTERS[0]) + 4 * fault + role).alias("letters"))
    for groups, place in ((["conv_id", part().alias("part")], "at"), (["conv_id"], "part")):
        run = F.array_sort(F.collect_list(F.struct(place, "letters")))
        letters = letters.groupBy(*groups).agg(F.array_join(F.transform(run, lambda x: x["letters"]), "").alias("letters"))

    gaps = placed.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = stage(letters.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "letters").mapInArrow(
        examined, f"conv_id long, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, audit string"), "audits")

    texts = (found.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id")
             .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest"))
    repaired = texts.select("conv_id", "audit", "role", "text").mapInArrow(digests, "conv_id long, repaired_sha256 string")
    repaired = repaired.withColumnRenamed("conv_id", "of")
    return found.join(repaired, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
