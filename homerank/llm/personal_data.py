"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns are always reported.  Text that only resembles them (an address
written with "(at)", a phone number without country code) is a candidate on
which labelers vote: its shape, lists of known names and prefixes, a checksum,
and the words before it.  Expectation-maximisation estimates how reliable each
labeler is from their agreement alone, and its verdicts train a classifier of
candidates, which decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.llm.words import batches

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Only a run's first digit can begin an address, so that long runs cost nothing.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPELLED = re.compile(r"\s?(?:\(at\)|\[at\]|\{at\}|\s@\s)\s?", re.I)
SPELLED_DOMAIN = re.compile(r"[a-z0-9-]+(?:\s?(?:\.|\(dot\)|\[dot\]|\{dot\})\s?[a-z0-9-]+)+", re.I)
LOOSE = re.compile(r"\(?[0-9][0-9()\x20./-]{5,30}[0-9]")

#: Endings of widely used mail domains.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "dk", "uk", "eu")
#: First digits of the large card issuers.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Words that announce each kind.
CONTEXT = {
    "email": ("mail", "email", "e-mail", "contact", "write", "kontakt", "correo", "courriel"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"),
}


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 1) % 9 + 1 if digit else 0
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from the @ sign,
    so that long runs of letters cost nothing."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Every span of the strict patterns, by kind and start."""
    out = [("email", *span) for span in emails(text)]
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            out.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", found[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in found[0]) <= 15:
                out.append(("phone", *found.span()))
    return out


def candidates(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans that resemble personal data and overlap no strict one."""
    out = []
    for sign in SPELLED.finditer(text):
        start = sign.start()
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        end = SPELLED_DOMAIN.match(text, sign.end())
        if start < sign.start() and end:
            out.append(("email", start, end.end()))
    for found in LOOSE.finditer(text):
        digits = sum(c.isdigit() for c in found[0])
        if 7 <= digits <= 19:
            out.append(("card" if digits >= 13 else "phone", *found.span()))
    if strict and out:
        taken = bytearray(len(text))
        for _, start, end in strict:
            taken[start:end] = b"x" * (end - start)
        out = [c for c in out if taken.find(b"x", c[1], c[2]) < 0]
    return out


def votes_and_features(text: str, kind: str, start: int, end: int) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """What each labeler says (1 yes, -1 no, 0 nothing), and what the
    classifier sees of the candidate."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    before = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", text[max(0, start - 40):start].lower())[-3:]
    context = 1 if any(word in CONTEXT[kind] for word in before) else 0
    if kind == "email":
        shape = 1 if re.search(r"dot|\.", span, re.I) else -1
        known = 1 if span.lower().rstrip(")]}").endswith(DOMAINS) else -1
        check = -1 if re.search(r"\s@\s", span) else 1
    elif kind == "card":
        shape = 1 if re.fullmatch(r"[0-9]{4}([ -][0-9]{4}){3}", span) else 0 if span.isdigit() else -1
        known = 1 if digits.startswith(ISSUERS) else -1
        check = 1 if luhn(digits) and len(digits) >= 13 else -1
    else:
        shape = 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else 0 if len(digits) >= 9 else -1
        known = 1 if digits.startswith("00") else 0
        check = -1 if span.isdigit() or "/" in span or re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", span) else 0
    separators = "".join(sorted(set(re.sub(r"[^ ()./-]", "", span))))[:3]
    return ((shape, known, check, context),
            (f"digits {len(digits)}", f"signs {separators}", f"context {context}", f"shape {shape}", f"check {check}"))


@dataclass
class SpanClassifier:
    """Naive Bayes over the features of a candidate, by kind."""

    prior: dict[str, float]
    weights: dict[tuple[str, str], float]

    def accepts(self, kind: str, features: tuple[str, ...]) -> bool:
        if kind not in self.prior:
            return False
        return self.prior[kind] + sum(self.weights.get((kind, f), 0.0) for f in features) > 0

    def spans(self, text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """The strict spans and the candidates that the classifier accepts."""
        return strict + [c for c in candidates(text, strict) if self.accepts(c[0], votes_and_features(text, *c)[1])]


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by
    expectation-maximisation: labelers err independently, each at its own rate."""
    belief = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1) + 0.5))
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * (1 - belief), counts * belief)):
            logs[:, side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in range(votes.shape[1]):
                # A vote for the truth is expected more often than one against it.
                share = np.array([weight[votes[:, labeler] == v].sum() for v in (-1, 0, 1)]) + (
                    (1, 1, 4) if side else (4, 1, 1))
                logs[:, side] += np.log(share / share.sum())[votes[:, labeler] + 1]
        belief = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return belief


def learn_spans(docs: DataFrame) -> SpanClassifier:
    """Train on the candidates of all ``docs``.  Only counts of vote and
    feature patterns, whose number is limited, reach the driver."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in batches(source):
            for text in part["text"].to_pylist():
                for kind, start, end in candidates(text or "", strict_spans(text or "")):
                    votes, features = votes_and_features(text, kind, start, end)
                    found["|".join([kind, ",".join(map(str, votes)), *features])] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["pattern", "number"])

    by_kind = defaultdict(list)
    for row in docs.select("text").mapInArrow(count, "pattern string, number long").groupBy("pattern").agg(
            F.sum("number").alias("number")).collect():
        kind, votes, *features = row.pattern.split("|")
        by_kind[kind].append(([int(v) for v in votes.split(",")], features, row.number))
    prior, weights = {}, {}
    for kind, rows in by_kind.items():
        counts = np.array([n for *_, n in rows], float)
        belief = reliabilities(np.array([v for v, *_ in rows]), counts)
        yes, no = float(counts @ belief) + 0.5, float(counts @ (1 - belief)) + 0.5
        prior[kind] = float(np.log(yes / no))
        sums = defaultdict(lambda: [0.1, 0.1])
        for (_, features, n), b in zip(rows, belief):
            for feature in features:
                sums[feature][0] += n * b
                sums[feature][1] += n * (1 - b)
        for feature, (a, b) in sums.items():
            weights[kind, feature] = float(np.log(a / yes) - np.log(b / no))
    return SpanClassifier(prior, weights)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``strict`` and ``spans`` for each row of ``docs`` (doc_id, text;
    other columns are ignored): arrays of (kind, start, end) in code points,
    end exclusive, by kind and start.  ``spans`` adds what the classifier
    accepts.  Null and empty texts have none."""
    model = learn_spans(docs)
    span = "array<struct<kind:string,start:long,end:long>>"

    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        order = lambda s: (KINDS.index(s[0]), s[1])
        for part in batches(source):
            strict = [strict_spans(text or "") for text in part["text"].to_pylist()]
            every = [model.spans(text or "", own) for text, own in zip(part["text"].to_pylist(), strict)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in sorted(own, key=order)] for own in found], kind)
                       for found in (strict, every)]
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *columns], ["doc_id", "strict", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, strict {span}, spans {span}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as <EMAIL>."""
    model = learn_spans(docs)

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        out, last = [], 0
        for kind, start, end in sorted(model.spans(text, strict_spans(text)), key=lambda s: s[1:]):
            if start >= last:
                out += [text[last:start], f"<{kind.upper()}>"]
            last = max(last, end)
        return "".join([*out, text[last:]])

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array([mask(t) for t in part["text"].to_pylist()], part.schema.field(at).type))

    return docs.mapInArrow(read, docs.schema)
