"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the words that two examples or more have.
Words that tell the labels apart weigh more.  The nearest examples by cosine vote,
closer ones more, and the votes of the examples on each other calibrate the score.

Search is exact.  Examples that resemble each other stand in one block, and an
inverted index has each word's largest weight in each block.  From it follows the most
that a block can reach, so only blocks that may hold one of the nearest examples are
compared with a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.llm.words import batches
from homerank.session import stage

#: Everything in ASCII but letters separates words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Labelled documents that are learnt from at most.
EXAMPLES = 4000
#: Examples of one block.
BLOCK = 32
#: Examples around which the others are gathered into blocks.
CENTRES = 128
#: Blocks that are looked at first.
FIRST = 8
#: Examples that vote.
NEIGHBOURS = 25


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SEPARATORS).split()


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def text_hash(text: str | None) -> int:
    return xxhash.xxh3_64_intdigest((text or "").encode())


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def nearest_centres(vectors: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Which of some vectors each one is most like."""
    chosen = vectors[::max(1, len(vectors) // CENTRES)][:CENTRES]
    centres = np.zeros((size, len(chosen)), np.float32)
    for i, (at, weights) in enumerate(chosen):
        centres[at, i] = weights
    return np.array([int((weights @ centres[at]).argmax()) for at, weights in vectors], np.int64)


class Vocabulary(dict):
    """Numbers of known words, -1 for others, remembered for the words met lately, and
    how much each known word weighs."""

    def __init__(self, known: np.ndarray, weights: np.ndarray | None = None, most: int = 300_000):
        """``known``: rising hashes of the words."""
        super().__init__()
        self.known, self.weights, self.most = known, weights, most
        self.numbers = {own: i for i, own in enumerate(known.tolist())}

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.known, self.weights, self.most)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.numbers.get(word_hash(word), -1)
        return value

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words of a text, and how often each occurs."""
        found = Counter(words(text))
        at = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        return at[at >= 0], np.fromiter(found.values(), np.int64, len(found))[at >= 0]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words and their weights, of length 1 together."""
        at, times = self.counts(text)
        own = (1 + np.log(times)) * self.weights[at]
        return at, (own / np.sqrt((own ** 2).sum()) if len(at) else own).astype(np.float32)


class ExampleIndex:
    """Labelled examples in blocks: an inverted index whose entries go by word and block,
    with the largest weight of each word in each block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, ids: np.ndarray,
                 texts: np.ndarray, size: int, block: int = BLOCK):
        """``texts`` are hashes of the examples' texts, ``size`` is the number of known words."""
        has = np.array([len(at) > 0 for at, _ in vectors], bool)
        silent = toxic[~has]
        self.overall = float((toxic.sum() + 1) / (len(toxic) + 2))
        #: Share of toxic ones among the examples without words.
        self.silent = float((silent.sum() + self.overall) / (len(silent) + 1))
        order = np.flatnonzero(has)
        order = order[np.lexsort((ids[order], nearest_centres([vectors[i] for i in order], size)))]
        self.toxic, self.ids, self.block = toxic[order], ids[order], block
        self.by_text = np.argsort(texts[order], kind="stable")
        self.texts = texts[order][self.by_text]

        examples = np.repeat(np.arange(len(order), dtype=np.int32), [len(vectors[i][0]) for i in order])
        found = np.concatenate([vectors[i][0] for i in order] or [np.empty(0, np.int64)])
        by_word = np.lexsort((examples, found))
        self.examples, found = examples[by_word], found[by_word]
        self.weights = np.concatenate([vectors[i][1] for i in order] or [np.empty(0, np.float32)])[by_word]
        # A run of entries is one word in one block.
        self.number = -(-len(order) // block)
        runs = np.flatnonzero(np.diff(found * max(1, self.number) + self.examples // block, prepend=-1))
        self.run_starts = np.append(runs, len(found)).astype(np.int32)
        self.run_blocks = self.examples[runs] // block
        self.run_most = np.maximum.reduceat(self.weights, runs) if len(runs) else self.weights
        self.word_runs = np.searchsorted(found[runs], np.arange(size + 1)).astype(np.int32)
        # Sums over examples and blocks need numbers of this type.
        self.examples, self.run_blocks = self.examples.astype(np.intp), self.run_blocks.astype(np.intp)

    def search(self, at: np.ndarray, weights: np.ndarray, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, ties in order of place.  One example
        with the same text is passed over."""
        starts = self.word_runs[at]
        lengths = self.word_runs[at + 1] - starts
        runs, run_weights = places(starts, lengths), np.repeat(weights, lengths)
        blocks = self.run_blocks[runs]
        # The most that an example of each block can reach; rounding may add a little.
        bounds = np.bincount(blocks, self.run_most[runs] * run_weights, self.number) + 1e-5
        same = np.searchsorted(self.texts, np.uint64(text))
        passed = self.by_text[same] if same < len(self.texts) and self.texts[same] == text else -1

        # The nearest examples of the most promising blocks say what the others have to reach.
        first = np.ones(self.number, bool)
        if self.number > 2 * FIRST:
            first[np.argpartition(-bounds, FIRST)[FIRST:]] = False
        use = np.flatnonzero(first[blocks])
        cosines = self._cosines(runs[use], runs[use] + 1, run_weights[use], passed)
        nearest = self._nearest(cosines)
        if not first.all():
            least = cosines[nearest[-1]] if len(nearest) == NEIGHBOURS else 0.0
            others = (bounds >= least) & ~first
            if 3 * np.count_nonzero(others) > self.number:
                # Whole words are read faster than many of their runs.
                cosines = self._cosines(starts, starts + lengths, weights, passed)
                nearest = self._nearest(cosines)
            elif others.any():
                use = np.flatnonzero(others[blocks])
                cosines += self._cosines(runs[use], runs[use] + 1, run_weights[use], passed)
                nearest = self._nearest(cosines)
        return nearest, cosines[nearest]

    def _cosines(self, runs: np.ndarray, ends: np.ndarray, weights: np.ndarray, passed: int) -> np.ndarray:
        """Cosine of each example that stands between the starts of ``runs`` and those of
        ``ends``, 0 for the others."""
        starts = self.run_starts[runs]
        lengths = self.run_starts[ends] - starts
        entries = places(starts, lengths)
        cosines = np.bincount(self.examples[entries], self.weights[entries] * np.repeat(weights, lengths), len(self.ids))
        if passed >= 0:
            cosines[passed] = 0
        return cosines

    @staticmethod
    def _nearest(cosines: np.ndarray) -> np.ndarray:
        """Places of the largest cosines, ties in order of place."""
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        return found[np.argsort(-cosines[found], kind="stable")[:NEIGHBOURS]]

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], texts: list[int],
              ) -> Iterator[tuple[float | None, list[int]]]:
        """Share of toxic examples near each vector, closer ones counting more, None if it
        shares no word with any; and the ids of the examples it rests on most."""
        for (at, weights), text in zip(vectors, texts):
            nearest, cosines = self.search(at, weights, text)
            nearness = 1 / (1.02 - np.minimum(cosines, 1))
            yield (float((nearness * self.toxic[nearest]).sum() / nearness.sum()) if len(nearest) else None,
                   self.ids[nearest[:5]].tolist())


class Calibration:
    """Maps votes to the share of toxic texts observed at such votes, which may only rise."""

    def __init__(self, seen: list[tuple[float, float]], overall: float, silent: float):
        """``seen``: vote and label of each example."""
        self.cuts, self.shares, self.silent = np.array([0.0]), np.array([overall]), silent
        pools: list[list[float]] = []  # lowest vote, sum of labels, number
        for vote, label in sorted(seen):
            pools.append([vote, label, 1])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, labels, number = pools.pop()
                pools[-1][1] += labels
                pools[-1][2] += number
        if pools:
            self.cuts = np.array([p[0] for p in pools])
            # Few examples say less than all together.
            self.shares = np.array([(p[1] + 2 * overall) / (p[2] + 2) for p in pools])

    def score(self, vote: float | None) -> float:
        if vote is None:
            return self.silent
        share = self.shares[max(0, np.searchsorted(self.cuts, vote, side="right") - 1)]
        # Votes within one pool keep their order.
        return float(np.clip(0.98 * share + 0.02 * vote, 0, 1))


def apart_from_chance(texts: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How far each word's number of toxic texts is from what the overall ``share`` lets
    expect, in standard deviations."""
    expected = texts * share
    return np.abs(toxic - expected) / np.sqrt(expected * (1 - share) + 1)


def word_weights(frequencies: np.ndarray, total: int, apart: np.ndarray) -> np.ndarray:
    """Weight of each word by the ``total`` documents and those with it.  Words that tell
    the labels apart weigh more, but only beyond what chance explains."""
    rarity = 1 + np.log((total + 1) / (frequencies + 1))
    return (rarity * (1 + np.maximum(apart - 4, 0)) ** 1.5).astype(np.float32)


def word_counts(examples: DataFrame) -> DataFrame:
    """word (hash), texts with it, and toxic texts with it."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = Counter(), Counter()
        for part in batches(source):
            for text, label in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                own = set(words(text))
                texts.update(own)
                if label:
                    toxic.update(own)
        hashes = np.fromiter(map(word_hash, texts), np.uint64, len(texts)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), pa.array(list(texts.values()), pa.int64()), pa.array([toxic[w] for w in texts], pa.int64())],
            ["word", "texts", "toxic"])

    return (examples.select("text", "toxic").mapInArrow(count, "word long, texts long, toxic long")
            .groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))


def document_frequencies(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each known word occurs, and their number."""
    size, vocabulary = len(known), docs.sparkSession.sparkContext.broadcast(Vocabulary(known))

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found = vocabulary.value, np.zeros(size + 1, np.int64)
        for part in batches(source):
            for text in part["text"].to_pylist():
                found[own.counts(text)[0]] += 1
                found[size] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["word", "texts"])

    rows = (docs.select("text").mapInArrow(count, "word long, texts long")
            .groupBy("word").agg(F.sum("texts").alias("texts")).toArrow())
    vocabulary.destroy()
    counts = np.zeros(size + 1, np.int64)
    counts[rows["word"].to_numpy()] = rows["texts"].to_numpy()
    return counts[:size], int(counts[size])


def index_examples(examples: DataFrame, vocabulary: Vocabulary) -> ExampleIndex:
    """The index over all ``examples`` (doc_id, text, toxic)."""

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            texts = part["text"].to_pylist()
            vectors = [vocabulary.vector(text) for text in texts]
            hashes = np.array([text_hash(text) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), part["toxic"].cast(pa.int64()), pa.array(hashes),
                 pa.array([at.astype(np.int32).tobytes() for at, _ in vectors], pa.binary()),
                 pa.array([weights.tobytes() for _, weights in vectors], pa.binary())],
                ["doc_id", "toxic", "text", "at", "weights"])

    rows = examples.mapInArrow(read, "doc_id long, toxic long, text long, at binary, weights binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")])
    vectors = [(np.frombuffer(at, np.int32).astype(np.int64), np.frombuffer(weights, np.float32))
               for at, weights in zip(rows["at"].to_pylist(), rows["weights"].to_pylist())]
    return ExampleIndex(vectors, (rows["toxic"].to_numpy() > 0).astype(float), rows["doc_id"].to_numpy(),
                        rows["text"].to_numpy().view(np.uint64), len(vocabulary.known))


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES):
    """Learn from at most ``examples`` labelled documents, spread evenly by a hash of
    their id; labels (doc_id, toxic) that are null, and doc_ids without a document,
    are left out.  Document frequencies come from all ``docs``.

    The result gives score and nearest examples of each of a list of texts; tasks
    share one copy of the index."""
    context = docs.sparkSession.sparkContext
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    # At most ``examples`` rows of two numbers, whatever the input's size.
    labelled = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")
    number, toxic = labelled.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()
    counts = word_counts(labelled).where("texts > 1").toArrow()
    hashes = counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequencies, total = document_frequencies(docs, hashes[order])
    apart = apart_from_chance(*[counts[name].to_numpy()[order] for name in ("texts", "toxic")], toxic / max(1, number))
    vocabulary = Vocabulary(hashes[order], word_weights(frequencies, total, apart))
    index = index_examples(labelled, vocabulary)
    model = context.broadcast((vocabulary, index))

    def votes(texts: list[str | None]) -> Iterator[tuple[float | None, list[int]]]:
        vocabulary, index = model.value
        return index.votes([vocabulary.vector(text) for text in texts], [text_hash(text) for text in texts])

    def vote(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in votes(part["text"].to_pylist())], pa.float64()), part["toxic"].cast(pa.int64())],
                ["vote", "toxic"])

    # Examples vote on each other.
    seen = labelled.mapInArrow(vote, "vote double, toxic long").where("vote IS NOT NULL").collect()
    calibration = Calibration([(row.vote, float(row.toxic > 0)) for row in seen], index.overall, index.silent)
    return lambda texts: [(calibration.score(v), evidence) for v, evidence in votes(texts)]


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (doc_ids of the nearest examples)
    for each row of ``docs`` (doc_id, text; other columns are ignored).

    Null and empty texts, and texts that share no word with any example, get
    the share of toxic ones among examples without words.  Without labels every
    score is 0.5.  A labelled document does not vote on its own text.
    """
    scores = learn(docs, labels, examples)

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            found = scores(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float, examples: int = EXAMPLES) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``.
    Null and empty texts are scored as in :func:`score_toxicity`."""
    scores = learn(docs, labels, examples)

    def select(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(source):
            keep = [score < threshold for score, _ in scores(part["text"].to_pylist())]
            yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
