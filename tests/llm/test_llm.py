"""The text-preparation jobs against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from homerank.llm import (exact_dedup, graph_search, lattice_score, line_dedup, ngram_join, packing, personal_data,
                          piece_encoding, repeats, toxicity)

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE, PIECE_FILE = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, keep_id string, component string"


def table(spark, texts, sources=None):
    """Documents with extra columns whose names the jobs use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA).repartition(3)


def prose(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice("abcdefgh") + own.choice("aeiou") * own.randint(1, 9) for _ in range(words))


def odd_texts() -> list:
    """Nulls, empty and very long texts, copies, near copies and shared passages."""
    long = prose(1, 30_000)
    near = [prose(2, 120)[:-k or None] for k in range(6)]
    shared = prose(3, 60)
    return [None, "", " \n", "Ab c", "abc", "aB c ", long, long + " end", *near, *near,
            f"{prose(4, 30)} {shared}", f"{prose(5, 30)}\n{shared} {shared}", "x y", "X Y", "don't 12 é ☃ ▁ ''s",
            "hello <|endoftext|> world <|startoftext|>"]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: content[:1]])
def test_exact_copies(spark, digest):
    texts = odd_texts()
    found = by_id(exact_dedup.find_copies(table(spark, texts), digest))
    squeezed = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, own in enumerate(squeezed):
        group = [j for j, other in enumerate(squeezed) if other == own]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(group), keep == i)


def test_common_lines(spark):
    lines = [f"own {i}\n  shared \n\nrare" if i < 3 else f"own {i}\nshared" for i in range(12)]
    out = by_id(line_dedup.remove_common_lines(
        table(spark, [*lines, None, ""], [*map(str, range(12)), None, "1"]), min_sites=10))
    assert out[0].text == lines[0] and out[0].lines_removed == 0
    assert out[1].text == "own 1\n\nrare"
    assert all(out[i].text == f"own {i}" for i in range(3, 12))
    assert out[12].text is None and out[13].text == ""


def test_blank_lines_stay_and_names_may_clash(spark):
    texts = [f"own {i}\r\n\r\n \t\r\nshared\r\n" for i in range(12)]
    docs = spark.createDataFrame([(i, t, str(i), i, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, _doc long, _dropped long")
    out = by_id(line_dedup.remove_common_lines(docs, min_sites=10))
    assert out[0].text == texts[0] and all(out[i].text == f"own {i}\r\n\r\n \t\r\n" and out[i]._doc == i for i in range(1, 12))


def test_common_lines_of_many_texts(spark):
    """Every line on four sites or more goes, except where it stands first."""
    own = random.Random(6)
    rows = [(i, "\n".join(own.choice([f"line {own.randint(0, 40)}", " line 3 ", ""]) for _ in range(own.randint(1, 9))),
             own.choice("abcdefg")) for i in range(120)]
    lines = [(i, pos, line.strip(), site) for i, text, site in rows for pos, line in enumerate(text.split("\n"))]
    sites = {line: {s for *_, x, s in lines if x == line} for *_, line, _ in lines}
    first = {line: min((i, pos) for i, pos, x, _ in lines if x == line) for line in sites}
    out = by_id(line_dedup.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=4))
    for i, text, _ in rows:
        kept = [line for pos, line in enumerate(text.split("\n"))
                if not line.strip() or len(sites[line.strip()]) < 4 or first[line.strip()] == (i, pos)]
        assert out[i].text == "\n".join(kept)


def test_pieces_match_the_library_and_decode(spark):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    plain = by_id(piece_encoding.encode_documents(table(spark, texts), PIECE_FILE, dropout=0))
    for i, text in enumerate(texts):
        if "▁" not in (text or ""):  # the library reads the mark as a space
            assert plain[i].ids == library.encode(text or "")
    varied = [piece_encoding.encode_documents(table(spark, texts), PIECE_FILE, 0.2, seed) for seed in (1, 1, 2)]
    first, again, other = map(by_id, varied)
    assert first == again and first != other and first != plain
    restored = by_id(piece_encoding.decode_documents(varied[0], PIECE_FILE))
    assert all(restored[i].text == (text or "") for i, text in enumerate(texts))


def test_each_occurrence_of_a_word_varies():
    text = " ".join(["something"] * 400)
    encoder = piece_encoding.PieceEncoder(PIECE_FILE, 0.1, 1)
    first, second = (ids.tolist() for ids in encoder.encode([text, text], [1, 2]))
    assert first != second and encoder.decode(first) == encoder.decode(second) == text
    words = "".join(f"|{encoder.bytes[i].decode()}" for i in first).split("| ")
    assert len(set(words)) > 8


def test_packing_keeps_every_token(spark):
    texts = odd_texts()
    library = Tokenizer.from_file(WORD_FILE)
    pieces = packing.pack_documents(table(spark, texts), WORD_FILE).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        length = sum(p.length for p in own)
        assert length <= 4096 and length & (length - 1) == 0


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(spark, size, percent):
    own = random.Random(5)
    base = prose(9, 150).split()
    texts = odd_texts()
    for _ in range(60):  # near copies of one text, with up to eight changed words
        words = base.copy()
        for _ in range(own.randint(0, 8)):
            words[own.randrange(150)] = prose(own.random(), 1)
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(texts)))
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and i != j and 100 * len(a & b) >= percent * len(a | b)]
    for _ in texts:
        for i, j in linked:
            least[i] = min(least[i], least[j])
    found = by_id(ngram_join.similar_documents(table(spark, texts), size, percent))
    assert [found[i].component_id for i in range(len(texts))] == least
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_common_phrases_do_not_make_clusters(spark):
    phrase = prose(1, 12)
    texts = [f"{prose(100 + i, 10)} {phrase}" for i in range(80)] + [f"{prose(3, 60)} {prose(300 + i, 1)}" for i in range(5)]
    docs = table(spark, texts)
    sets = ngram_join.document_sets(docs, 4)
    pairs = ngram_join.candidates(docs, sets, sets.select("key", "n", "counted", "doc_id"), 4, 85)
    assert {(row.a, row.b) for row in pairs.collect()} == {(i, 80) for i in range(81, 85)}


def test_repeated_passages(spark):
    texts, seen = odd_texts(), set()
    found = by_id(repeats.remove_repeats(table(spark, texts), window=20))
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        assert found[i].kept == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))


@pytest.mark.parametrize("job, times", [(ngram_join.similar_documents, 3), (repeats.remove_repeats, 3)])
def test_each_step_reads_the_texts_once(spark, job, times):
    texts, read = odd_texts(), spark.sparkContext.accumulator(0)

    def count(source):
        for part in source:
            read.add(part.num_rows)
            yield part

    job(table(spark, texts).select("doc_id", "text").mapInArrow(count, "doc_id long, text string")).collect()
    assert read.value == times * len(texts)


def test_toxicity_finds_held_out_texts(spark):
    # "nasty" and "horrid" are made up for the test as the words of toxic texts.
    texts = [prose(i, 40) + (" nasty horrid" if i % 5 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(999, 1)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(table(spark, texts), labels))
    assert all((found[i].score >= 0.3) == (i % 5 == 0) for i in range(400))
    assert 0 <= found[400].score == found[401].score < 0.3
    none = toxicity.score_toxicity(table(spark, texts[:3]), labels.limit(0)).collect()
    assert [row.score for row in none] == [0.5] * 3


@pytest.mark.parametrize("every, number", [(2, 300), (4, 16)])
def test_toxicity_with_many_toxic_or_few_labels(spark, every, number):
    # "nasty" and "horrid" are made up for the test as the words of toxic texts.
    texts = [prose(i, 10) + (" nasty horrid" if i % every == 0 else " kind fair") for i in range(number + 40)]
    labels = spark.createDataFrame([(i, int(i % every == 0)) for i in range(number)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(table(spark, texts), labels))
    assert all((found[i].score >= 0.3) == (i % every == 0) and found[i].evidence for i in range(number, number + 40))


def test_labels_do_not_echo(spark):
    """Made-up labels that follow from nothing: examples score like other texts."""
    own = random.Random(8)
    texts = [prose(i, 60) for i in range(400)]
    labels = [(i, int(own.random() < 0.2)) for i in range(300)]
    found = by_id(toxicity.score_toxicity(table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")))
    toxic = np.mean([found[i].score for i, label in labels if label])
    other = np.mean([found[i].score for i, label in labels if not label])
    assert abs(toxic - other) < 0.05 and all(i not in found[i].evidence for i in range(300))


@pytest.mark.parametrize("block", [2, 8, 1000])
def test_nearest_examples_are_exact(block):
    own = np.random.default_rng(3)
    vectors = []
    for i in range(600):
        at = np.sort(own.choice(60, own.integers(0, 8), replace=False)) if i % 9 else vectors[i // 2][0] if i else np.empty(0, int)
        weights = (own.random(len(at)) + 0.1).astype(np.float32)
        vectors.append((at, weights / np.sqrt((weights ** 2).sum()) if len(at) else weights))
    ids, texts = np.arange(600) + 1000, (np.arange(600) // 3 * 7).astype(np.uint64)
    index = toxicity.ExampleIndex(vectors, own.integers(0, 2, 600).astype(float), ids, texts, 60, block)
    dense = np.zeros((600, 60))
    for row, (at, weights) in zip(dense, vectors):
        row[at] = weights
    for i, (at, weights) in enumerate(vectors):
        nearest, cosines = index.search(at, weights, int(texts[i]))
        same = [j for j in range(600) if texts[j] == texts[i] and len(vectors[j][0])]
        # One example with this text is passed over.
        choices = [np.sort(np.delete(dense @ dense[i], j))[::-1][:toxicity.NEIGHBOURS] for j in same] or [np.empty(0)]
        assert any(len(cosines) == (best > 0).sum() and np.allclose(cosines, best[best > 0], atol=1e-5) for best in choices)
        assert np.allclose(dense[index.ids[nearest] - 1000] @ dense[i], cosines, atol=1e-5)


def test_examples_that_all_resemble_a_text_are_read_word_by_word(monkeypatch):
    own = np.random.default_rng(1)
    weights = own.uniform(1, 1.1, (1000, 20)).astype(np.float32)
    weights /= np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    at = np.arange(20)
    index = toxicity.ExampleIndex([(at, w) for w in weights], np.ones(1000), np.arange(1000), np.arange(1000, dtype=np.uint64), 20)
    read, places = [], toxicity.places
    monkeypatch.setattr(toxicity, "places", lambda starts, lengths: read.append(len(starts)) or places(starts, lengths))
    nearest, cosines = index.search(at, weights[7], 7)
    assert read[-1] == 20 and 7 not in index.ids[nearest]
    expected = np.sort(np.delete(weights @ weights[7], 7))[::-1][:toxicity.NEIGHBOURS]
    assert np.allclose(cosines, expected, atol=1e-6)


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    texts = ["Mail ann.b+c@mail.example.com or x@y, 1.2.3.4 and 1.2.3.456.", "card 4111 1111 1111 1111, not 4111111111111112",
             "+45 (12) 34-56-78 and +1 2", None, "", "é@ü " + "a" * 50_000, "é 9.8.7.6"]
    found = by_id(personal_data.find_personal_data(table(spark, texts)))
    strict = [[(s.kind, texts[i][s.start:s.end]) for s in found[i].strict] for i in range(len(texts))]
    assert strict == [[("email", "ann.b+c@mail.example.com"), ("ip", "1.2.3.4")], [("card", "4111 1111 1111 1111")],
                      [("phone", "+45 (12) 34-56-78")], [], [], [], [("ip", "9.8.7.6")]]
    assert all(s in found[i].spans for i in range(len(texts)) for s in found[i].strict)
    masked = by_id(personal_data.mask_personal_data(table(spark, texts)))
    assert masked[6].text == "é <IP>" and masked[3].text is None and masked[6].keep_id == "x"


def plain_strict(text: str) -> list[tuple[str, int, int]]:
    """The strict patterns just as they are defined."""
    def digits(found):
        return "".join(c for c in found[0] if "0" <= c <= "9")

    def luhn(number):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in rules for m in re.finditer(pattern, text) if fits(m)]


def test_strict_spans():
    """Texts put together at random from made-up parts of addresses and numbers."""
    own = random.Random(9)
    parts = ["a.b", "@", "x-y", ".", "com", " ", "1", "23", "255", "256", "007", "-", "+", "4111 1111 1111 1111", "4000-0000-0000-0002", "(", ")"]
    for _ in range(3000):
        text = "".join(own.choices(parts, k=own.randint(1, 25)))
        assert personal_data.strict_spans(text) == plain_strict(text), text


def test_long_runs_of_digits_and_names():
    # The address is made up for the test.
    started = time.perf_counter()
    digits = "7" * 1_000_000
    assert personal_data.candidates(digits, personal_data.strict_spans(digits)) is not None
    assert time.perf_counter() - started < 5
    name = "n" * 200
    assert personal_data.candidates(f"to {name}(at)example.com", []) == [("email", 3, 218)]


@pytest.mark.parametrize("text", ["WRITE TO JOHN (AT) EXAMPLE.COM", "WRITE TO JOHN\t@\nEXAMPLE (DOT) COM"])
def test_spelled_addresses_in_capitals(text):
    # The addresses are made up for the test.
    assert personal_data.candidates(text, []) == [("email", 9, len(text))]
    assert personal_data.votes_and_features(text, "email", 9, len(text))[0][0] == 1


def test_ties_go_to_smaller_ids(spark):
    rows = [(int(i), [float(j == at) for j in range(64)]) for at, i in enumerate(np.random.default_rng(2).permutation(64))]
    vectors = spark.createDataFrame([*rows, (100, [1.0] * 64)], "vec_id long, embedding array<float>")
    found = graph_search.nearest_vectors(vectors, vectors.where("vec_id = 100"), k=10).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(10))


def test_nearest_vectors(spark):
    own = np.random.default_rng(1)
    vectors = own.normal(size=(900, 8)).round(2)
    vectors[100:200] = vectors[0]  # a hundred copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None, *[1.0] * 7])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = graph_search.nearest_vectors(data, data.where("vec_id % 50 = 0"), k=10, shard_rows=300).collect()
    hits = 0
    for query in range(0, 900, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10].tolist()
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        hits += len({r.vec_id for r in rows} & set(best))
        if query in (0, 100, 150):
            assert [r.vec_id for r in rows] == best
    assert hits >= 0.9 * 180 and len(found) == 180


def test_subword_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"aba", b"ba"]
    scores = np.log([0.2, 0.3, 0.1, 0.25, 0.15])
    lattice = lattice_score.PieceLattice(pieces, scores)
    weight = dict(zip(pieces, np.exp(scores)))

    def total(word):
        return sum(w * total(word[len(p):]) for p, w in weight.items() if word.startswith(p)) if word else 1.0

    for word in (b"a", b"abab", b"babaab"):
        forward, arcs = lattice.forward(np.frombuffer(word, np.uint8)[None])
        assert np.isclose(forward[-1, 0], np.log(total(word)))
        used = np.zeros(len(pieces))
        lattice.expected(forward, arcs, np.ones(1), used)
        assert np.isclose(sum(u * len(p) for u, p in zip(used, pieces)), len(word))


def test_text_scores(spark):
    texts = odd_texts()
    found = by_id(lattice_score.score_documents(table(spark, texts), spark_even(), PIECE_FILE))
    words = [[*(t or "").lower().split(), None] for t in texts]
    train = [w for i, own in enumerate(words) if i % 2 == 0 for w in own]
    size = len(train) + len(set(train)) + 1
    for i, own in enumerate(words[:6] + words[8:], 0):
        i = i if i < 6 else i + 2
        base = sum(np.log10((train.count(w) + 1) / size) for w in own)
        assert np.isclose(found[i].base_score, base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), len(train))
        assert found[i].n_known == sum(w in train for w in own) and found[i].score < 0


def spark_even():
    from pyspark.sql import functions as F

    return F.col("doc_id") % 2 == 0


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (exact_dedup.find_copies(docs), line_dedup.remove_common_lines(docs), ngram_join.one_of_each(docs),
                  piece_encoding.encode_documents(docs, PIECE_FILE), packing.pack_documents(docs, WORD_FILE),
                  toxicity.score_toxicity(docs, labels), personal_data.mask_personal_data(docs),
                  repeats.remove_repeats(docs), lattice_score.score_documents(docs, spark_even(), PIECE_FILE)):
        assert found.collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert graph_search.nearest_vectors(none, none).collect() == []
