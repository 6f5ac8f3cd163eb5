"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from test_llm import prose
from tokenizers import Tokenizer

from homerank.session import scratch_path


def test_pipeline(spark):
    # "nasty", "horrid", the address and the shared line are made up for the test.
    texts = {i: prose(i, 60) + (" nasty horrid" if i % 6 == 0 else "") for i in range(240)}
    texts |= {1: texts[1] + "\nall rights reserved here", 2: prose(2, 60) + " mail ann@mail.example.com now"}
    texts |= {i: texts[i] + "\nall rights reserved here" for i in range(25, 65, 3)}
    texts |= {300: texts[5], 301: texts[7] + " end", 302: None, 303: ""}
    folder = scratch_path(spark, "made-up")
    spark.createDataFrame([(i, t, "da", f"s{i}", None if t is None else len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")

    pieces: dict[int, list] = {}
    for row in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append(row)
    toxic = {i for i in range(240) if i % 6 == 0}
    assert set(pieces) == set(texts) - toxic - {300, 301}

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {i: texts[i] or "" for i in pieces} | {2: prose(2, 60) + " mail <EMAIL> now"}
    wanted |= {i: wanted[i].removesuffix("\nall rights reserved here") for i in pieces if i != 1}
    for i, own in pieces.items():
        ids = b"".join(bytes(row.ids) for row in sorted(own, key=lambda row: row.start))
        assert ids == b"".join(x.to_bytes(4, "little") for x in [*library.encode(wanted[i], add_special_tokens=False).ids, 2]), i
