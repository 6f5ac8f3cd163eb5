"""Exact duplicates: documents whose texts are equal apart from white space."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank.llm.words import batches, texts

WHITE_SPACE = b"\t\n\v\f\r "


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def fingerprints(docs: DataFrame, digest: Callable[[bytes], bytes], with_content: bool) -> DataFrame:
    """doc_id, digest of the text without white space, its size in code points
    with it, and the squeezed text itself, packed without loss so that equal
    texts stay equal."""

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part in batches(source):
            digests, contents, sizes = [], [], []
            for text in texts(part["text"]):
                squeezed = text.translate(None, WHITE_SPACE)
                digests.append(digest(squeezed))
                if with_content:
                    contents.append(packer.compress(squeezed))
                    sizes.append(len(text.decode()))
            columns = [part["doc_id"].cast(pa.int64()), pa.array(digests, pa.binary())]
            names = ["doc_id", "digest"]
            if with_content:
                columns += [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary())]
                names += ["size", "content"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, digest binary" + ", size long, content binary" * with_content
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def find_copies(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256, salts: int = 64) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, keep_id, group_size, kept and digest.

    Of equal texts the longest original stays, then the smallest doc_id.
    Copies are combined in three steps, and each compares the whole content,
    never the digest alone:

    * within a task, before anything is shuffled;
    * per digest and salt, so that the many copies of one text are spread;
    * over the salts, of which only the winners are left.

    Null and empty texts are one group, repeated rows count as often as they
    occur, and an empty table gives no rows.  With another ``digest`` than
    SHA-256, different texts may share one; documents then find their group by
    content as well.
    """
    first = F.min(F.struct((-F.col("size")).alias("shorter"), "doc_id"))
    by_salt = (fingerprints(docs, digest, with_content=True)
               .withColumn("salt", F.spark_partition_id() % salts)
               .groupBy("digest", "salt", "content")
               .agg(first.alias("first"), F.count("*").alias("members")))
    groups = (by_salt.groupBy("digest", "content")
              .agg(F.min("first").alias("first"), F.sum("members").alias("group_size"))
              .withColumn("keep_id", F.col("first.doc_id")))
    by_content = digest is not sha256
    same = ["digest", "content"] if by_content else ["digest"]
    return (fingerprints(docs, digest, with_content=by_content)
            .join(groups.select(*same, "keep_id", "group_size"), same)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"))
