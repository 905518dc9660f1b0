"""Exact duplicates, found by refining groups step by step.

Texts are compared by their length, then by a hash of their beginning, and only
the texts that still share both are hashed in full.  Text never crosses the
network: every shuffle carries ids, lengths and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a text that the second step looks at.
HEAD_CHARS = 64
#: Size of the table of surviving groups that every task gets: at most this many integers.
SLOTS = 1 << 20


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: str) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, text: str = "text", digest_all: bool = False, slots: int = SLOTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after :func:`normalised`; null and
    empty texts are equal to each other.  Of equal texts the one with the
    smallest ``doc_id`` stays.  Other columns of ``docs`` are ignored, and an
    empty table gives an empty result.

    Only texts that share length and beginning with another are read again to
    be hashed in full; the rest have a null ``text_sha256``.  A caller that
    wants every hash sets ``digest_all``: hashing then happens on the first
    reading, and the steps only decide which hashes are compared.

    Documents to be read again are marked in a table of ``slots`` integers at
    most, small enough to broadcast whatever the number of documents.  Two
    documents can share a slot; that costs some hashing, never a wrong match.
    """
    texts = docs.select("doc_id", normalised(text).alias("text"))
    length = F.length("text").alias("n_chars")
    head = F.xxhash64(F.substring("text", 1, HEAD_CHARS)).alias("head")
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    keys = texts.select("doc_id", length, head, *[digest] * digest_all).checkpoint()

    same_length = keys.groupBy("n_chars").count().filter("count > 1").select("n_chars")
    same_head = (
        keys.join(same_length, "n_chars", "left_semi")
        .groupBy("n_chars", "head")
        .count()
        .filter("count > 1")
        .select("n_chars", "head")
        .checkpoint()
    )
    surviving = keys.join(same_head, ["n_chars", "head"], "left_semi")
    if digest_all:
        hashed = surviving.select("doc_id", "text_sha256")
    else:
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot")
        marked = F.broadcast(surviving.select(slot).distinct())
        again = docs.select("doc_id", text, slot).join(marked, "slot", "left_semi")
        hashed = again.select("doc_id", text_digest(text).alias("text_sha256")).checkpoint()
    # Materialised, so that the join below reads both sides from plain shuffles
    # and a very large group can be split between tasks.
    groups = (
        hashed.groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .checkpoint()
    )
    digests = keys if digest_all else keys.select("doc_id").join(hashed, "doc_id", "left")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
