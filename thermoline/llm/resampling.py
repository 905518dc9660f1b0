"""Documents drawn to resemble a target: importance resampling on hashed runs of words.

Every run of words falls into one of a fixed number of buckets.  A bucket that
is commoner in the target texts than in the corpus has a gain above zero, and a
document weighs the mean gain of its runs.  Gumbel noise on the weights turns
taking the highest scores into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.checksums import Runs


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of one to ``longest`` words of all ``text`` fall into each bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = Runs(longest), np.zeros(buckets, np.int64)
        for b in batches:
            for _, _, found in runs.of(text.as_py() or b"" for text in b.column(0)):
                counts += np.bincount(found % buckets, minlength=buckets)
        have = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(have), pa.array(counts[have])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(rows, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket how much commoner it is in the target: thousandths of a natural logarithm, rounded down."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = (target + 1.0) * (s_all + size) / ((corpus + 1.0) * (t_all + size))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the document's id and the seed."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(longest)
        for b in batches:
            n_words, n, total = np.zeros((3, b.num_rows), np.int64)
            for words, whose, found in runs.of(text.as_py() or b"" for text in b.column(1)):
                n_words += np.bincount(words, minlength=b.num_rows)
                n += np.bincount(whose, minlength=b.num_rows)
                np.add.at(total, whose, gain[found % len(gain)])
            weight = total // np.maximum(n, 1)
            score = weight + [noise(doc_id, seed) for doc_id in b.column(0).to_pylist()]
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, (n_words, n, weight, score))], names)

    rows_type = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(rows, rows_type)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred
    are drawn, rounded down: those with the highest scores, of equal scores the
    smaller ``doc_id``.  Words are runs of ASCII letters, digits and all other
    characters beyond ASCII, A-Z read as a-z.

    Null and empty texts have no features, weight 0 and a score of noise alone,
    and are never drawn.  Equal texts have equal weights but noise of their own.
    Without target texts, common runs weigh least.  Rows without a ``doc_id`` are
    left out, other columns ignored, and an empty table gives an empty result.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    able = F.col("n_words") >= least_words
    rows = scored(docs, gain, longest, seed).withColumn("able", able).checkpoint()
    drawn = rows.filter("able").count() * percent // 100
    # Rows are numbered within parts that follow each other in order, so no task sorts them all.
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part, number = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = dict(dealt.groupBy(part).count().collect())  # one row per partition
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0)))]).tolist()
    rank = F.element_at(F.lit(before).cast("array<long>"), part.cast("int") + 1) + number + 1
    return dealt.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
