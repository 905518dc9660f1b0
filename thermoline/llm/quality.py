"""Quality scores learned from good examples and unlabelled text.

Only documents known to be good are used as examples; everything else is
unlabelled, a mix of good and bad.  With the share of good documents known, the
risk of a classifier on bad ones follows from the two, and is kept from going
negative, as a flexible model would otherwise make it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.text import shingles, words

#: Good and unlabelled documents that the model is fitted on, about.
POSITIVES = 4000
UNLABELLED = 12000
STEPS = 1500

_CLASSES = [
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    b"#*$%&<>@^~{}[]\\/=+_",
    b"|",
    b"!?",
    b".,;:",
    b"\n",
]
_CLASS_OF = np.zeros((256, len(_CLASSES)), np.int64)
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _k] = 1


def measures(text: str) -> list[float]:
    """What a text looks like, whatever its language: shares of kinds of characters and of repeated words."""
    hashes, first, after = words(text)
    n = len(hashes)
    if not n:
        return [0.0] * (len(_CLASSES) + 4)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(data, minlength=256) @ _CLASS_OF / n
    windows = shingles(hashes, 3)
    repeated = 1 - len(np.unique(windows)) / len(windows)
    # Measured against the variety that a text of this length has.
    variety = np.log1p(len(np.unique(hashes))) / np.log1p(n)
    return [*np.log1p(kinds), np.log1p(n) / 10, float(np.mean(after - first)) / 10, repeated, variety]


FEATURES = "array<double>"


@dataclass
class Scorer:
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def margin(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(_ones((x - self.mean) / self.spread) @ self.hidden)
        return _ones(h) @ self.out, h

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x)[0], -30, 30)))


def _ones(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, width: int = 16) -> Scorer:
    """A small network that minimises the non-negative positive-unlabelled risk with the logistic loss.

    The risk is ``prior * loss(positive as good)`` plus, where it isn't below
    zero, ``loss(unlabelled as bad) - prior * loss(positive as bad)``.
    """
    rng = np.random.default_rng(3)
    both = np.concatenate([positive, unlabelled])
    model = Scorer(both.mean(axis=0), both.std(axis=0) + 1e-6, rng.normal(0, 0.5, (both.shape[1] + 1, width)), np.zeros(width + 1))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.hidden, model.out)]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 2048)]
        x = np.concatenate([p, u])
        z, h = model.margin(x)
        zp, zu = z[:512], z[512:]
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        as_bad = np.concatenate([-prior * sigmoid(zp) / 512, sigmoid(zu) / 2048])
        as_good = np.concatenate([-prior * sigmoid(-zp) / 512, np.zeros(2048)])
        # Below zero the model has begun to learn the sample by heart: step back.
        slope = as_good + as_bad if bad >= 0 else -as_bad
        back = slope[:, None] * model.out[:-1] * (1 - h**2)
        inputs = _ones((x - model.mean) / model.spread)
        for w, gradient, m in zip((model.hidden, model.out), (inputs.T @ back, _ones(h).T @ slope), moments, strict=True):
            m[0] = 0.9 * m[0] + 0.1 * gradient
            m[1] = 0.999 * m[1] + 0.001 * gradient**2
            w -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8) + 1e-5 * w
    return model


def _measured(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [measures(t.as_py() or "") for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id long, x {FEATURES}")


def learn(docs: DataFrame, judged: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> Scorer | None:
    """A scorer from ``docs`` and the judgements ``judged (doc_id, quality)``; None without a good example.

    About ``positives`` good documents and ``unlabelled`` others are used, taken
    by a hash of their id.  The share of good documents is estimated from the
    judgements; where all of these are good, as half.
    """
    judged = judged.select("doc_id", "quality").filter("quality IS NOT NULL")
    n_good, n_judged = judged.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    if not n_good:
        return None
    prior = n_good / n_judged if n_good < n_judged else 0.5
    total = docs.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    good = judged.filter((F.col("quality") == 1) & (share < positives / n_good)).select("doc_id", F.lit(True).alias("good"))
    # Both samples are bounded; a document can be in both.
    most = max(positives / n_good, unlabelled / max(1, total))
    sample = docs.select("doc_id", "text").filter(share < most).join(good, "doc_id", "left")
    sample = sample.withColumn("other", share < unlabelled / max(1, total)).filter("good OR other")
    found = _measured(sample).join(sample.select("doc_id", "good", "other"), "doc_id").select("x", "good", "other").toPandas()
    x = np.array(found["x"].tolist())
    positive, rest = x[found["good"].notna().to_numpy()], x[found["other"].to_numpy(bool)]
    return fit(positive, rest, prior) if len(positive) and len(rest) else None


def scored(docs: DataFrame, model: Scorer | None) -> DataFrame:
    """``doc_id, score`` for every document, from its whole text; null counts as empty.

    Without a model, as there was nothing to learn from, every score is 0.5.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([measures(t.as_py() or "") for t in b.column(1)]).reshape(b.num_rows, -1)
            score = model.score(x) if model and len(x) else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double")
