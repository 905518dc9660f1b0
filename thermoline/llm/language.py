"""Language of texts, span by span.

Words are scored against each language by the character trigrams in them.  The
scripts of a word's letters narrow the languages that can be meant, and a
Viterbi path with a cost for each switch joins words to spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: First code points of runs of letters in one script, and the script's name.
SCRIPTS = (
    (0x0041, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Indic"),
    (0x0E00, "Thai"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3400, "Han"),
    (0xAC00, "Hangul"),
    (0xD7B0, "other"),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))
#: Slots that trigrams are hashed to.
SLOTS = 1 << 15
#: Labelled documents learned from, per language.
SAMPLE = 1500
#: Cost of changing the language from one word to the next.
SWITCH = 12.0

_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x10000)], np.uint32)


@dataclass
class Model:
    """Per language the log probability of each slot, and the scripts it was seen in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def letters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the trigrams around each letter, first letter of each word, its place in the text, its script."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(codes, 0xFFFF)
    is_letter, lower = _LETTER[low], np.where(codes > 0xFFFF, codes, _LOWER[low])
    # The tables hold the first 65,536 code points; few texts have others.
    others = np.flatnonzero(codes > 0xFFFF)
    is_letter[others] = [chr(c).isalpha() for c in codes[others].tolist()]
    places = np.flatnonzero(is_letter)
    if not len(places):
        return places, places, places, places
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(is_letter, lower, 0)
    slots = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA6B) + padded[2:] * np.uint32(0xC2B2AE35))[places]
    slots = (slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    scripts = _SCRIPT[np.maximum(0, np.searchsorted(_STARTS, codes[places[first]], "right") - 1)]
    return slots, first, places[first], scripts


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the rows of ``docs (doc_id, text, lang)`` that have a language.

    About ``sample`` documents of each language are used, or all where there are
    fewer, chosen by a hash of their id.  Their trigrams are counted in Spark;
    what comes back are the used slots of each language.
    """
    docs = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # Documents that no language needs are left out before the text is shuffled.
    fewest = sizes.agg(F.min("n")).first()[0] or 1
    chosen = docs.filter(share < sample / fewest).join(sizes, "lang").filter(share < sample / F.col("n"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                slots, _, _, scripts = letters(text.as_py())
                total = totals.setdefault(lang, np.zeros(SLOTS + len(SCRIPT_NAMES), np.int64))
                total[:SLOTS] += np.bincount(slots, minlength=SLOTS)
                total[SLOTS:] += np.bincount(scripts, minlength=len(SCRIPT_NAMES))
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            columns = [pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "slot", "n"])

    sums = chosen.select("lang", "text").mapInArrow(counted, "lang string, slot long, n long")
    sums = sums.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), SLOTS + len(SCRIPT_NAMES)))
    counts[[languages.index(x) for x in sums["lang"]], sums["slot"]] = sums["n"]
    grams, scripts = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    # A script counts as a language's own from a hundredth of its words on.
    own = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return Model(languages, scores.T.astype(np.float32), own.T)


def word_scores(text: str, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Per word a score for each language, and the word's place in the text."""
    slots, first, places, scripts = letters(text)
    if not len(slots) or not model.languages:
        return np.zeros((0, len(model.languages)), np.float32), places[:0]
    scores = np.add.reduceat(model.scores[slots], first, axis=0)
    allowed = model.scripts[scripts]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1000
    return scores, places


def labelled(scores: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """The best language of each word, text by text; texts take each step together."""
    order = np.argsort([-len(s) for s in scores], kind="stable")
    lengths = np.array([len(scores[k]) for k in order])
    longest = int(lengths[0]) if len(lengths) else 0
    if not longest:
        return [np.zeros(0, np.int16) for _ in scores]
    # Step t of all texts that have one lies at steps[t]: its texts are the first ones in order.
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    begin = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    width = scores[0].shape[1]
    steps = np.zeros((int(begin[-1]), width), np.float32)
    for row, k in enumerate(order):
        steps[begin[: lengths[row]] + row] = scores[k]
    moved = np.zeros(steps.shape, bool)
    source = np.zeros(len(steps), np.int16)
    total = np.zeros((len(order), width), np.float32)
    for t in range(longest):
        n, now = active[t], slice(begin[t], begin[t + 1])
        if t:
            best = total[:n].argmax(axis=1)
            other = total[np.arange(n), best][:, None] - switch
            source[now], moved[now] = best, total[:n] < other
            np.maximum(total[:n], other, out=total[:n])
        total[:n] += steps[now]
    path = np.zeros(len(steps), np.int16)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n, now = active[t], slice(begin[t], begin[t + 1])
        path[now] = state[:n]
        state[:n] = np.where(moved[now][np.arange(n), state[:n]], source[now], state[:n])
    out = [path[:0]] * len(scores)
    for row, k in enumerate(order):
        out[k] = path[begin[: lengths[row]] + row]
    return out


SPAN = "array<struct<start:long,lang:string>>"


def languages(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",), switch: float = SWITCH) -> DataFrame:
    """The ``keep`` columns of each document with ``lang_pred, score, spans``.

    ``spans`` lists where in the text which language starts, ``lang_pred`` is the
    one with most characters and ``score`` its share of them.  A text that is
    null or has no letter is ``und`` with score 0 and no spans.  Only the text
    is looked at, all of it.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("lang", pa.string())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            size = 0
            start = 0
            # Some megabytes of text at a time.
            for i in range(whole.num_rows):
                size += len(whole.column(0)[i].as_py() or "")
                if size > 3_000_000 or i == whole.num_rows - 1:
                    yield predicted(whole.slice(start, i + 1 - start))
                    start, size = i + 1, 0

    def predicted(b: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in b.column(0).to_pylist()]
        scored = [word_scores(t, model) for t in texts]
        names, shares, spans = [], [], []
        for text, (_, places), path in zip(texts, scored, labelled([s for s, _ in scored], switch), strict=True):
            if not len(path):
                names.append("und")
                shares.append(0.0)
                spans.append([])
                continue
            chars = np.bincount(path, np.diff(places, append=len(text)), len(model.languages))
            names.append(model.languages[int(chars.argmax())])
            shares.append(float(chars.max() / chars.sum()))
            new = np.flatnonzero(np.diff(path, prepend=-1))
            spans.append([{"start": int(places[k]), "lang": model.languages[path[k]]} for k in new])
        arrays = [*b.columns[1:], pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)]
        return pa.RecordBatch.from_arrays(arrays, result.names)

    kept = docs.select(*keep)
    result = StructType([*kept.schema.fields, *StructType.fromDDL(f"lang_pred string, score double, spans {SPAN}").fields])
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(rows, result)

