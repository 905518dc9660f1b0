"""Resampling, subword encoding and source divergence against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from thermoline.llm import checksums, divergence, resampling, subwords

SCHEMA = "doc_id long, text string, lang string, source string, score int, rank int, value string"
WORDS = ["the", "The", "été", "漢字", "a1", "x", "run", "RUN", "of", "co-op", "Ünder", "🙂", "don't"]


def invented(seed, n):
    """Rows made up for the tests: short words in some languages and sources, with nulls and repeated texts."""
    rng = random.Random(seed)
    rows = [(k, rng.choice([" ", "\n", ", "]).join(rng.choices(WORDS, k=rng.randint(0, 60))), rng.choice("ab"), f"s{rng.randint(0, 4)}") for k in range(n)]
    rows += [(n, None, None, None), (n + 1, "", "a", "only"), (n + 2, "run " * 3000, "a", "s1"), (n + 3, "run " * 3000, "a", "s1")]
    rows += [(n + 4, "12 34 !", "c", "s1"), (n + 5, "rare", "c", "s2"), (n + 6, "\x00 \t", "", "s1"), (n + 7, "é" * 5000, None, "s1")]
    return [(*r, 1, 2, "mine") for r in rows]


@pytest.mark.parametrize("block", [1, 70, 1 << 20])
def test_checksums_of_all_runs_of_words(monkeypatch, block):
    monkeypatch.setattr(checksums, "BLOCK_BYTES", block)
    texts = [r[1] or "" for r in invented(1, 60)] + ["long " + "x" * 9000 + " y"]
    found = Counter()
    for _, whose, crc in checksums.Runs(3).of(t.encode() for t in texts):
        found.update(zip(whose.tolist(), crc.tolist(), strict=True))
    wanted = Counter()
    for k, text in enumerate(texts):
        words = plain_words(text)
        wanted.update((k, zlib.crc32(" ".join(words[i : i + n]).encode())) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert found == wanted


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_resampling_against_plain_python(spark):
    rows = invented(2, 300)
    target = ["The run of the été", None, "", "the of the of run"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=97).collect()

    def features(text):
        words = plain_words(text)
        return [zlib.crc32(f.encode()) % 97 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]

    s, t = (Counter(f for text in texts for f in features(text)) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[k] + 1) * (s_all + 97) / ((s[k] + 1) * (t_all + 97)))) for k in range(97)]
    wanted, able = {}, []
    for doc_id, text, *_ in rows:
        own = features(text)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[k] for k in own) // len(own) if own else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        wanted[doc_id] = [len(own), weight, score, None]
        able += [(-score, doc_id)] * (len(plain_words(text)) >= 20)
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) // 4], 1):
        wanted[doc_id][3] = rank
    assert {r.doc_id: list(r[1:]) for r in found} == wanted
    assert len(found) == len(rows)


def test_resampled_shares_move_towards_the_target(spark):
    rows = [(k, ("alpha beta " if k % 4 == 0 else "gamma delta ") * 20) for k in range(2000)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("alpha beta " * 50_000,)], "text string")
    drawn = resampling.resampled(docs, target).filter("rank IS NOT NULL").collect()
    assert len(drawn) == 500 and sum(r.doc_id % 4 == 0 for r in drawn) > 450


def test_subword_ids_equal_the_library_s(spark):
    rng = random.Random(3)
    bits = ["a", "th", "er", " ", "   ", "\n", "\t", "é", "漢", "𝛼", "\x00", "<s>", "<0x0A>", "▁", "ing", "﻿", "́", "🙂", "x" * 70]
    texts = ["".join(rng.choice([*bits, chr(rng.randint(1, 0xD7FF))]) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    texts += [None, "", " ", "ab" * 20000, " " * 5000, "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids")
    found = {r.doc_id: r for r in subwords.decoded(subwords.encoded(docs, subwords.model_path()), subwords.model_path()).collect()}
    library = SentencePieceProcessor(model_file=subwords.model_path())
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        assert found[k].decoded == library.decode(ids)


@pytest.mark.parametrize("held", [3, 1 << 19])
def test_divergence_against_all_pairs_of_sources(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)
    rows = invented(4, 200)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    wanted = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pair = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            term = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", sorted(pair)), ("term", sorted(term)[:10]):
                wanted |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(docs, docs).collect() == []
    assert subwords.encoded(docs, subwords.model_path()).collect() == []
    assert divergence.source_divergence(docs).collect() == []


def test_words_with_characters_beyond_the_vocabulary_are_merged_beside_others(monkeypatch):
    library = SentencePieceProcessor(model_file=subwords.model_path())
    merger = subwords.Merger(library)
    monkeypatch.setattr(merger, "merged", None)
    texts = ["a\U0001f9ffb word", "\u2603\u2603 x\u07ff", "plain", ""]
    found = [list(memoryview(ids).cast("I")) for ids in merger.encode(texts)]
    assert found == [library.encode(t, add_bos=True, add_eos=True) for t in texts]
