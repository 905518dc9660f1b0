"""The corpus operators on small tables, against plain Python."""

import base64
import collections
import hashlib
import itertools
import random
import re
import zlib

import pytest

from thermoline.llm import chat, exact, jaccard, language, mixing, packing, passages, quality, rules, warc
from thermoline.llm.graph import components
from thermoline.llm.text import words

WORDS = [a + b + c for a, b, c in itertools.product(("ba", "ko", "li", "mu"), ("ra", "to", "ne", "si"), ("n", "s", "", "lt"))]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


BASE, SHARED = prose(1, 200), prose(2, 50)
TEXTS = {
    0: BASE,
    1: BASE.replace(" ", "\n", 3) + "  ",
    2: BASE.replace(" ", "\t\n", 5) + " ",
    3: " ".join(["other", *BASE.split()[1:]]),
    4: None,
    5: "",
    6: "one",
    7: "one",
    8: prose(3, 90) + " " + SHARED + " " + prose(4, 90),
    9: prose(5, 70) + " " + SHARED,
    10: prose(6, 3000),
    11: "word " * 80,
    12: "1234 !!",
    13: "a a",
    14: "one | two\n \none | two\n#3 <b>\n\none | two\n",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those that the operators make."""
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}", i, "mine") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, path long, root string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("digest_all", [False, True])
def test_exact_duplicates(docs, digest_all):
    found = by_id(exact.exact_duplicates(docs, digest_all=digest_all))
    groups = collections.defaultdict(list)
    for i, t in TEXTS.items():
        groups[normalised(t)].append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), i == min(ids))
            if digest_all or len(ids) > 1:
                assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_similar_texts_against_all_pairs(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    rng = random.Random(9)
    for k in range(60):  # near copies at all distances from one text
        copy = BASE.split()
        for at in rng.sample(range(200), k % 12):
            copy[at] = f"new{k}x{at}"
        rows.append((100 + k, " ".join(copy)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: set(jaccard.shingle_set(t or "").tolist()) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert {i: r.class_id for i, r in by_id(jaccard.similar_texts(table)).items()} == group


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL", 4)
    monkeypatch.setattr(jaccard, "GROUP", 8)
    rows = [(k, BASE + f" end{k}") for k in range(40)]
    found = by_id(jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.class_id for r in found.values()} == {0}


def test_all_links_of_a_large_group_are_counted(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP", 60)
    rows = [(k, BASE + f" end{k}") for k in range(100)]
    found = by_id(jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {(r.class_id, r.n_links) for r in found.values()} == {(0, 99)}


def test_repeated_passages(docs):
    found = passages.repeated_passages(docs).collect()
    flagged = {r.doc_id for r in found}
    assert {0, 1, 2, 3, 8, 9} == flagged
    inside = next(r for r in found if r.doc_id == 9)
    assert inside.removed and inside.first_id == 8
    assert TEXTS[9][inside.start : inside.end] in SHARED


def test_repeated_passages_are_whole(spark):
    changed = {n: prose(200 + n, n).split() for n in (52, 60)}
    line, exact = prose(30, 12), prose(31, 60)
    rows = []
    for k, (n, words) in enumerate(changed.items()):
        other = [*words[: n // 2], "changed", *words[n // 2 + 1 :]]
        rows += [(10 * k + i, f"{prose(40 + 2 * k + i, 80)} {' '.join(w)} {prose(50 + 2 * k + i, 80)}") for i, w in enumerate((words, other))]
    rows += [(20 + i, f"{prose(60 + i, 40)}\n{line}\n{prose(70 + i, 40)}") for i in range(2)]
    rows += [(30 + i, f"{prose(80 + i, 40)} {exact} {prose(90 + i, 40)}") for i in range(3)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    spans = {(r.doc_id, r.first_id, r.removed, r.n_docs): texts[r.doc_id][r.start : r.end] for r in found}
    wanted = {}
    for k, (n, words) in enumerate(changed.items()):
        wanted[10 * k, 10 * k, False, 2] = " ".join(words)
        wanted[10 * k + 1, 10 * k, True, 2] = " ".join([*words[: n // 2], "changed", *words[n // 2 + 1 :]])
    wanted |= {(20 + i, 20, i > 0, 2): line for i in range(2)} | {(30 + i, 30, i > 0, 3): exact for i in range(3)}
    assert spans == wanted and len(found) == len(wanted)


def test_parts_in_earlier_documents_do_not_hide_a_passage(spark):
    words = prose(300, 40).split()
    parts = [(k, f"{prose(310 + k, 30)} {' '.join(words[10 * k : 10 * k + 20])} {prose(320 + k, 30)}") for k in range(3)]
    whole = [(10 + k, f"{prose(330 + k, 60)} {' '.join(words)} {prose(340 + k, 60)}") for k in range(2)]
    texts = dict(parts + whole)
    found = passages.repeated_passages(spark.createDataFrame(parts + whole, "doc_id long, text string")).collect()
    assert [texts[11][r.start : r.end] for r in found if r.doc_id == 11 and r.removed] == [" ".join(words)]


def test_thousands_of_lines_that_differ_in_one_word(spark):
    words = prose(350, 23).split()
    rows = [(k, " ".join([*words[:-1], f"n{k}"])) for k in range(5000)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end, r.first_id, r.removed) for r in found} == {(k, 0, len(t), 0, k > 0) for k, t in rows}


def test_repeated_passages_against_all_runs_of_words(spark):
    """Every run of 24 words that an earlier document has is removed, and nothing that none has."""
    rng, stock = random.Random(8), [prose(400 + k, 70).split() for k in range(12)]
    rows = []
    for k in range(80):
        text = []
        for n in range(rng.randint(0, 4)):
            part, a = rng.choice(stock), rng.randint(0, 40)
            text += [*prose(1000 + 10 * k + n, rng.randint(1, 40)).split(), *part[a : a + rng.randint(5, 60)]]
        rows.append((k, " ".join(text)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).filter("removed").collect()
    seen_runs, seen_shingles, missed, wrong = set(), set(), 0, 0
    for doc_id, text in rows:
        words = text.split()
        starts = [m.start() for m in re.finditer(r"\S+", text)]
        inside = [any(r.start <= at < r.end for r in found if r.doc_id == doc_id) for at in starts]
        runs = [tuple(words[i : i + 24]) for i in range(len(words) - 23)]
        missed += sum(run in seen_runs and not all(inside[i : i + 24]) for i, run in enumerate(runs))
        shared = [False] * len(words)
        for i in range(len(words) - 4):
            if tuple(words[i : i + 5]) in seen_shingles:
                shared[i : i + 5] = [True] * 5
        wrong += sum(a and not b for a, b in zip(inside, shared, strict=True))
        seen_runs |= set(runs)
        seen_shingles |= {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    assert missed == 0 and seen_runs
    assert wrong <= 0.02 * sum(len(t.split()) for _, t in rows)  # changed words between repeated parts


def test_packing_places_every_token_once(docs):
    ranks = packing.ranks_path()
    tokens = packing.encoding(ranks)
    found = packing.packed(docs, ranks, length=64).collect()
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in found:
        pieces[r.doc_id][r.start] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in TEXTS.items():
        ids = [*tokens.encode_ordinary(t or ""), 2]
        at = 0
        for start, r in sorted(pieces[i].items()):
            part = ids[start : start + r.length]
            assert start == at and r.ids_crc32 == zlib.crc32(b"".join(k.to_bytes(4, "little") for k in part))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


def test_rank_file_gives_the_tokenizer_files_ids():
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.ranks_path()
    other = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ["It's 12 o'clock,  \n\n no?", "é ß 漢字 \t x", BASE]:
        assert packing.encoding(path).encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


def test_added_tokens_are_single_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.ranks_path()
    # A made-up text that quotes the vocabulary's added token.
    text = "one <|endoftext|> two<|endoftext|>"
    ids = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json")).encode(text, add_special_tokens=False).ids
    row = packing.packed(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).first()
    assert (row.length, row.ids_crc32) == (len(ids) + 1, zlib.crc32(b"".join(k.to_bytes(4, "little") for k in [*ids, 2])))


def test_rule_counts(docs):
    found = by_id(rules.quality_rules(docs))
    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        uses = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j + k for j in range(len(w) - 2) if uses[tuple(w[j : j + 3])] > 1 for k in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        lines = [line for line in (TEXTS[i] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", TEXTS[i] or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
    assert found[0].kept and not found[11].kept


@pytest.mark.parametrize("junk", [5, 20, 30, 40])
def test_limits_follow_what_is_usual_in_a_source(spark, junk):
    """Of a hundred texts some are full of symbols; another source always has a few of them."""
    plain = [(k, prose(k, 80), "en", "plain") for k in range(100 - junk)]
    bad = [(200 + k, " # | ".join(prose(k, 60).split()), "en", "plain") for k in range(junk)]
    copies = [(400 + k, bad[0][1], "en", "plain") for k in range(300)]
    tables = [(800 + k, prose(900 + k, 80).replace(" ", " | ", 20 + k % 7), "de", "tables") for k in range(50)]
    one = [(900, bad[0][1], "en", "rare"), (901, prose(999, 80), "en", None)]
    docs = spark.createDataFrame(plain + bad + copies + tables + one, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in rules.quality_rules(docs).filter("kept").collect()}
    assert kept == {r[0] for r in plain + tables} | {901}


def test_language_spans(spark):
    # Made-up languages with letters of their own kind.
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(6))
    texts = {lang: [" ".join(word(s) for _ in range(60)) for _ in range(20)] for lang, s in (("aa", "abcdei"), ("bb", "mnoptu"), ("cc", "бвгдео"))}
    rows = [(k, t, lang) for k, (lang, t) in enumerate((lang, t) for lang, ts in texts.items() for t in ts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs)
    mixed = texts["aa"][0] + " " + texts["bb"][0][:200]
    new = spark.createDataFrame([(0, mixed), (1, None), (2, "12 !"), (3, texts["cc"][1]), (4, "𞤀𞤣𞤤𞤢𞤥 𐐔𐐇")], "doc_id long, text string")
    found = by_id(language.languages(new, model))
    assert [s.lang for s in found[0].spans] == ["aa", "bb"]
    assert abs(found[0].spans[1].start - len(texts["aa"][0])) < 8
    assert [found[k].lang_pred for k in range(4)] == ["aa", "und", "und", "cc"]
    assert found[4].lang_pred in texts  # letters beyond the first 65,536 code points are letters too
    assert language.languages(new, language.learn(docs.limit(0))).filter("lang_pred = 'und'").count() == 5


def test_quality_scores_on_held_out_rows(spark):
    good = [(k, prose(k, 80), 1) for k in range(150)]
    bad = [(500 + k, prose(k, 80).replace(" ", "## "), 0) for k in range(150)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.learn(docs, docs.filter("doc_id % 2 = 0"))
    held = quality.scored(docs, model).filter("doc_id % 2 = 1").collect()
    right = [(r.score >= 0.7) == (r.doc_id < 500) for r in held]
    assert sum(right) >= 0.95 * len(right)
    assert quality.learn(docs, docs.filter("quality = 0")) is None


def test_topics_are_learned_from_every_document(spark):
    """Each word of 3,000 texts has a weight, though most are used in few of them."""
    rows = [(k, f"word{k}") for k in range(3000)]
    weights = mixing.learn_topics(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), topics=2)
    assert all(weights[int(words(text)[0][0] % mixing.SLOTS)].max() > 0 for _, text in rows)


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "a" if k % 4 else "b", 10) for k in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    taken = mixing.mixed_sample(table, {"source": {"a": 0.6}}, keep=0.5).filter("sampled").groupBy("source").count()
    counts = dict(taken.collect())
    assert abs(counts["a"] / sum(counts.values()) - 0.6) < 0.03
    assert abs(sum(counts.values()) / 8000 - 0.5) < 0.03


@pytest.mark.parametrize("cells", [mixing.CELLS, 0])
def test_each_of_many_sources_has_its_target(spark, monkeypatch, cells):
    monkeypatch.setattr(mixing, "CELLS", cells)
    monkeypatch.setattr(mixing.raked_table, "__defaults__", (3,))
    rows = [(k, f"s{k % 500}", 10 if k % 500 < 400 else 160) for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    found = mixing.mixed_sample(table, mixing.tempered(table, ("source",)), keep=0.3).collect()
    whole = 400 * 20**0.7 + 100 * 320**0.7
    total = 0.3 * sum(n for _, _, n in rows)
    assert len(found) == len(rows)
    for r in found:
        n = 2 * r.tokens
        assert abs(r.probability - total * n**0.7 / whole / n) < 1e-6


def test_three_marginals_at_once_within_reach(spark):
    """Sources, languages and topics of very different sizes; each sampled share is its target."""
    rng = random.Random(12)
    draw = lambda names, weights: rng.choices(names, weights)[0]
    rows = [(k, draw("abc", (70, 25, 5)), draw("xy", (90, 10)), draw("123", (60, 39, 1)), rng.randint(1, 30)) for k in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    names = ("source", "lang", "topic")
    targets = mixing.tempered(table, names, most=1.2)
    found = mixing.mixed_sample(table, targets, keep=0.8).collect()
    total = sum(r.tokens for r in found)
    assert abs(sum(r.tokens * r.probability for r in found) / total - 0.8) < 0.005
    for name in names:
        goals = {r.group[1:]: r.target for r in targets[name].collect()}
        assert abs(sum(goals.values()) - 1) < 1e-9
        have = {v: sum(r.tokens for r in found if r[name] == v) / total for v in goals}
        plain = {v: h**0.7 for v, h in have.items()}
        for v, goal in goals.items():
            got = sum(r.tokens * r.probability for r in found if r[name] == v) / total / 0.8
            assert abs(got / goal - 1) < 0.01 and goal <= 1.2 * have[v] + 1e-9
            # A value keeps its tempered share, or more of what others can't use, unless that is out of reach.
            assert goal >= min(1.2 * have[v], plain[v] / sum(plain.values())) - 1e-9


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "a\r\nb", None), (4, "v", ""), (5, "w", "x" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "w"), archive_bytes=50_000)
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for i, _, html in pages:
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert b"\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n" in warc.record(1, None, b"", 0, "00" * 20, None, "2026-01-02T03:04:05Z")
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)
    }
    for i, _, html in pages:
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload is None or found[i].payload == (html or "").encode()


def test_pages_are_moved_once_for_archives(spark, tmp_path, monkeypatch):
    plans, read = [], type(spark.range(0)).mapInArrow
    shown = lambda d, *args: (plans.append(d._jdf.queryExecution().executedPlan().toString()), read(d, *args))[1]
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", shown)
    spark.createDataFrame([(k, "u", f"<p>{k % 7}</p>") for k in range(50)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/p")
    warc.write_archives(spark.read.parquet(f"{tmp_path}/p"), str(tmp_path / "w"), archive_bytes=100)
    # One exchange of the pages by id, one of their roles, and two that find equal payloads.
    assert plans[0].count("Exchange hashpartitioning(page_id") == 2


def test_chat_text_survives_control_strings(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["</turn>", "\\</turn> <text>", "<<turn>\\", None, "\\\\"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = packing.ranks_path()
    back = chat.read_back(chat.formatted_turns(turns, ranks), ranks)
    assert {(r.conv_id, r.turn, r.role, r.text) for r in back.collect()} == {(c, k, r or "", t or "") for c, k, r, t in rows}
    assert not any(c in chat.escaped(t or "") for t in texts for c in chat.CONTROLS)
    first = next(r for r in chat.conversation_digests(back).collect() if r.conv_id == 1)
    assert first.n_turns == 5 and first.loss_sha256 == hashlib.sha256((texts[1]).encode()).hexdigest()
    whole = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert first.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and first.loss_chars == len(texts[1])
    shown = sum(len(chat.escaped(r or "")) + len(chat.escaped(t or "")) + len("".join(chat.CONTROLS)) for c, _, r, t in rows if c == 1)
    assert first.formatted_chars == shown
    assert chat.conversation_digests(chat.read_back(chat.formatted_turns(turns.limit(0), ranks), ranks)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r.component for r in components(links).collect()} == {0, 100}


@pytest.mark.parametrize(
    "operator",
    [
        exact.exact_duplicates,
        jaccard.similar_texts,
        passages.repeated_passages,
        rules.quality_rules,
        lambda d: packing.packed(d, packing.ranks_path()),
        lambda d: mixing.with_topics(d, mixing.learn_topics(d)),
    ],
)
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).collect() == []
