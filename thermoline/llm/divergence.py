"""How differently the sources of a language use its words.

Each source gives every common term a smoothed share of its text, and two
sources are as far apart as the triangular discrimination of their shares.
Most terms are missing from most sources, so the distance of a pair starts from
what it would be if both lacked every term, and is corrected for the terms that
they have.  Corrections for terms that both have come from a frequent-pattern
tree: a term is inserted as the path of its sources and shares, and terms with
the same beginning share nodes, so a node and an ancestor are compared once for
all terms that run through both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that belong to terms, A-Z as a-z; all others as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Shares are whole numbers, parts of this.
WHOLE = 1_000_000_000
#: Terms and pairs that a task holds before it passes their sums on.
HELD = 1 << 19


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents of each term; a null term for each group."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "term", "n", "n_docs"]
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def held() -> pa.RecordBatch:
            out = [(*group, None, 0, 0) for group in counts]
            out += [(*group, term, k, n_docs[term]) for group, (n, n_docs) in counts.items() for term, k in n.items()]
            types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = zip(*out, strict=True) if out else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        size = 0
        for b in batches:
            for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True):
                n, n_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = (text.as_py() or b"").translate(LETTERS).split()
                before = len(n)
                n.update(terms)
                n_docs.update(set(terms))
                size += len(n) - before
                if size > HELD:
                    yield held()
                    counts, size = {}, 0
        yield held()

    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary"))
    found = plain.mapInArrow(rows, "lang string, source string, term binary, n long, n_docs long")
    sums = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return sums.withColumn("term", F.col("term").cast("string"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences: a whole number, never zero."""
    part = (n + 2).cast("decimal(20,0)") * WHOLE
    return F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _sums(langs: list, firsts: list, seconds: list, values: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(c, pa.string()) for c in (langs, firsts, seconds)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(values)], ["lang", "a", "b", "value"])


class PatternTree:
    """Terms as paths of their sources and shares; each node counts the terms that run through it."""

    def __init__(self) -> None:
        self.children: dict[tuple, int] = {}
        #: Of each node: its parent, group, share, the share of a term that the group lacks, and its terms.
        self.nodes: list[list[int]] = []
        self.groups: dict[tuple[str, str], int] = {}

    def insert(self, lang: str, path: list[dict], terms: int) -> None:
        parent = -1
        for item in path:
            group = self.groups.setdefault((lang, item["source"]), len(self.groups))
            node = self.children.setdefault((parent, group, item["p"]), len(self.nodes))
            if node == len(self.nodes):
                self.nodes.append([parent, group, item["p"], item["none"], 0])
            self.nodes[node][4] += terms
            parent = node

    def corrections(self) -> Iterator[pa.RecordBatch]:
        """``lang, a, b, value`` for terms that both sources have, summed over all pairs of nodes at one distance."""
        parent, group, p, none, terms = np.array(self.nodes, np.int64).reshape(-1, 5).T.copy()
        names = list(self.groups)
        node, above = np.arange(len(parent)), parent
        while True:
            node, above = node[above >= 0], above[above >= 0]
            if not len(node):
                break
            both = _distance(p[node], p[above]) + _distance(none[node], none[above])
            one = _distance(p[node], none[above]) + _distance(none[node], p[above])
            pairs = group[above] * len(names) + group[node]
            order = np.argsort(pairs, kind="stable")
            pairs, first = np.unique(pairs[order], return_index=True)
            a, b = [names[k] for k in pairs // len(names)], [names[k] for k in pairs % len(names)]
            values = np.add.reduceat(((both - one) * terms[node])[order], first)
            yield _sums([lang for lang, _ in a], [x for _, x in a], [x for _, x in b], values)
            above = parent[above]


def shared_terms(paths: DataFrame) -> DataFrame:
    """Corrections ``lang, a, b, value`` from ``lang, path, terms``, the paths ordered by source."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = PatternTree()
        for b in batches:
            for lang, path, terms in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist(), strict=True):
                tree.insert(lang, path.as_py(), terms)
                if len(tree.nodes) > HELD:
                    yield from tree.corrections()
                    tree = PatternTree()
        yield from tree.corrections()

    return paths.select("lang", "path", "terms").mapInArrow(rows, "lang string, a string, b string, value long")


def single_terms(sources: DataFrame) -> DataFrame:
    """``lang, a, b, value`` as if no term were in both: what all absent terms give, corrected for each source's own.

    ``sources`` has ``lang, source, none, terms, own, others``: the share of a
    term that the source lacks, the language's terms, how many own terms have
    each share, and the language's sources.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                others = [o for o in r["others"] if o["source"] != r["source"]]
                none = np.array([o["none"] for o in others], np.int64)
                absent = _distance(np.int64(r["none"]), none)
                # What all terms absent from both give is counted with the first source of a pair.
                value = np.array([r["source"] < o["source"] for o in others], np.int64) * absent * r["terms"]
                for own in r["own"] or []:
                    value += (_distance(np.int64(own["p"]), none) - absent) * own["n"]
                ends = [sorted((r["source"], o["source"])) for o in others]
                yield _sums([r["lang"]] * len(ends), [a for a, _ in ends], [b for _, b in ends], value)

    columns = ["lang", "source", "none", "terms", "own", "others"]
    return sources.select(*columns).mapInArrow(rows, "lang string, a string, b string, value long")


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` ranks the language's other sources, the most distant first;
    part ``term`` has the ``most_terms`` terms that most set the source apart from
    its language, of those that it uses more.  Terms in fewer than ``least_docs``
    documents of a language don't count there.  Equal values are in the order of
    their items.

    Null languages and sources are read as empty ones, null texts as empty.
    Repeated documents count each time.  A source without terms has distances all
    the same; all are 0 in a language without common terms.  Other columns are
    ignored, and an empty table gives an empty result.  The distances of a
    language are as many as the square of its sources.
    """
    counts = term_counts(docs).checkpoint()
    of_term = Window.partitionBy("lang", "term")
    uses = counts.filter("term IS NOT NULL").select("*", F.sum("n_docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"))
    uses = uses.filter(F.col("docs") >= least_docs).drop("n_docs", "docs").checkpoint()

    of_lang = Window.partitionBy("lang")
    kept = uses.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    sources = sources.fillna(0, ["total", "terms"]).withColumn("lang_total", F.sum("total").over(of_lang))
    sources = sources.withColumn("none", share(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = uses.join(sources, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"), "none").checkpoint()

    telling = shares.filter("p > q").selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) div (p + q) AS value")
    ranks = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item")))
    telling = telling.withColumn("rank", ranks).filter(F.col("rank") <= most_terms)

    item = F.struct("source", "p", "none")
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(item)).alias("path"))
    # Paths in order, so that those with the same beginning meet in one tree.
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("terms")).checkpoint().repartitionByRange("lang", "path")
    own = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    own = own.groupBy("lang", "source").agg(F.collect_list(F.struct("p", "n")).alias("own"))
    others = sources.groupBy("lang").agg(F.collect_list(F.struct("source", "none")).alias("others"))
    singles = single_terms(sources.join(own, ["lang", "source"], "left").join(others, "lang"))
    pairs = singles.union(shared_terms(paths)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.expr("explode(array(named_struct('source', a, 'item', b), named_struct('source', b, 'item', a)))").alias("ends")
    pairs = pairs.select("lang", "value", ends).selectExpr("lang", "ends.source", "'pair' AS part", "ends.item", "value")
    return pairs.withColumn("rank", ranks).unionByName(telling)
