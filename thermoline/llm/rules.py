"""Quality rules whose limits follow from the corpus itself.

Every text is measured with SQL functions.  Per language and source, quantile
sketches of the measures say what is usual; a text that fails a base rule or
lies far above what is usual for its own kind isn't kept.  What is usual comes
from the lower half of the different texts, which neither copies nor a large
share of bad texts can move.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Measures with a limit, as shares of a text, and what they are shares of.
SHARES = {"symbol_share": "n_words", "dup_line_share": "n_lines", "mark_share": "n_words"}
#: A text stands out when it lies further above the median than this many times
#: the usual deviation: the distance down to the lowest tenth, or what chance
#: alone makes of a text of its length, whichever is greater.
SPREADS = 6.0
#: A source with fewer different texts takes the limits of its language.
LEAST_TEXTS = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, also where it is used for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more."""

    def windows(hashes: Column) -> Column:
        spots = F.sequence(F.lit(0), F.size(hashes) - 3)
        return F.sort_array(
            F.transform(spots, lambda i: F.struct(F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]).alias("h"), i.alias("i")))
        )

    def repeated(found: Column) -> Column:
        same = lambda k, i: F.coalesce(F.get(found, k)["h"] == found[i]["h"], F.lit(False))
        spots = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: same(i - 1, i) | same(i + 1, i))
        return F.sort_array(F.transform(spots, lambda i: found[i]["i"]))

    def covered(starts: Column) -> Column:
        # Each window adds three words, less those that the next one covers too.
        added = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def counted(hashes: Column) -> Column:
        # Most texts repeat no window, which a set of plain numbers tells at once.
        plain = F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]))
        has_repeats = F.size(F.array_distinct(plain)) < F.size(hashes) - 2
        return F.when(has_repeats, _let(windows(hashes), lambda found: _let(repeated(found), covered))).otherwise(F.lit(0).cast("long"))

    count = _let(F.transform(words, lambda w: F.xxhash64(w)), counted)
    return F.when(F.size(words) >= 3, count).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """Per document its language, source and counts; null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"))
    split = split.withColumn("words", F.filter(F.split("text", SPACE + "+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    joined = F.array_join("words", "")
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_marks"),
    )
    n_lines = F.col("lines.n").cast("long")
    return counted.select("*", n_lines.alias("n_lines"), (n_lines - F.col("lines.distinct")).alias("n_dup_lines")).drop("lines")


def _usual(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Median and lowest tenth of each measure, by ``keys``, which get names with ``of_``."""
    sketches = texts.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys])
    sketches = sketches.agg(F.count("*").alias("n_texts"), *[F.kll_sketch_agg_double(s).alias(s) for s in SHARES])
    found = [
        F.struct(*[F.kll_sketch_get_quantile_double(s, F.lit(q)).alias(name) for name, q in (("middle", 0.5), ("low", 0.1))])
        for s in SHARES
    ]
    return sketches.select(*[f"of_{k}" for k in keys], "n_texts", F.struct(*[f.alias(s) for f, s in zip(found, SHARES, strict=True)]).alias("usual"))


def quality_rules(docs: DataFrame, spreads: float = SPREADS, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``.

    The base rules are at least 50 words, and at most half of them in repeated
    three-word windows.  What is usual in a language and source comes from all
    of its documents that pass these rules, equal texts taken once; null counts
    as a language or source of its own.  Other columns of ``docs`` are ignored.
    """
    rows = measured(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    n = F.greatest("n_words", F.lit(1))
    rows = rows.select(
        "*",
        (F.col("n_symbols") / n).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_marks") / n).alias("mark_share"),
    ).checkpoint()
    texts = rows.filter(~F.col("base_failed")).groupBy("lang", "source", "content").agg(*[F.first(s).alias(s) for s in SHARES])
    texts = texts.checkpoint()
    of_source = _usual(texts, ["lang", "source"]).filter(F.col("n_texts") >= least_texts).withColumnRenamed("usual", "own")
    of_lang = _usual(texts, ["lang"]).drop("n_texts").withColumnRenamed("of_lang", "in_lang")
    rows = rows.join(of_source, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    rows = rows.join(of_lang, F.col("lang").eqNullSafe(F.col("in_lang")), "left").withColumn("usual", F.coalesce("own", "usual"))

    def stands_out(share: str, of: str) -> Column:
        middle, size = F.col(f"usual.{share}.middle"), F.greatest(of, F.lit(1))
        chance = F.sqrt((middle + 1 / size) / size)
        return F.col(share) > middle + F.lit(spreads) * F.greatest(middle - F.col(f"usual.{share}.low"), chance)

    out = reduce(lambda a, b: a | b, [stands_out(share, of) for share, of in SHARES.items()])
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.coalesce(out, F.lit(False))).alias("kept"),
    )
