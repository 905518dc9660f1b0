"""Small limits send even small tables through the steps for very large ones, with the same results."""

import re

from tests.llm.test_operators import BASE, by_id
from thermoline.llm import jaccard
from thermoline.llm.graph import components


def digits(df, capsys):
    """Digits of the largest size that the planner expects for a part of the query."""
    capsys.readouterr()
    df.explain("cost")
    return max(map(int, re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)), default=0)


def test_buckets_that_cannot_be_split_are_compared_part_by_part(spark, monkeypatch):
    words = BASE.split()
    # Two groups of near copies, and texts between them that keep their buckets large.
    rows = [(k, " ".join([*words[:150], *(f"n{k}x{i}" for i in range(k % 40)), *words[150:]])) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = {i: (r.class_id, r.n_links) for i, r in by_id(jaccard.similar_texts(docs)).items()}
    for name, value in (("SMALL", 4), ("GROUP", 20), ("DEPTH", 0)):
        monkeypatch.setattr(jaccard, name, value)
    assert {i: (r.class_id, r.n_links) for i, r in by_id(jaccard.similar_texts(docs)).items()} == wanted


def test_expected_sizes_do_not_grow_with_each_pass_over_links(spark, capsys):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)], "a long, b long")
    found = components(links)
    assert digits(found, capsys) < 100
    assert {r.component for r in found.collect()} == {0}


def test_expected_sizes_do_not_grow_with_each_split_of_a_bucket(spark, monkeypatch, capsys):
    for name, value in (("SMALL", 4), ("GROUP", 8), ("DEPTH", 3)):
        monkeypatch.setattr(jaccard, name, value)
    rows = [(k, f"one two three four five six seven x{k}") for k in range(120)]
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert digits(found, capsys) < 1000
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(k, 0) for k in range(120)}
