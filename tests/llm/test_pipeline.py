"""The corpus pipeline on a real table."""

import pytest

import corpus_pipeline
from thermoline.llm import queries
from thermoline.llm.packing import ranks_path


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_root).checkpoint()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.packed(spark, docs, data_root)
    assert ranks_path() and packed.select("doc_id").distinct().count() == docs.count()


def test_one_document_on_a_subject_of_its_own_has_its_own_topic(spark):
    subjects = ["river boat", "violin concert", "wheat harvest", "glacier ridge", "engine piston"]
    rows = [(k, subjects[k % 5], "en", "a") for k in range(4000)] + [(9999, "parliament vote", "en", "a")]
    found = queries.mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    topics = {r.doc_id: r.topic for r in found}
    assert len(topics) == len(rows) and len({topics[k] for k in (0, 1, 2, 3, 4, 9999)}) == 6


ODD = [
    (None, None, None), ("", "en", "a"), ("12 34", "en", "a"), *[("the river runs past the old mill and " * 8, "en", "a")] * 4,
    *[(f"the river runs past the old mill and {k} boats lie at the far quay " * 3, "en", None) for k in range(6)],
    ("le vent passe sur la plaine et les arbres " * 300, "fr", "b"),
]


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows_and_empty_tables(spark, tmp_path, rows):
    """Nulls, repeated and long texts, columns named like those that the stages make."""
    rows = [(k, *row, "mine", k, 0.5, 7) for k, row in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, path string, n long, score double, piece long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= {r[0] for r in rows if r[1] and any(c.isalpha() for c in r[1])}
    assert len({(r.doc_id, r.piece) for r in found}) == len(found)
    # Of the four equal texts the first one alone can stay.
    assert not {4, 5, 6} & {r.doc_id for r in found}
