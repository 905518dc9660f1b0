"""From raw documents to packed training sequences.

Each stage takes and returns rows with the columns of ``documents``; the last
one returns where each piece of a document is packed.  Between stages the rows
are written to the cluster's shared folder and read again, so a lost executor
costs part of a stage, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoline.llm import exact, jaccard, language, packing, queries
from thermoline.sources.tables import fresh_dir, read_input


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the known languages for the most part; those without letters go."""
    # Plain names keep the table's own columns apart from the prediction's.
    plain = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    text = plain.columns[docs.columns.index("text")]
    found = language.languages(plain, language.learn(docs), text, tuple(plain.columns))
    return found.filter("lang_pred <> 'und' AND score >= 0.5").select(*plain.columns).toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return _only(docs, exact.exact_duplicates(docs).filter("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts, the one with the smallest id."""
    return _only(docs, jaccard.similar_texts(docs).filter("doc_id = class_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their shares."""
    return _only(docs, queries.mixture(docs).filter("sampled"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 1,024."""
    return packing.packed(docs, packing.ranks_path())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_input(spark, sf_dir, "documents")
    path = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
