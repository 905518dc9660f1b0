"""The operators applied to whole tables of one folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm import (
    chat,
    divergence,
    exact,
    jaccard,
    language,
    mixing,
    packing,
    passages,
    quality,
    resampling,
    rules,
    subwords,
    warc,
)
from thermoline.sources.tables import fresh_dir, read_input


def held_out() -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def chat_digests(turns: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Format conversations, read them back from the ids and digest what was read."""
    ranks_file = ranks_file or packing.ranks_path()
    return chat.conversation_digests(chat.read_back(chat.formatted_turns(turns, ranks_file), ranks_file))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact.exact_duplicates(read_input(spark, tables_dir, "documents"), digest_all=True)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.packed(read_input(spark, tables_dir, "documents"), packing.ranks_path())


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.quality_rules(read_input(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_input(spark, tables_dir, "documents")
    model = language.learn(docs.filter(~held_out()))
    found = language.languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; 0.7 and more counts as good."""
    docs = read_input(spark, tables_dir, "documents")
    model = quality.learn(docs, read_input(spark, tables_dir, "labels").filter(~held_out()))
    good = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return quality.scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", good)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(read_input(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jaccard.similar_texts(read_input(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passages.repeated_passages(read_input(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixture(read_input(spark, tables_dir, "documents"))


def mixture(docs: DataFrame) -> DataFrame:
    """The documents' draws for a mix in which large sources, languages and topics weigh less than they do.

    Four fifths of all tokens are kept, so that no share can grow by more than a
    quarter; targets stay a little below that, where all of them can be met at once.
    """
    rows = mixing.with_topics(docs, mixing.learn_topics(docs)).checkpoint()
    return mixing.mixed_sample(rows, mixing.tempered(rows, ("source", "lang", "topic"), most=1.2), keep=0.8)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's texts."""
    return resampling.resampled(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    model = subwords.model_path()
    tokens = subwords.encoded(read_input(spark, tables_dir, "documents"), model)
    return subwords.decoded(tokens, model).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return divergence.source_divergence(read_input(spark, tables_dir, "documents"))
