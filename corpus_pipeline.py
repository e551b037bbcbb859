"""From raw documents to training sequences: drop toxic texts, drop near copies, mix the sources, pack.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables.  All but the last return documents with the
same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookout.llm import mixing, packing, simhash, toxicity
from lookout.llm.tables import corpus_table
from lookout.llm.tokens import tokenizer_file
from lookout.sources.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Of rows that repeat an id, one stays; rows without an id can't be told apart and go.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    kept = stored(groups.where("doc_id = component_id").select("doc_id"), "kept-documents")
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(1)))
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").withColumn("_row", row).where("_row = 1").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it, each time as a row of its own."""
    taken = stored(mixing.mix_sources(docs).where("repeats > 0").select("doc_id", "repeats"), "mixed-documents")
    taken = taken.withColumnRenamed("repeats", "_repeats")
    repeated = docs.join(taken.hint("merge"), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
