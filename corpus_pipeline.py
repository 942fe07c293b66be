"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns token ids. ``run`` writes
every stage's result to the shared folder and reads it again, so a lost
executor never sends the work back to the start.

Null texts are empty documents and go at the first stage, as do all texts of
few words. Of repeated rows one stays, as of all copies. Long texts are never
cut; they reach the tasks in batches bounded by their size. An empty table
stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import disclosure, mixing, near_duplicates, quality_rules, sentencepiece_bpe
from ledgerlens.llm.text import in_small_batches
from ledgerlens.session import checkpointed


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    led = quality_rules.ledger(docs.select(F.struct(*docs.columns).alias("_doc"), "text"))
    return led.filter(quality_rules.passes(quality_rules.STANDARD)).select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group: documents that
    share 80% of their runs of five words."""
    found = near_duplicates.near_duplicate_groups(in_small_batches(docs).select("doc_id", "text"), similarity=0.8, length=5)
    groups = checkpointed(found.filter("doc_id IS NOT NULL"))
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    # Written first, so that their true sizes decide how they are joined to the texts.
    extra = checkpointed(ids.filter("doc_id <> first OR n > 1").select("doc_id"))
    repeated = checkpointed(ids.filter("doc_id = first AND n > 1").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by their kind."""
    rows = in_small_batches(docs).select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text")
    found = disclosure.with_masked_text(rows)
    kept = {c: F.col(f"_doc.`{c}`") for c in docs.columns} | {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[kept[c].alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use documents as often as the target mixture asks. Those of the domain
    with the largest target stay as they are, once each."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    mixed = mixing.with_rates(in_small_batches(docs).select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text"), labels)
    main = list(mixing.DOMAINS).index(max(mixing.TARGETS, key=mixing.TARGETS.get))
    of_main = F.get("posteriors", F.lit(main)) >= F.array_max("posteriors")
    copies = F.when(of_main, 1).otherwise(mixing.whole_copies())
    return mixed.filter(copies > 0).select("_doc", F.explode(F.sequence(F.lit(1), copies))).select("_doc.*")


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document."""
    return sentencepiece_bpe.encode_documents(in_small_batches(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("mixing to target weights", mix_to_targets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
