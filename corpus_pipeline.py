"""From raw documents to token ids: the stages of a training corpus, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, language, mixing, near_copies, personal
from sluice.llm.tables import read
from sluice.session import saved


def _spare(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    while name in docs.columns:
        name += "_"
    return name


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language to the predicted one; drop documents without any letter, which have none.

    Where no document has a language to learn from, all get `und`.
    """
    model = language.fit(docs)
    return docs.filter(language.has_letter("text")).withColumn("lang", language.language("text", model)["language"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Rows that share an id, or have none, are told apart by their texts; of rows that repeat both, one stays.
    """
    shared = saved(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("of")), "shared_ids")
    is_shared = docs["doc_id"].eqNullSafe(shared["of"])
    key = _spare(docs, "key")
    different = docs.join(shared, is_shared, "left_semi").groupBy(F.xxhash64("doc_id", "text").alias(key)).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*", key)
    keyed = docs.join(shared, is_shared, "left_anti").withColumn(key, F.col("doc_id").cast("long")).unionByName(different)
    copies = near_copies.near_copies(keyed.select("text", key), id_column=key).filter("not kept").select(key)
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a tag in place of personal data."""
    return docs.withColumn("text", personal.redacted("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it: not at all, or up to three times."""
    sizes = mixing.sized(docs)
    sources = mixing.cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("words")))
    mixed = mixing.mix(sizes, mixing.capped_targets(sources))
    copies = mixed.groupBy("id").agg(F.max("copies").alias("copies")).filter("copies > 0").toDF("of", "times")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["of"]))
    each = F.explode(F.sequence(F.lit(1), copies["times"])).alias(_spare(docs, "copy"))
    return taken.select(*(docs[c] for c in docs.columns), each).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts to token ids."""
    encoded = docs.select("doc_id", "source", "lang", bpe.encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a root folder; each stage's result is written and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus_{name}")
    return docs
