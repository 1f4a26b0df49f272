"""Jobs over the tables of a root folder, each `(spark, root) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, filter_audit, language, mixing, near_copies, near_vectors, personal, repeats, search, spelling, token_counts, toxicity, training_order
from sluice.llm.tables import read


def _id_hash(remainder: int, of: int):
    """Whether a row belongs to the fold that learning must not see."""
    return F.crc32(F.col("doc_id").cast("string")) % of == remainder


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2, 3 in turn, and none is taken more than three times."""
    documents = mixing.sized(read(spark, root, "documents"))
    sources = mixing.cyclic_weights(documents.groupBy("source").agg(F.sum("size").alias("words")))
    mixed = mixing.mix(documents, mixing.capped_targets(sources))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from four fifths of the labels."""
    documents = read(spark, root, "documents")
    labels = read(spark, root, "labels").filter(~_id_hash(0, 5))
    lexicon = toxicity.learn(toxicity.labelled_sample(documents, labels))
    scored = documents.select("doc_id", _id_hash(0, 5).alias("held_out"), toxicity.toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut from every document what is covered by strings of 400 bytes that occur more than once."""
    cut = repeats.cut_repeats(read(spark, root, "documents"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from machines fitted on three quarters of the labelled ones."""
    documents = read(spark, root, "documents")
    model = language.fit(documents.filter(~_id_hash(2, 4)))
    found = documents.select("doc_id", _id_hash(2, 4).alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """List the personal data in every document: counts by kind, and where each span lies."""
    found = read(spark, root, "documents").select("doc_id", personal.personal_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal.KINDS[:4]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that have at least 85 % of their three-word shingles in common."""
    return near_copies.near_copies(read(spark, root, "documents"), words=3, percent=85)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again; returns digests of both."""
    both = read(spark, root, "documents").select("doc_id", bpe.round_trip("text").alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product of whole-number components."""
    vectors = read(spark, root, "embeddings").filter(search.usable("embedding")).select(F.col("vec_id").alias("id"), search.whole_numbers("embedding").alias("vector"))
    return search.top_k(vectors, vectors.filter("id % 100 = 0"), 10)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.98."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"), 0.98)


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token sequences in training order; returns where each sequence lies."""
    return training_order.write_training_order(read(spark, root, "documents"))


def token_counts_of_documents(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over a context's limit of tokens."""
    counted = read(spark, root, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, at each step of each order in which they could run."""
    counted = filter_audit.documents_by_failures(read(spark, root, "documents"), read(spark, root, "labels"))
    return filter_audit.audit_filters(counted, "ABCDE")


def spelling_variants_of_words(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with their near words, likeliest form and root."""
    return spelling.spelling_variants(spelling.word_counts(read(spark, root, "documents")))
