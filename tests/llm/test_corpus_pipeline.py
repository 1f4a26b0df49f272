"""Stages of the corpus pipeline on tables with unusual rows."""

from __future__ import annotations

import collections
import random

import corpus_pipeline
from sluice.llm import bpe

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", None, len(t or "")) for i, t in texts], DOCUMENTS)


def test_near_copies_are_dropped_by_row_and_not_by_id(spark):
    copied, clean, other, nameless = (" ".join(f"{word}{i}" for i in range(60)) for word in ("copied", "clean", "other", "nameless"))
    texts = [(0, copied), (1, copied + " end"), (1, clean), (2, other), (2, other), (None, nameless), (None, nameless + " end"), (3, None)]
    left = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "").collect()]
    assert sorted(text for _, text in left) == sorted([copied, clean, other, nameless, ""])
    assert {(1, clean), (2, other), (None, nameless), (3, "")} <= set(left)


def test_languages_without_labels(spark):
    unlabelled = documents(spark, [(0, "some words"), (1, "12 !"), (2, None), (3, "слово")])
    found = corpus_pipeline.identify_language(spark, unlabelled, "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(0, "und"), (3, "und")]
    assert corpus_pipeline.identify_language(spark, unlabelled.limit(0), "").count() == 0


def test_all_stages_on_documents_with_clashing_columns(spark, scratch):
    """Made-up texts, one with a made-up address, in a table whose other columns have names that the stages use inside."""
    draw = random.Random(8)
    texts = [" ".join(draw.choices([f"word{n}" for n in range(300)], k=80)) for _ in range(40)]
    rows = [(i, text, "ab"[i % 2], "en", len(text or ""), i, i, i, i) for i, text in enumerate([*texts, texts[0] + " end", "write to someone@mail.example " + texts[1][:50], "12 34", None])]
    spark.createDataFrame(rows, DOCUMENTS + ", key int, times int, copy int, of int").write.parquet(f"{scratch}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch).collect()
    taken = collections.Counter(r.doc_id for r in tokens)
    assert set(taken) <= set(range(42)) and len(taken) > 20 and max(taken.values()) <= 3  # the last two have no letters
    assert not {0, 40} <= set(taken)
    decoded = {r[0]: r[1] for r in spark.createDataFrame(tokens).select("doc_id", bpe.decode("token_ids")).collect()}
    assert all(decoded[i].replace("</w>", "").replace(" ", "") == texts[i].replace(" ", "") for i in taken if i < 40)
    assert "someone" not in decoded.get(41, "")


def test_redaction_and_mixing_keep_the_columns(spark):
    docs = documents(spark, [(i, "write to a@b.example " * (i + 1)) for i in range(6)])
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert redacted.columns == docs.columns and all("@" not in r.text and r.n_chars == len(r.text) for r in redacted.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
