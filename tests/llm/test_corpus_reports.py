"""Token counts, filter interactions and spelling variants against plain versions."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

from tokenizers import Tokenizer

from sluice.llm import filter_audit, queries, spelling, token_counts
from sluice.llm.tables import read
from tests.llm import brute

ODD = [None, "", " \t\n", "one", "ONE", "one two", "x" * 700, "é" * 300, "\x1c a\x00b"]
DOCUMENTS = "doc_id long, text string, source string, part int, word int, node int, n int, failed int"


def stored(spark, folder, documents, labels=()):
    """A root folder with made-up documents, some of whose columns have names that the operators use inside."""
    spark.createDataFrame([(*row, 1, 2, 3, 4, 5) for row in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_token_counts_match_the_library(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "PORTION", 500)  # so that texts are cut and remembered words forgotten
    monkeypatch.setattr(token_counts, "REMEMBERED", 5000)
    library, draw = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(1)
    parts = ["the", "ing", "Hello", "é", "日本", "👩‍👧", " ", "  ", "\n", "'s", "'RE", " 'll", "12", "½", "!!", "<|endoftext|>", "<|", "\x1f", "aaaa", "tion", "\xa0", "----", "\t", "\x85", "İ"]
    texts = [t or "" for t in ODD] + ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(3000)] + ["".join(draw.choices(parts, k=4000))]
    texts += ["a" * n for n in range(1, 40)] + ["ab" * n + "b" * m for n in range(9) for m in range(9)]
    texts += ["".join(draw.choices(letters, k=n)) for letters in ("ab", "abcdefghijklmnopqrstuvwxyz", ["aaaaaaaaa", "b", "the"]) for n in (600, 9000)]  # one very long word each
    counter = token_counts.Counter(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_documents(spark, scratch):
    root = stored(spark, scratch, [(i, t, "a") for i, t in enumerate([*ODD, "word " * 1025])])
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_counts_of_documents(spark, root).collect()}
    assert found[0] == found[1] == (0, 0, False) and found[3] == (3, 1, False) and found[7][0] == 600
    assert found[len(ODD)][0] == 5125 and found[len(ODD)][2]


def test_filter_interactions_match_all_orders(spark, scratch):
    draw, texts = random.Random(2), list(ODD)
    for _ in range(60):
        words = draw.choices([f"w{i}" for i in range(draw.choice([20, 500]))], k=draw.choice([30, 49, 50, 90]))
        texts.append(" ".join(words + draw.choices(["", "$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#|"], k=1)))
    documents = [(i, draw.choice(texts), draw.choice(["a", "a", "a", "b", "", None])) for i in range(400)]
    labels = {i: (draw.choice([0, 1, None]), draw.randrange(2)) for i in range(0, 400, 3)}
    root = stored(spark, scratch, documents, [(i, *marks) for i, marks in labels.items()])
    found = queries.filter_interactions(spark, root).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == brute.audit(documents, labels)
    assert len(found) == 3 * 120 * 5


def test_filter_audit_of_repeated_rows_and_missing_ids(spark, scratch):
    text = "word " * 3
    documents = [(7, text, "a"), (7, text, "a"), (8, text, "a"), (None, text, "a"), (None, text, "a")]
    root = stored(spark, scratch, documents)
    counted = filter_audit.documents_by_failures(read(spark, root, "documents"), read(spark, root, "labels"))
    failing = collections.Counter()
    for r in counted.collect():
        failing[bool(r.failed & 16)] += r.documents
    assert failing == {False: 4, True: 1}  # only document 8 repeats the text of a smaller id


def test_words_of_documents(spark):
    draw = random.Random(4)
    pool = ["Straße", "façade", "letters", "LETTERS", "word", "hello'world", "naïveté", "日本letters"]
    texts = [" ".join(draw.choices(pool, k=60)) for _ in range(60)]
    want = collections.Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    documents = spark.createDataFrame([*enumerate(texts), (None, None), (99, "")], "doc_id long, text string")
    assert {r.word: r.n for r in spelling.word_counts(documents).collect()} == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}


def test_spelling_variants_match_all_pairs(spark):
    draw, words = random.Random(3), {}
    while len(words) < 400:  # few letters, so that words have many near ones and double letters
        words["".join(draw.choices("abé", k=draw.choice([5, 6, 7])))] = int(3 * draw.paretovariate(0.5)) % 10**9
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert found == brute.variants(words)
    assert any(form and form != root for form, root, *_ in found.values())


def test_reports_of_empty_tables(spark, scratch):
    root = stored(spark, scratch, [])
    for query in (queries.token_counts_of_documents, queries.filter_interactions, queries.spelling_variants_of_words):
        assert query(spark, root).collect() == []
