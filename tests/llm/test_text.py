"""Operators on texts against plain versions, the tokenizer's own library, and held-out labels."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import bpe, language, near_copies, personal, queries, repeats, toxicity
from sluice.llm.tables import read
from tests.llm import brute

ODD = [None, "", " \t\n", "one", "ONE", "one two", "x" * 700, "é" * 300, "\x1c a\x00b"]
#: Columns whose names the operators use inside.
CLASHING = "doc_id long, text string, id string, doc int, n int, bands string, runs int, at int"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, 2, "b", 3, 4) for i, t in enumerate(texts)], CLASHING)


def made_up_texts(seed=3, n=40):
    """Made-up texts that share passages of a common base."""
    draw = random.Random(seed)
    base = "".join(draw.choice("abcdefgh ij") for _ in range(2000))
    spot = lambda: draw.randrange(1500)
    return ODD + [base[(a := spot()):a + draw.randrange(300)] + str(i) + base[(b := spot()):b + draw.randrange(400)] for i in range(n)]


def test_repeats_match_a_plain_search(spark):
    texts = made_up_texts()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(rows(spark, texts), 60).collect()}
    assert got == dict(enumerate(brute.cut(texts, 60)))
    assert repeats.cut_repeats(rows(spark, ["a"]).limit(0), 60).count() == 0


def test_rows_that_repeat_id_and_text_share_their_runs(spark, monkeypatch):
    count = lambda length: lambda texts, runs: pa.array([{"n_bytes": 0, "n_removed": 0, "n_spans": len(found), "kept": b""} for found in runs.to_pylist()])
    monkeypatch.setattr(repeats, "_cut", count)
    text = made_up_texts()[-1] * 3
    few, many = ({r.n_spans for r in repeats.cut_repeats(spark.createDataFrame([(None, text)] * n, "doc_id long, text string"), 60).collect()} for n in (2, 30))
    assert few == many and 0 not in few


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)  # so that groups span several blocks
    draw, texts = random.Random(1), list(ODD)
    for i in range(120):
        words = [str(w) for w in range(60)]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(60)] = f"x{draw.randrange(1000)}"
        texts.append(" ".join(words if i % 9 else words[:draw.randrange(1, 60)]))
    sets = [brute.shingles(t, 3) for t in texts]
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    roots = brute.groups(range(len(texts)), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(rows(spark, texts), 3, 85).collect()}
    assert got == {i: (len(sets[i]), root, i == root) for i, root in roots.items()}


def test_signatures_part_what_only_a_band_brings_together(spark):
    """Made-up signatures: 1 is like none, 2 and 3 are alike, 4 to 9 differ from all; all share a band."""
    draw = random.Random(8)
    signatures = {i: bytes(draw.randrange(256) for _ in range(120)) for i in range(1, 10)}
    signatures[3] = signatures[2][:110] + signatures[3][110:]
    edges = lambda ids: {(r.node, r.other) for r in near_copies._candidates(
        spark.createDataFrame([(i, 7) for i in ids], "id long, band long"), spark.createDataFrame(list(signatures.items()), "id long, signature binary"), 120, 85).collect()}
    assert edges([1, 4]) == edges([1]) == set()
    assert edges([1, 2, 3]) == {(3, 2)}
    assert (3, 2) in edges(range(1, 10)) and not any(1 in edge for edge in edges(range(1, 10)))


def test_ids_and_text_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(2)
    parts = ["the", "ing", "Hello", "é", "é", "日本", "👩‍👧", " ", "\n", "'s", "'RE", "12", "½", "!!", "<|endoftext|>", "<|", "Σ", "\x1f", "aaaa", "tion"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randrange(1, 20))) for _ in range(3000)]
    table = rows(spark, texts)
    apart = table.select("doc_id", bpe.encode("text").alias("ids")).select("doc_id", "ids", bpe.decode("ids").alias("decoded"))
    for r in apart.collect() + table.select("doc_id", bpe.round_trip("text").alias("both")).select("doc_id", "both.*").collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (want, library.decode(want, skip_special_tokens=False)), texts[r.doc_id]


def test_personal_spans_match_the_patterns():
    """Made-up addresses and numbers for the test."""
    def plain(text):
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split(".")))
        digits = lambda m: re.sub(r"\D", "", m[0])
        yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and personal.luhn(digits(m)))
        yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15)

    draw = random.Random(2)
    parts = ["a", "b.c", "@", "x@y.z", ".", " ", "-", "+", "1", "22", "255", "256", "1.1.1.1", "4111111111111111", "4111 1111 1111 1111", "+1 (", "555-1234", "é", "😀"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 16)))
        assert [s[:3] for s in personal.find(text) if s[0] in personal.KINDS[:4]] == list(plain(text)), text


def test_checksums_and_context_decide():
    """Made-up numbers for the test; the account is the usual example of its format."""
    kinds = lambda text: [s[0] for s in personal.find(text)]
    assert kinds("GB82 WEST 1234 5698 7654 32") == ["iban"] and kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("her ssn: 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert personal.find(None) == personal.find("") == []


def test_addresses_with_very_long_parts():
    """Made-up addresses for the test."""
    assert [s[:3] for s in personal.find("0" * 5000 + "7.1.1.1")] == [("ip", 0, 5007)]
    assert personal.find("9" * 5000 + ".1.1.1") == []


def test_redaction_keeps_the_rest(spark):
    """A made-up address for the test."""
    texts = ["write to a.b@c.example now", None, ""]
    assert [r[0] for r in rows(spark, texts).orderBy("doc_id").select(personal.redacted("text")).collect()] == ["write to <EMAIL> now", None, ""]


def test_languages_of_held_out_texts(spark):
    documents = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents.filter(~held))
    found = documents.filter(held).select("lang", language.language("text", model)["language"].alias("found")).collect()
    assert sum(r.lang == r.found for r in found) / len(found) > 0.95
    got = rows(spark, [None, "", "123 !!", "the"]).orderBy("doc_id").select(language.language("text", model).alias("l")).collect()
    assert [r.l.language == "und" for r in got] == [True, True, True, False]


def test_languages_of_tables_without_labels(spark, scratch):
    table = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for name, part in (("unlabelled", table), ("empty", table.limit(0))):
        part.write.parquet(f"{scratch}/{name}/documents.parquet")
        found = queries.document_languages(spark, f"{scratch}/{name}").collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * part.count()


def test_copies_count_once_in_the_sample_of_a_language(spark, monkeypatch):
    monkeypatch.setattr(language.LanguageModel, "of", lambda languages, features: sorted(languages))
    table = spark.createDataFrame([(f"text {i}", f"l{i}") for i in range(20) for _ in range(50)], "text string, lang string")
    assert language.fit(table, sample=5) == sorted(f"l{i}" for i in range(20))


def test_toxicity_of_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn(toxicity.labelled_sample(documents, labels.filter(~held)))
    found = documents.join(labels.filter(held), "doc_id").select("toxic", toxicity.toxicity("text", lexicon).alias("score")).collect()
    assert sum(r.toxic == (r.score >= 0.5) for r in found) / len(found) > 0.95  # some labels have no sign in their text


def test_short_long_and_unspaced_words_enter_the_lexicon(spark):
    """Made-up words stand for insults in labelled texts that the test builds."""
    draw = random.Random(2)
    filler = lambda letters, n: ["".join(draw.choice(letters) for _ in range(5)) for _ in range(n)]
    signs, texts = ["zog", "q" * 40, "龘龖"], []
    for i in range(600):
        words = filler("abcdefghij", 12)
        if i % 2:
            words[3:3], words[9:9] = signs[:1], signs[1:2]
        texts.append((" ".join(words), i % 2))
        letters = "".join(filler([chr(c) for c in range(0x4E00, 0x5000)], 4))
        texts.append((letters[:7] + signs[2] * (i % 2) + letters[7:], i % 2))
    texts += [(None, 1), ("", 0), ("word", None), ("x" * 100_000, 0)]
    lexicon = toxicity.learn(spark.createDataFrame(texts, "text string, toxic int"))
    scores = lambda *found: [lexicon.score(lexicon.level(t)) for t in found]
    assert min(scores("you zog", "a " + signs[1], "天地龘龖玄黃")) >= 0.5
    assert max(scores("zogabc is longer", "天龘地龖玄黃", "", None)) < 0.5


def test_folding_and_harmless_phrases():
    """Made-up insults for the test, one with a digit and one with a Cyrillic letter."""
    lexicon = toxicity.Lexicon({"idiot": 6.0}, ("idiot proof",))
    assert lexicon.level("you 1d10t!") == lexicon.level("you idіot") > 0
    assert lexicon.level("an idiot proof lock") == lexicon.level(None) == lexicon.level("") == 0
