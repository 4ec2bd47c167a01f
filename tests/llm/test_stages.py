"""Pipeline stages on odd rows, and the whole pipeline, on small made-up tables."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import contamination, packing, pages, secrets, toxicity

SCHEMA = "doc_id bigint, text string, source string, score string, spans string, text_hash string, found string, id string, kept string, copies string"


def _text(rng, n):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n))


def _frame(spark, rows):
    """Documents (doc_id, text) with further columns named like the stages' own."""
    return spark.createDataFrame([(i, t, "s", *"abcdefg") for i, t in rows], SCHEMA)


def _rows(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(tuple(r)[3:] == tuple("abcdefg") for r in df.collect())
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_contaminated_rows_go_whatever_their_id(spark):
    rng = random.Random(2)
    item = _text(rng, 60)
    clean = _text(rng, 90)
    rows = [(1, clean), (1, f"{clean} {item}"), (None, item), (None, None), (2, "")]
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string")
    got = _rows(contamination.drop_contaminated(_frame(spark, rows), benchmark))
    assert got == Counter([(1, clean), (None, None), (2, "")])


def test_secrets_go_and_other_columns_stay(spark):
    # Made-up credentials.
    rows = [(1, "x password=hunter22 y"), (1, "plain"), (None, None), (2, ""), (None, 'é token: "abcdef123"')]
    got = _rows(secrets.redact_secrets(_frame(spark, rows)))
    assert got == Counter([(1, "x [SECRET] y"), (1, "plain"), (None, None), (2, ""), (None, 'é [SECRET]"')])
    sized = spark.createDataFrame([(1, "password=hunter22", "s", 17)], "doc_id bigint, text string, source string, n_chars int")
    assert secrets.redact_secrets(sized).first().n_chars == len("[SECRET]")


def test_toxic_rows_go_and_other_columns_stay(spark):
    rng = random.Random(3)
    # Made-up texts; "grubl" stands for an insult.
    rows = [(i, _text(rng, 30) + " grubl" * (i % 4 == 0)) for i in range(300)] + [(None, "grubl " * 5), (None, None), (3, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    got = _rows(toxicity.keep_clean(_frame(spark, rows), labels))
    assert set(got) == {(i, t) for i, t in rows if "grubl" not in (t or "")}


def test_only_toxic_texts_teach_nothing(spark):
    docs = spark.createDataFrame([(i, "grubl") for i in range(20)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, toxic int")
    assert toxicity.fit_classifiers(docs, labels) == []


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"])
def test_very_long_white_space_is_encoded(text):
    path = packing.tokenizer_file()
    assert packing.token_ids(text, path) == packing.load_tokenizer(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("piece", ["<b ", '<b ">" ', "<b '> <b \"> ", "<div>x", "<div></x>", "<p>a"])
def test_malformed_pages_take_time_in_proportion(piece):
    def seconds(n):
        begin = time.process_time()
        pages.read_page(piece * n)
        return time.process_time() - begin
    seconds(1000)
    assert seconds(80_000) < 16 * max(seconds(10_000), 0.01)


def test_formulas_and_embedded_text_stay(spark):
    html = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be.</p><object><p>Shown</p></object></article>"
    row = pages.extract_text(spark.createDataFrame([(1, "http://d.example/", html)], "page_id bigint, url string, html string")).first()
    assert row.text == "Let x=2 be.\nShown"


def test_whole_pipeline(spark, tmp_dir):
    rng = random.Random(7)
    item, copied = _text(rng, 60), _text(rng, 200)
    # Made-up documents; "grubl" stands for an insult, and the password is invented.
    texts = {i: _text(rng, 60) + " grubl" * (i % 4 == 0) for i in range(1, 200)}
    texts |= {201: copied, 202: copied + " more", 203: f"{_text(rng, 50)} {item}", 204: "login password=hunter22 here", 205: None, 206: ""}
    rows = [*texts.items(), (None, copied), (201, copied)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 200)], "doc_id bigint, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir)
    kept = {i for i, t in texts.items() if "grubl" not in (t or "")} - {202, 203}
    pieces = packed.orderBy("doc_id", "start").collect()
    assert {r.doc_id for r in pieces} == kept and len([r for r in pieces if r.start == 0]) == len(kept)
    secret = next(r for r in pieces if r.doc_id == 204)
    assert secret.ids[:-1] == packing.token_ids("login [SECRET] here", packing.tokenizer_file())
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in full) <= 1024
