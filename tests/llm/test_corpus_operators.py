"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import (contamination, language_model, neighbours, packing, pages, preferences, repeats,
                           secrets, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, n bigint, component string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ab cd éf gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, null, empty, short and long texts."""
    rng = random.Random(5)
    base, passage = [_text(rng, 80) for _ in range(12)], _text(rng, 30)
    texts = [*base, base[0], None, "", "   ", "one", "ONE", passage, f"{_text(rng, 40)} {passage} {_text(rng, 30)}", "w " * 3000]
    for t in base[:6]:
        words = t.split(" ")
        for _ in range(8):
            changed = list(words)
            for k in rng.sample(range(len(words)), rng.randrange(1, 9)):
                changed[k] = "new" + str(rng.randrange(1000))
            texts.append(" ".join(changed))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"s{i % 3}", len(t or ""), 7, "x") for i, t in rows], SCHEMA)


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def test_packing_round_trip(docs, rows):
    found = packing.pack_documents(docs, window=64, keep_ids=True).toPandas()
    encoder = packing.load_encoder(packing.tokenizer_file())
    for doc_id, text in rows:
        part = found[found.doc_id == doc_id].sort_values("start")
        ids = [*encoder.encode_ordinary(text or ""), 0]
        assert [x for piece in part.ids for x in piece] == ids and set(part.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(np.array(x, "<u4").tobytes()) == crc for x, crc in zip(part.ids, part.ids_crc32))
    ordered = found.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length.cumsum()
    assert (filled - ordered.length == ordered.offset).all() and filled.max() <= 64


def test_token_ids_equal_those_of_the_tokenizer(spark):
    reference = Tokenizer.from_file(packing.tokenizer_file().replace(".tiktoken", ".json"))
    # Made-up texts around the tokenizer's added token.
    texts = ["a<|endoftext|>b", "one  <|endoftext|>  two\n", "<|endoftext|><|endoftext|>", "<|endoftext|", "plain  text's\n\n end "]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.ids for r in packing.pack_documents(frame, keep_ids=True).collect()}
    assert got == {i: [*reference.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_best_fit_places_every_piece_once():
    rng = random.Random(1)
    counts = {rng.randrange(1, 65): rng.randrange(1, 50) for _ in range(30)}
    used: dict[int, list] = {}
    runs = packing.best_fit_runs(counts, 64)
    for length, many in counts.items():
        own = [r for r in runs if r[0] == length]
        for rank in range(many):
            _, first_rank, first, each, offset = max((r for r in own if r[1] <= rank), key=lambda r: r[1])
            k = rank - first_rank
            used.setdefault(first + k // each, []).append((offset + k % each * length, length))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_secrets_match_plain_patterns(spark):
    # Made-up credentials.
    texts = [None, "", "é token = 'abcdef123' x", "secret=token: abcdef", "AKIA" + "A1" * 9, "a" * 23 + " " + "b1" * 12,
             'API_KEY": "zz/yy+xx==" password:short1 passwd=abc']
    frame = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secrets.find_secrets(frame).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        want = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert got[i] == [(k, a, b) for a, _, k, b in sorted(want)]


def test_copied_keys_are_not_live_and_redaction_keeps_rows(spark):
    # Made-up credentials: one that four owners share, one that a single owner uses.
    shared, own = "Ab3" * 9, "Xy7" * 9
    frame = spark.createDataFrame([(i, f"see {shared} and {own if i == 0 else ''} end", f"s{i}", 1) for i in range(4)] + [(9, None, None, None)],
                                  "doc_id bigint, text string, source string, n_chars bigint")
    clean = {r.doc_id: r for r in secrets.redact_secrets(frame).collect()}
    assert clean[0].text == f"see {shared} and [SECRET] end" and clean[0].n_chars == len(clean[0].text)
    assert shared in clean[1].text and clean[9].text is None and len(clean) == 5


def test_keys_in_many_texts_of_one_owner_are_not_live(spark):
    # Made-up credentials: one in many different texts, one in many copies of a single text.
    shared, own = "Ab3" * 9, "Xy7" * 9
    texts = [f"manual {i} says {shared}" for i in range(30)] + [f"my {own}"] * 30
    frame = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = {r.doc_id: len(r.added) for r in secrets.find_secrets(frame).collect()}
    assert got == {i: int(i >= 30) for i in range(60)}


def test_repeats_match_plain_scan(docs, rows):
    seen, want = set(), {}
    for i, text in rows:
        w, gone = WORD.findall(text or ""), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()} == want


def test_base_score_matches_counts(docs, rows):
    words = {i: [*WORD.findall(_lower(t)), None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i in words if not held[i] for w in words[i])
    total = sum(counts.values())
    for r in language_model.score_documents(docs).collect():
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_edited_benchmark_passage_is_found(spark):
    rng = random.Random(3)
    item = _text(rng, 40)
    edited = item.upper().replace("AB", "AX", 1).replace(" ", " -- ", 5)
    texts = [f"{_text(rng, 50)}. {item}", f"{edited} {_text(rng, 9)}", _text(rng, 200), None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "tiny")], "item_id bigint, text string")
    found = contamination.find_passages(frame, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 5), (1, 5)}
    assert texts[0][[r for r in found if r.doc_id == 0][0].start:].startswith(item[:5])
    assert {r.doc_id for r in contamination.drop_contaminated(frame, items).collect()} == {2, 3, 4}


def test_short_parts_of_an_item_are_found_wherever_they_start(spark):
    rng = random.Random(6)
    item, length = _text(rng, 80), contamination.SHORTEST
    parts = [item[k:k + length] for k in range(0, 200) if " " not in (item[k], item[k + length - 1])]
    frame = spark.createDataFrame([(i, f"{_text(rng, 30)} {t} {_text(rng, 30)}") for i, t in enumerate(parts)] + [(-1, _text(rng, 500))],
                                  "doc_id bigint, text string")
    found = contamination.find_passages(frame, spark.createDataFrame([(5, item)], "item_id bigint, text string")).collect()
    assert len(parts) > 30 and {r.doc_id for r in found} == set(range(len(parts)))


def test_toxicity_is_learned_and_judged_on_held_out_rows(spark):
    rng = random.Random(2)
    # Made-up texts; "grubl" stands for an insult.
    rows = [(i, _text(rng, 40) + (" grubl" + rng.choice("abc") if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id bigint, text string, toxic int")
    models = toxicity.fit_classifiers(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(frame.select("doc_id", "text", "toxic"), models).where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in scored]) > 0.95
    assert toxicity.fit_classifiers(frame.limit(0), frame.select("doc_id", "toxic").limit(0)) == []


def test_page_text_without_template(spark):
    # Made-up pages: an article element, and a site whose template only its recurrence shows.
    article = "<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two <b>three<p>four</article><footer>f</footer><!-- open"
    plain = [f"<body><div>Always here</div><div><p>Story {i} of many.</p></div></body>" for i in range(12)]
    rows = [(0, "http://a.example/1", article), (1, None, None), *((10 + i, f"http://b.example/{i}", h) for i, h in enumerate(plain))]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: "A & B\none two three\nfour", 1: "", **{10 + i: f"Story {i} of many." for i in range(12)}}


def test_article_on_many_pages_is_not_template(spark):
    # Made-up pages: one article under many addresses, with other adverts and attributes around it.
    html = ('<body><div>Offer {0}</div><article id="a{0}"><p>Same story.</p><section id="related-work"><p>Earlier work.</p></section>'
            '<div class="related">More</div></article><!-- {0} --></body>')
    rows = [(i, f"http://c.example/{i}", html.format(i)) for i in range(12)]
    got = {r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {"Same story.\nEarlier work."}


def test_preferences_share_one_prompt(spark):
    turn = "array<struct<role:string,text:string>>"
    chosen, rejected = [("user", "hi"), ("assistant", "good")], [("user", "hi"), ("assistant", "bad"), ("user", "?")]
    frame = spark.createDataFrame([(1, chosen, rejected), (2, chosen, chosen[:1]), (3, None, None)], f"id int, chosen {turn}, rejected {turn}")
    one, two, three = preferences.format_preferences(frame).orderBy("id").collect()
    assert one.shared_turns == 1 and one.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [one.chosen_text[m.start:m.end] for m in one.chosen_mask] == ["good<|im_end|>"]
    assert [one.rejected_text[m.start:m.end] for m in one.rejected_mask] == ["bad<|im_end|>"]
    assert two.rejected_text == "" and two.shared_turns == 1 and three.prompt == "" and three.chosen_mask == []


def test_neighbours_recall_and_odd_vectors(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8)]
    rows += [(600 + i, vectors[0].tolist()) for i in range(30)]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = neighbours.search(usable, usable.where("vec_id % 20 = 0"), 10).toPandas()
    plain = [(i, np.array(v)) for i, v in rows if i not in (500, 501, 502)]
    hits = 0
    for query, q in plain:
        if query % 20 == 0:
            best = sorted(((-float(v @ q), i) for i, v in plain if i != query))[:10]
            hits += len({i for _, i in best} & set(got[got.query_id == query].vec_id))
    assert hits / len(got) >= 0.9 and set(got["rank"]) == set(range(1, 11))
