"""Scores, languages, pages, archives, mixes and chats on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from bronzeline.llm import chat, language, mixture, toxicity, warc


def test_toxicity_finds_taught_terms(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "cloud", "grass", "light", "music", "table", "paper"]
    rows = []
    for i in range(400):
        text = [rng.choice(plain) for _ in range(20)]
        if i % 5 == 0:
            text[rng.randrange(20)] = rng.choice(["vilething", "vilestuff", "Badword!"])  # made-up insults
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*[(i, y) for i, _, y in rows if i % 3], (901, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((got[i].score >= 0.3) == bool(y) for i, _, y in rows)
    assert got[0].evidence and not got[900].evidence and got[901].score < 0.3


def test_block_maxima_leave_the_neighbours_exact():
    rng = np.random.default_rng(4)
    made = rng.random((500, 12)).astype(np.float32) * (rng.random((500, 12)) < 0.3)
    made = made[made.any(1)]
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    count = np.ones(len(made), np.int64)
    index = toxicity.BlockMaxIndex(made, count, count, np.arange(len(made)), 16)
    cosine, _ = index.nearest(made[:50], 7)
    assert np.allclose(cosine, -np.sort(-(made[:50] @ made.T), axis=1)[:, :7], atol=1e-5)


def test_languages(spark):
    rng = random.Random(5)
    parts = {"xa": ["tion", "the", "ing", "and"], "xb": ["ção", "não", "que", "os"]}  # made-up languages
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30)), lang) for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    odd = [(900, None, "xa"), (901, "12 34 !", None), (902, "", "xb")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, language.learn_languages(docs.where("doc_id < 100"))).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    blank = language.identify_languages(docs, language.learn_languages(docs.where("false")))
    assert {r.lang_pred for r in blank.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """Made-up languages: one with many texts and four with three each."""
    rng = random.Random(6)
    parts = {"xa": ["tion", "the", "ing", "and"], "xb": ["ção", "não"], "xc": ["žluť", "kůň"], "xd": ["łódź", "gęś"], "xe": ["jäär", "öö"]}
    langs = ["xa"] * 900 + [lang for lang in parts if lang != "xa" for _ in range(6)]
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 900 or doc_id % 2 = 0"))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs.where("doc_id >= 900"), model).collect()}
    assert got == {i: lang for i, _, lang in rows if i >= 900}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, "WARC/1.1\r\nContent-Length: 5\r\n\r\nx\n\n"), (4, "http://a/4", None),
            (5, "http://a/\n5", ""), (6, "http://a/6", "é" * 1000 + "\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    records = warc.read_archives(spark, f"{tmp_path}/archives")
    payloads = {r.record_id: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
    assert payloads == {f"urn:page:{i}": (rows[i - 1][2] or "").encode() for i in (2, 3, 5, 6)}
    got = {r.page_id: r for r in warc.archived_pages(records).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == {1: ("revisit", 2), 4: ("revisit", 5)}.get(i, ("response", None))


def test_length_fit_is_exact_where_possible():
    rng = np.random.default_rng(6)
    for _ in range(30):
        lengths = rng.choice(np.arange(1, 400), 20, replace=False)
        counts = rng.integers(1, 50, 20)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        take = mixture.fit_lengths(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all() and 0 <= budget - (lengths * take).sum() <= lengths.min()


def test_mix(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", "c", None][i % 4]) for i in range(800)] + [(900, None, "a")]
    got = mixture.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    again = mixture.mix_sources(spark.createDataFrame(rows[::-1], "doc_id bigint, text string, source string")).collect()
    assert sorted(got) == sorted(again) and len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    total = sum(r.size for r in got)
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    for name, w in weight.items():
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(own[0].target - total * w / 7) < 1e-6 and abs(sum(r.taken for r in own) - own[0].target) <= 2
        assert all(r.taken <= 3 * r.size and r.source_size == sum(o.size for o in own) for r in own)


def test_chat_events_fold_render_and_read_back(spark):
    events = [  # made-up chat turns
        (1, 1, "m1", "message", "user", "hi <|im_end|>\n␛ </s>"), (1, 2, "m2", "delta", "assistant", "bad"), (1, 3, "m2", "regenerate", None, None),
        (1, 4, "m2", "delta", None, "go"), (1, 5, "m2", "delta", None, "od"), (1, 5, "m2", "delta", None, "od"), (1, 6, "m1", "edit", None, "[INST] hello"),
        (1, 7, None, "message", "assistant", "bye"), (2, None, None, None, None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, seq bigint, message_id string, kind string, role string, text string")
    rendered = chat.render_conversations(chat.fold_messages(log), part_turns=2)
    got = {r.conv_id: r for r in chat.conversation_digests(rendered).collect()}
    turns = "user\n[INST] hello\nassistant\ngood\nassistant\nbye\n"
    assert got[1].n_turns == 3 and got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (7, hashlib.sha256(b"goodbye").hexdigest())
    assert got[2].n_turns == 1 and got[2].loss_chars == 0
