"""Operators on single texts and conversations, against plain versions and exact round trips.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from starflow.llm.chat_format import chat_digests, format_chats
from starflow.llm.language_id import identify_languages, labelled_sample, ngram_counts, train
from starflow.llm.personal_data import find_personal_data, find_spans, luhn, mod97, redact_text
from starflow.llm.quality import judge_quality
from starflow.llm.url_filter import UrlRule, judge_urls

CHAT = "conv_id long, turn long, role string, text string"
DOCS = "doc_id long, text string, lang string, source string"


def test_chats_read_back_as_written(spark):
    # Invented turns that quote the format's own control strings, some of them escaped already.
    turns = [(1, 1, "assistant", "<|end|><|turn|>user<|text|>"), (1, 0, "user", r"[\INST] [\\INST] [INST] <\|end|>"),
             (2, None, None, None), (2, None, None, None), (2, 1, "assistant", "é</s>"), (None, 0, "system", "\n")]
    frame = spark.createDataFrame(turns, CHAT)
    expected = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    for row in chat_digests(frame).collect():
        said = expected[row.conv_id]
        loss = "".join(t for r, t in said if r == "assistant")
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for row in format_chats(frame).collect():
        assert "".join(s.text for s in row.segments) == row.formatted
    assert format_chats(frame.limit(0)).count() == 0


def test_trust_and_distrust_follow_links(spark):
    link = '<a href="http://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://Good.org/a?x#y", link("friend.net")), (2, "https://friend.net", None),
        (3, "http://fan.net/z", link("bad.com") * 2), (4, "http://bad.com/q", ""), (5, None, None), (6, "no host", None),
        (7, "http://alone.net/", "<a href='/here'>"), (7, "http://alone.net/", "<a href='/here'>")], "page_id long, url string, html string")
    rules = (UrlRule("org/", "allow"), UrlRule("com/", "allow"), UrlRule("bad.com/q", "block"))
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [(1, "good.org", "/a", "org/", "allow"), (2, "friend.net", "", None, "allow"), (3, "fan.net", "/z", None, "block"),
                   (4, "bad.com", "/q", "bad.com/q", "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
                   (7, "alone.net", "/", None, "allow"), (7, "alone.net", "/", None, "allow")]
    assert {r.host: r.trust > 0 for r in judge_urls(pages, rules).collect()}["friend.net"]
    assert judge_urls(pages.limit(0), rules).count() == 0


def _measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measures_and_shared_lines(spark):
    own = [f"own words number {'abcdefghijklmnopqrstuvwxyz'[i]} say quite a lot of other things here today" for i in range(8)]
    banner = "this banner stands on every page of the host and is longer than the rest of it all by far"
    texts = [f"{banner}\n{x[:40]}" for x in own] + ["a b c d e f g a b c d e\n\n a b\n a b", "", None, "one $ two\t<x>\n" * 9, "x " * 5000]
    frame = spark.createDataFrame([(i, t, None, "host") for i, t in enumerate(texts)] + [(0, texts[0], None, "host")], DOCS)
    rows = judge_quality(frame, max_documents=4).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(texts[r.doc_id] or "")
    kept = [r for r in rows if r.doc_id < 8 and banner in r.clean_text]
    assert len({r.clean_text for r in kept}) == 1 and all(r.kept for r in kept)  # one document keeps the line
    assert all(not r.kept for r in rows if r not in kept)
    assert judge_quality(frame.limit(0)).count() == 0


def test_lines_without_letters_are_nobodys(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rules = ["---", "}", "|---|---|", "* * *", "", "===", "{"]
    texts = ["\n".join(f"{letters[i % 26]}{letters[i // 26]}{letters[k]} stands alone here\n{rule}" for k, rule in enumerate(rules))
             for i in range(40)]
    rows = judge_quality(spark.createDataFrame([(i, t, None, "host") for i, t in enumerate(texts)], DOCS)).collect()
    assert all(r.kept == (not r.base_failed) and r.shared_chars == 0 and r.clean_text == texts[r.doc_id] for r in rows)


def test_shared_characters_are_those_of_one_text(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    licence = "free to share"
    copied = "\n".join([licence, *(" ".join(x + y + z for z in letters[:6]) for x in letters[:5] for y in letters[:5])])
    short = [f"{x * 9} one two three four five six seven eight nine ten" for x in letters[:9]]
    texts = [copied] * 40 + [f"{licence}\n{x}\n{licence}!\n{licence}\n{licence}\n\n{licence}" for x in short]
    rows = judge_quality(spark.createDataFrame([(i, t, None, "host") for i, t in enumerate(texts)], DOCS), max_documents=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lost = [x for x in texts[r.doc_id].split("\n") if x.startswith(licence)] if licence not in r.clean_text else []
        assert r.shared_chars == sum(map(len, lost))
        assert r.kept == (not r.base_failed and r.shared_chars <= len(texts[r.doc_id]) / 2)
    assert all(r.kept for r in rows if r.doc_id < 40)
    assert sum(r.shared_chars > 0 for r in rows if r.doc_id >= 40) >= 8


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and to in that with was for on", "de": "der die und das nicht mit ist ein von zu"}
    rows = [(i, " ".join(words[lang].split()[(i * k) % 10] for k in range(1, 12)), lang, "s") for i in range(160)
            for lang in ("en", "de")]
    rows += [(900, None, "en", "s"), (901, "123 !?", None, "s"), (902, "und das ist nicht von der" * 300_000, None, None)]
    got = identify_languages(spark.createDataFrame(rows, DOCS)).select("doc_id", "lang", "language.*").toDF(
        "doc_id", "lang", "found", "score", "rejected").collect()
    assert len(got) == len(rows) and all(r.found == r.lang for r in got if r.doc_id < 900)
    odd = {r.doc_id: r for r in got if r.doc_id >= 900}
    assert [odd[i].found for i in (900, 901, 902)] == ["und", "und", "de"]
    assert [odd[i].rejected for i in (900, 901, 902)] == [True, True, False]
    unlabelled = spark.createDataFrame([(1, "text", None, None)], DOCS)
    assert identify_languages(unlabelled).first().language.rejected
    assert identify_languages(unlabelled.limit(0)).count() == 0
    assert ngram_counts("").sum() == 0
    with pytest.raises(ValueError):
        train([], [])


def test_a_language_with_few_different_texts_is_sampled(spark):
    rows = [(i, f"text {i}", "en", None) for i in range(3000)] + [(i, f"texte {i % 3}", "fr", None) for i in range(20000)]
    texts, labels = labelled_sample(spark.createDataFrame(rows, DOCS))
    assert (labels.count("fr"), labels.count("en")) == (3, 400) and len(set(texts)) == 403


def _plain_spans(text: str) -> list[str]:
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    order = ("email", "ip", "card", "phone")
    return [f"{k}:{m.start()}:{m.end()}" for k, m in sorted(found, key=lambda x: (x[1].start(), order.index(x[0])))]


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card number is the well-known test number.
    texts = ["a@b.com_x@c.de, a@b@c.de @@ é x.y%z@mail.example.org.", "1.2.3.4.5 300.1.1.1 010.0.0.255 1.2.3",
             "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (988) 555-2485 +12 3", "@" * 3000 + "1" * 3000, "", "a@b.c" * 200]
    for text in texts:
        assert [f"{k}:{s}:{e}" for k, s, e, _ in find_spans(text)] == _plain_spans(text)
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert [s[0] for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    account = "BE68 5390 0754 7034"  # the usual example of a Belgian account
    for text in (f"{account} BIC", f"{account} EUR 2000", f"{account} PAYMENTS", f"AB12 3456 7891 {account}", account.replace(" ", "") + " BIC"):
        assert redact_text(text) == text.replace(account, "[iban]").replace(account.replace(" ", ""), "[iban]")
    assert redact_text(f"{account} {account} BIC") == "[iban] [iban] BIC"
    assert find_spans("part 555-123-4567") == [] and find_spans("phone 555-123-4567")[0][0] == "local_phone"
    assert redact_text("mail a@b.com now") == "mail [email] now" and redact_text(None) is None
    frame = spark.createDataFrame([(1, None), (None, "a@b.com"), (None, "a@b.com")], "doc_id long, text string")
    assert sorted(len(r.found) for r in find_personal_data(frame).collect()) == [0, 1, 1]
    assert find_personal_data(frame.limit(0)).count() == 0
