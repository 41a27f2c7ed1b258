"""Base counts against a plain scan, and the verdict on texts unlike the trusted ones."""

import random
import re

from telestore.llm.quality import judge_documents, text_statistics

SCHEMA = "doc_id long, text string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_a_plain_scan(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "é|", "𝒳#", " ", "  ", "\n", "\t", "\x0b", "\r", "\f"]) for _ in range(rng.randrange(120))) for _ in range(200)]
    texts += [None, "", " \n ", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x\nx\n \n\nx", " lead and trail ", "   ", "to be " * 4_000]
    rows = list(enumerate(texts))
    got = {r.doc_id: tuple(r)[1:] for r in text_statistics(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for i, text in rows:
        assert got[i] == (plain(text) if len(text or "") < 20_000 else (8_000, 16_000, 0, 0, 8_000)), repr(text)


def test_junk_is_rejected_and_like_text_kept(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(2))
    good = [(i, " ".join(word() for _ in range(80))) for i in range(120)]
    junk = [(1_000 + i, " ".join(word().upper() + "!!" for _ in range(80))) for i in range(40)]
    odd = [(5_000, None), (5_001, ""), (5_002, "too short"), (5_003, "same words here " * 30), good[3], good[3]]
    docs = spark.createDataFrame(good + junk + odd, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(0, 120, 2)] + [(None,)], "doc_id long")
    rows = judge_documents(docs, trusted).collect()
    assert len(rows) == 166
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == {i for i, _ in good}
    assert {r.doc_id for r in rows if r.base_failed} == {5_000, 5_001, 5_002, 5_003}


def test_without_documents_or_labels(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert judge_documents(spark.createDataFrame([], SCHEMA), none).count() == 0
    row = judge_documents(spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)))], SCHEMA), none).first()
    assert row.kept and row.score == 0
