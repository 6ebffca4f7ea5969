"""Corpus operators against plain versions of their rules, on random small texts.

All texts are made up for these tests, personal data and chat turns too.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from matchlens.llm import chat, decontamination, language, personal_data, quality_classifier, quality_rules, repeated_text, tokens


def drawn(seed: int, pieces: list[str], most: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choices(pieces, k=draw.randint(0, most)))


def test_benchmark_overlap_equals_trying_every_window(spark):
    pieces = ["a ", "b ", "B-", "é ", "a\n", "7 "]
    docs = dict(enumerate([None, *[drawn(k, pieces, 60) for k in range(150)]]))
    items = [(k // 2, drawn(1000 + k, pieces, 9)) for k in range(16)]

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    expected = {}
    for key, text in docs.items():
        have, hit, names = words(text), set(), set()
        for name, item in items:
            wanted = words(item)
            size = min(4, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(have) - size + 1):
                if tuple(have[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(str(name))
        expected[key] = (len(have), len(hit), sorted(names))
    found = decontamination.with_benchmark_overlap(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=4,
    ).select("doc_id", "overlap.n_words", decontamination.words_hit().alias("hit"), F.array_sort("overlap.items").alias("items"))
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.collect()} == expected


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def test_personal_data_equals_a_plain_search():
    def digits(text):
        return re.sub("[^0-9]", "", text)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    pieces = ["1", "25", "300", ".", ".", "@", "a", "B.c", "+", " ", "-", "(", ")", "é", "😀", "4111111111111111", "%", "0.", "x@y.z", "٣"]
    automaton = personal_data.anchors()
    for seed in range(20_000):
        text = drawn(seed, pieces, 14)
        found = personal_data.find_spans(text, automaton)
        for kind, (pattern, holds) in rules.items():
            expected = [m.span() for m in re.finditer(pattern, text) if holds(m[0])]
            assert [(a, b) for k, a, b in found if k == kind] == expected, (kind, text)


def test_text_statistics_equal_plain_counts():
    pieces = ["a ", "a ", "b ", "c\t", "é#", "|x", "\n", "\n", "a b\n", "\r", "\x1c", "\x85", "$ "]
    texts = [drawn(seed, pieces, 40) for seed in range(1500)]
    for text, row in zip(texts, quality_rules.text_statistics([t.encode() for t in texts])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
        lines = text.split("\n")
        again = [k for k, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:k]]
        assert row == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(again),
            "n_repeat_words": len(repeated),
        }, text


def test_conversation_digests_equal_the_turns(spark):
    pieces = ["hello ", "</s>", "<|end|>", "<|", "\\", "|>", "\n", "字", " ", "[INST]", "<"]
    rows = [(c, t, ("user", "assistant")[t % 2], drawn(100 * c + t, pieces, 12) if t != 4 else None) for c in range(12) for t in range(c % 7 + 1)]
    messages = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    for turns_per_row in (2, 1000):
        found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(messages, turns_per_row=turns_per_row)).collect()}
        assert set(found) == set(range(12))
        for key, row in found.items():
            turns = [(role, text or "") for c, _, role, text in rows if c == key]
            said = "".join(text for role, text in turns if role == "assistant")
            assert row.n_turns == len(turns)
            assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
            assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def with_quality(docs):
    labelled = docs.sparkSession.createDataFrame([("fine words", "s", "l", 0), ("vile", "s", "l", 1)], "text string, source string, lang string, bad int")
    return quality_classifier.with_quality(docs, quality_classifier.learn_weights(labelled, F.expr("bad = 1")))


OPERATORS = {
    "repeated text": repeated_text.without_repeated_text,
    "quality": with_quality,
    "benchmark overlap": lambda docs: decontamination.with_benchmark_overlap(docs, docs.selectExpr("doc_id AS item_id", "text")),
    "language": lambda docs: language.with_language(docs, language.language_prototypes(docs)),
    "personal data": personal_data.with_personal_data,
    "masked data": personal_data.mask_personal_data,
    "token counts": tokens.with_token_counts,
    "statistics": quality_rules.with_text_statistics,
    "log ratio": lambda docs: quality_rules.with_log_ratio(docs, quality_rules.log_ratios(docs, F.expr("doc_id = 1"))),
}
CLASHING = ["spans", "_id", "_text_id", "text_id", "row", "_more", "name", "code", "task", "set_id", "n", "evidence"]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_and_clashing_names(spark, operator):
    """Repeated rows stay, columns that helpers might use inside keep their values, and an empty table gives an empty one."""
    rows = [(1, "some words", "en", "s"), (1, "some words", "en", "s"), (2, None, None, None), (3, "", "de", "s"), (4, "long text " * 50, "en", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    found = OPERATORS[operator](docs)
    assert sorted(r.doc_id for r in found.collect()) == [1, 1, 2, 3, 4]
    kept = [c for c in CLASHING if c != "evidence"]
    assert all(r[c] == f"{c} {r.doc_id}" for r in found.select("doc_id", *kept).collect() for c in kept)
    assert OPERATORS[operator](docs.limit(0)).count() == 0
