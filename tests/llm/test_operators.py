"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts are made up for these tests, personal data and chat turns too.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchlens.llm import (
    chat,
    decontamination,
    jobs,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_text,
    tokens,
)
from matchlens.llm.suffix_array import suffix_array

WORDS = "amber brook cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = sentence(1, 400)
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "Straße ÉTÉ naïve 字 😀",
    LONG,
    LONG,
    LONG.replace("amber", "umber", 2),
    sentence(2, 60) + "\n" + LONG[100:700] + "\n" + sentence(3, 60),
    sentence(4, 60).upper(),
    "a b c d e f g " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_suffix_array_sorts_every_suffix():
    for n, symbols in itertools.product(range(30), (1, 2, 4)):
        text = np.random.default_rng(n).integers(1, symbols + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda k: text[k:].tolist())


def test_repeated_text_is_cut_out(docs, nothing):
    length = repeated_text.LENGTH
    data = {k: (t or "").encode() for k, t in enumerate(TEXTS)}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for k in range(len(text) - length + 1):
            seen[text[k : k + length]] = seen.get(text[k : k + length], 0) + 1
    rows = repeated_text.without_repeated_text(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = data[row.doc_id]
        gone = set()
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone.update(range(k, k + length))
        assert bytes(row.cut.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
    assert repeated_text.without_repeated_text(nothing).count() == 0


def groups_by_all_pairs(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in enumerate(texts):
        words = words_of(text)
        size = min(5, len(words))
        sets[k] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def around_the_limit() -> list[str]:
    """Texts that share a passage, or most words of an original, to an extent close to the limit of a link."""
    texts = []
    for k in range(90):
        draw = random.Random(k)
        words = sentence(100 + k % 3, 120).split()
        if k % 2:
            for at in draw.sample(range(120), draw.randint(1, 5)):
                words[at] = f"edit{k}"
        else:
            words += [f"own{k}-{n}" for n in range(draw.randint(5, 40))]
        texts.append(" ".join(words))
    return texts


def test_near_duplicate_groups_equal_all_pairs(spark, docs, nothing):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(TEXTS)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    texts = around_the_limit()
    close = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(close).collect()
    expected = groups_by_all_pairs(texts)
    assert 3 < len({group for _, group in expected.values()}) < len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_first_pass_keeps_every_linked_set(spark, monkeypatch):
    """However the n-grams are dealt, all linked sets pass, short ones too, and a long one that shares nothing does not."""
    short = [" ".join(f"{k}x{n}" for n in range(5 + k % 4)) for k in range(20)]
    texts = [*around_the_limit(), *short, *[t.upper() + " ." * (k % 2) for k, t in enumerate(short)], sentence(999, 200)]
    groups = [group for _, group in groups_by_all_pairs(texts).values()]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    sets = near_duplicates.ngram_sets([t.encode() for t in texts])
    names = [near_duplicates.set_id(s) for s in sets]
    nodes = {(name, len(s), len(near_duplicates.lower_half(s))) for name, s in zip(names, sets)}
    nodes = spark.createDataFrame(sorted(nodes), "set_id long, n long, n_lower long")
    linked = {name for name, group in zip(names, groups) if len({n for n, g in zip(names, groups) if g == group}) > 1}
    for fragments, held in ((1, 10), (7, 10), (200, 10), (200, 1_000_000)):
        monkeypatch.setattr(near_duplicates, "COUNTS_HELD", held)
        passed = {r.set_id for r in near_duplicates.linkable_sets(docs, nodes, fragments, 75).collect()}
        assert linked and linked <= passed and names[-1] not in passed


def test_benchmark_windows_are_found(spark, docs, nothing):
    items = [(1, " ".join(LONG.split()[50:65])), (2, "One"), (3, None), (4, "not there at all"), (None, "été")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_benchmark_overlap(docs, benchmark).withColumn("hit", decontamination.words_hit())
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[5].hit == rows[6].hit == 15 and rows[5]["overlap"]["items"] == ["1"]
    assert rows[3].hit == 1 and rows[3]["overlap"]["items"] == ["2"]
    assert rows[0].hit == 0 and rows[0]["overlap"]["n_words"] == 0 and rows[9].hit == 0
    assert decontamination.with_benchmark_overlap(docs, benchmark.limit(0)).filter("size(overlap.spans) > 0").count() == 0
    assert decontamination.with_benchmark_overlap(nothing, benchmark).count() == 0


def test_large_benchmarks_take_several_passes(spark, docs, monkeypatch):
    items = [(1, LONG[:200]), (2, LONG[100:300]), (2, LONG[:200]), (None, LONG[250:400]), (3, "one"), (4, "."), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = decontamination.with_benchmark_overlap(docs, benchmark)
        return sorted(rows.select("doc_id", decontamination.words_hit(), F.array_sort("overlap.items")).collect())

    whole = found()
    assert whole[5][2] == ["1", "2"]
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 15)
    assert found() == whole


def test_every_token_is_packed_once(docs, nothing):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file())
    rows = packing.pack_documents(docs, capacity=256).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    for k, text in enumerate(TEXTS):
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert packing.pack_documents(nothing).count() == 0


def test_word_encoder_equals_the_tokenizer():
    encode, draw = tokens.WordEncoder(tokens.tokenizer_file()), random.Random(5)
    pieces = ["a", "B", "s", "'", "é", "É", "Σ", "İ", "ß", "1", "<|endoftext|>", "<", "|", ".", "!", " ", "\n", "\t", "\x1c", "字", "😀"]
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_length_histogram_answers_limits(spark):
    lengths = [0, 3, 3, 10, 5000, None]
    rows = tokens.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = [n for n in lengths if n is not None]
    assert {r.length: (r.documents, r.documents_longer, r.tokens_truncated) for r in rows} == {
        limit: (known.count(limit), sum(n > limit for n in known), sum(min(n, limit) for n in known)) for limit in known
    }


def test_conversations_read_back(spark):
    said = "<|end|> <\\|turn|> </s> <"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", "|ok 字"), (2, None, None, "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for turns_per_row in (1000, 2):
        found = chat.format_conversations(messages, turns_per_row=turns_per_row).filter("conv_id = 1").orderBy("part").collect()
        turns = [(chat.unescape(a), chat.unescape(b)) for r in found for a, b in chat.RENDERED_TURN.findall(r.formatted)]
        assert turns == [(role, text or "") for key, _, role, text in rows if key == 1]
        loss = [chat.unescape(r.formatted[s.start : s.end]) for r in found for s in r.loss_spans]
        assert loss == [said, "|ok 字"]
        assert all(len(r.ids) == len(r.loss_mask) for r in found)
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark, docs):
    text = "Mail a.b@c.example.org, +1 (338) 555-7198 or 4111 1111-1111 1111 at 10.0.0.255 not 10.0.0.256 😀 x@y"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text, personal_data.anchors())] == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (338) 555-7198"),
    ]
    one = spark.createDataFrame([(text,), (None,)], "text string")
    masked = [r.text for r in personal_data.mask_personal_data(one).collect()]
    assert masked == ["Mail [email], [phone] or [card] at [ip] not 10.0.0.256 😀 x@y", None]
    assert [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == TEXTS


def test_languages_are_told_apart(spark):
    german = "der schnelle fuchs springt über die mauer und schläft nicht im garten ".split()
    rows = [(" ".join(random.Random(k).choices(pool, k=30)), name) for k in range(20) for pool, name in ((german, "de"), (WORDS, "en"))]
    labelled = spark.createDataFrame([*rows, (None, "de"), ("12", None)], "text string, lang string")
    prototypes = language.language_prototypes(labelled)
    found = language.with_language(labelled, prototypes).collect()
    assert all(r.lang_pred == (r.lang if r.text and r.lang else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.with_language(labelled, {}).collect()} == {"und"}


def test_text_statistics(docs):
    rows = {r.doc_id: r.statistics for r in quality_rules.with_text_statistics(docs).collect()}
    assert rows[0] == rows[1] == (0, 0, 0, 0, 0)
    assert rows[10].n_repeat_words == rows[10].n_words == 280
    assert rows[4].word_chars == sum(map(len, TEXTS[4].split()))


def test_unlike_texts_score_low(docs):
    ratios = quality_rules.log_ratios(docs, F.expr("doc_id IN (5, 6, 7)"))
    scores = {r.doc_id: r.log_ratio for r in quality_rules.with_log_ratio(docs, ratios).collect()}
    assert scores[9] < 0 < scores[5] and scores[0] == 0


def test_classifier_learns_and_shrinks_sites(spark):
    good = [(sentence(k, 40), "a.example", None, 0) for k in range(150)]
    bad = [(sentence(k, 40) + " vile vile", None, "x", 1) for k in range(1000, 1060)]
    docs = spark.createDataFrame([*good, *bad, (None, "a.example", "y", 0)], "text string, source string, lang string, bad int")
    weights = quality_classifier.learn_weights(docs, F.expr("bad = 1"))
    rows = quality_classifier.with_quality(docs, weights).collect()
    assert len(rows) == 211 and all(r.kept == (r.bad == 0) for r in rows)


def test_classifier_keeps_very_long_clean_texts(spark):
    insults = [f"vile{k}" for k in range(30)]
    good = [(sentence(k, 40), "a.example", "x", 0) for k in range(600)]
    bad = [(sentence(k, 40) + " " + " ".join(random.Random(k).sample(insults, 12)), "a.example", "x", 1) for k in range(1000, 1100)]
    labelled = spark.createDataFrame([*good, *bad], "text string, source string, lang string, bad int")
    weights = quality_classifier.learn_weights(labelled, F.expr("bad = 1"))
    different = " ".join(f"{a}{b}" for a, b in itertools.product(map(chr, range(0x4E00, 0x4E00 + 250)), range(200)))
    long_texts = [different, sentence(5, 50_000), sentence(6, 50_000) + " vile1 vile2"]
    tests = spark.createDataFrame([(t, "a.example", "x") for t in [*long_texts, bad[0][0]]], "text string, source string, lang string")
    kept = {r.text: r.kept for r in quality_classifier.with_quality(tests, weights).collect()}
    assert [kept[t] for t in long_texts] == [True, True, True] and not kept[bad[0][0]]


def test_classifier_learns_each_kind_from_few_labels(spark, tmp_path):
    """18 toxic and 40 careless documents among 300 are enough, and unknown labels teach nothing."""
    texts = [sentence(k, 60) for k in range(300)]
    texts[:18] = [t + " vile" for t in texts[:18]]
    texts[18:58] = [t.replace(" ", "### ") for t in texts[18:58]]
    labels = [(k, None if k < 18 else int(k >= 58), int(k < 18)) for k in range(300)]
    new = [sentence(1000, 60) + " vile", sentence(1001, 60).replace(" ", "### "), sentence(1002, 60)]
    docs = spark.createDataFrame([(k, t, "en", "a.example") for k, t in enumerate(texts + new)], "doc_id long, text string, lang string, source string")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    judged = quality_classifier.with_quality(docs, jobs.quality_weights(spark, docs, str(tmp_path)))
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert kept == {k: k >= 58 for k in range(300)} | {300: False, 301: False, 302: True}


def test_account_cues_in_any_case():
    # Made-up identifiers.
    text = "Account Number: 12345678, Passport No. A1234567, Social Security 123-45-6789, ACCOUNT NUMBER 87654321, É iBAN: DE12345678"
    found = [text[a:b] for kind, a, b in personal_data.find_spans(text, personal_data.anchors()) if kind == "account"]
    assert found == ["12345678", "A1234567", "123-45-6789", "87654321", "DE12345678"]


def test_one_row_of_near_duplicates_stays(spark):
    other = sentence(7, 80)
    rows = [(1, LONG), (1, LONG), (1, other), (2, LONG + " end"), (2, sentence(8, 80)), (3, None), (3, None), (None, other), (None, sentence(9, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 6 and kept.count((3, None)) == 2 and kept.count((1, LONG)) == 1
    assert {rows[4], rows[8]} < set(kept) and sum(text == other for _, text in kept) == 1
