"""Training-data operators on small rows against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import pairwise
from math import log10

import pytest

from kontora.llm import chat_format, decontamination, exact_dedup, language_id, lm_scoring, mixing, ngram_join, personal_data, secret_scan, substring_dedup

SCHEMA = "doc_id long, text string, source string, size int, _size int"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


LONG = sentence(1, 200)
ROWS = [(1, LONG, "a"), (2, LONG.upper(), "a"), (3, LONG + " more words here", "b"), (4, None, None), (5, "", "b"), (6, " \n ", "c"),
        (7, sentence(2, 90), "a"), (8, "one", "c"), (9, "one", "c"), (10, "x" * 3000, "b")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, 0, 0) for r in ROWS], SCHEMA)


def test_largest_id_of_equal_texts_stays(documents):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(documents).collect()}
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True)
    assert got[4] == (5, 2, False) and got[8] == (9, 2, False) and got[7] == (7, 1, True)
    left = exact_dedup.drop_duplicates(documents)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == {2, 3, 5, 6, 7, 9, 10}


def test_rows_with_null_or_repeated_ids_stay_apart(spark):
    a, b, c, d = (sentence(i, 60) for i in range(20, 24))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, a), (9, c)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_duplicates(table).collect()} == {(None, b), (7, d), (9, a), (9, c)}
    assert {tuple(r) for r in ngram_join.keep_one_each(table).collect()} == {(None, a), (None, b), (7, c), (7, d)}
    assert Counter((r.doc_id, r.component_id) for r in ngram_join.link_documents(table).collect()) == {(None, None): 2, (7, 7): 2, (9, None): 1, (9, 7): 1}
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in substring_dedup.remove_repeats(table).collect())
    assert kept == {(None, a): 1, (None, b): 1, (7, c): 1, (7, d): 1, (9, ""): 2}


def test_a_row_delivered_twice_is_kept_once(spark):
    rows = [(1, "a b", "x"), (1, "A b", "x"), (None, "c", "y"), (None, "c", "y"), (2, None, "z"), (3, "", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert sorted((r.doc_id or 0, r.text.lower(), r.digest) for r in exact_dedup.drop_duplicates(table).collect()) == [(0, "c", "y"), (1, "a b", "x"), (3, "", "z")]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(table).collect()) == {
        (1, 1, 2, True): 1, (1, 1, 2, False): 1, (None, None, 2, True): 1, (None, None, 2, False): 1, (2, 3, 2, False): 1, (3, 3, 2, True): 1}


def test_texts_that_cannot_repeat_are_not_shuffled(documents):
    plan = exact_dedup.drop_duplicates(documents)._jdf.queryExecution().sparkPlan().toString()
    alone, repeated = plan.split("Union\n:- ")[1].split("\n+- ")
    assert "Filter isnull(" in alone and "Aggregate" not in alone
    assert "Filter isnotnull(" in repeated and "Aggregate" in repeated


def test_near_copies_are_linked(documents):
    got = {r.doc_id: r.component_id for r in ngram_join.link_documents(documents).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}


def test_repeated_strings_are_removed_once(documents):
    seen, want = set(), {}
    for name, text, _ in ROWS:
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        want[name] = bytes(c for c, gone in zip(data, covered, strict=True) if not gone)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(documents).collect()} == want


def test_benchmark_passages_are_found(spark, documents):
    items = spark.createDataFrame([(3, " ".join(LONG.split()[20:40])), (4, "ONE!"), (5, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination_report(documents, items).collect()}
    assert (got[1].n_hit, got[1].contaminated, got[1].matches[0].start, got[1].matches[0].n_words) == (20, True, 20, 20)
    assert got[8].contaminated and not got[7].contaminated and got[4].n_words == 0
    assert {r.doc_id for r in decontamination.decontaminate(documents, items).collect()} == {4, 5, 6, 7, 10}


def test_water_filling_caps_and_shares_the_rest():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert mixing.water_fill([0, 10], [5, 1], 3) == pytest.approx([0, 10])
    assert mixing.water_fill([], [], 3) == []


def test_mix_repeats_whole_documents(documents):
    report = {r.doc_id: r for r in mixing.mix_report(documents).collect()}
    assert all(r.taken <= 3 * r.size for r in report.values()) and report[4].size == 0
    again = {r.doc_id: r.taken for r in mixing.mix_report(documents).collect()}
    assert again == {k: r.taken for k, r in report.items()}
    assert mixing.mix(documents).columns == documents.columns


def test_mix_keeps_columns_of_any_name_and_their_values(spark):
    names = ["_size", "_target", "_draw", "_cell", "size", "target", "times", "key", "of", "document"]
    rows = [(i, "w " * (i % 7 + 1), "s", *(f"{i}-{n}" for n in names)) for i in range(60)]
    mixed = mixing.mix(spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names)])))
    assert mixed.columns == ["doc_id", "text", "source", *names]
    assert {tuple(r) for r in mixed.collect()} <= set(rows)


@pytest.mark.parametrize("name", [lambda i: i, lambda i: None, lambda i: i % 3])
def test_words_taken_come_near_the_targets(spark, name):
    rng = random.Random(9)
    rows = [(name(i), sentence(i, rng.randrange(1, 30)), source) for i in range(900) for source in [rng.choice(["a", "b", "b", "b", "c", None])]]
    taken, size = Counter(), Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    for row in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[row.source] += len(row.text.split())
    sources = sorted(size, key=lambda s: (s is None, s))
    targets = mixing.water_fill([size[s] for s in sources], [5, 2, 1, 5], 3)
    assert [taken[s] for s in sources] == [pytest.approx(t, abs=30) for t in targets]


def test_only_letters_make_a_language():
    assert not any(map(language_id.has_letter, [None, "", "½ 12", "Ⅷ ² _ -", "٣"]))
    assert language_id.has_letter("12 é")


def test_languages_are_told_on_unseen_text(spark):
    rng = random.Random(4)
    words = {"aa": ["tion", "the", "ing", "and"], "bb": ["ción", "los", "mente", "que"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(200) for lang in [rng.choice(list(words))]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123", None)], "doc_id long, text string, lang string")
    network = language_id.train_language_network(table.filter(~language_id.held_out()))
    got = {r.doc_id: r for r in language_id.identify(table, network).collect()}
    unseen = [(got[i].lang_pred, lang) for i, _, lang in rows if got[i].held_out]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen) > 0
    assert got[900].lang_pred == got[901].lang_pred == "und"


def test_personal_data_passes_its_checks(spark):
    text = "é a.b@c.de, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-0000, IBAN GB82 WEST 1234 5698 7654 32."
    table = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000)], "doc_id long, text string")
    got = {r.doc_id: [(f.kind, text[f.start:f.end]) for f in r.findings] for r in personal_data.find_personal_data(table).collect()}
    assert got[1] == [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0000"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[2] == got[3] == []


def test_random_tokens_are_secrets_and_words_are_not(spark):
    rng = random.Random(3)
    token = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    table = spark.createDataFrame([(1, f"x {token} y"), (2, "internationalisationandlocalisation"), (3, None), (4, 'password = "abcdefghijkl"')], "doc_id long, text string")
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.find_secrets(table).collect()}
    assert got == {1: [("random", 2, 42)], 2: [], 3: [], 4: [("assign", 0, 24)]}


def test_known_secrets_and_places_equal_brute_force(spark):
    rng = random.Random(12)
    parts = ["token = ", "PASSWORD:", "api_key='", "é", " ", "AKIA", "abcdef0123456789", "Z9" * 8, "x-y_z.", "=", "\n", "deadbeef" * 3, "passwd"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 400))) for _ in range(80)]
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings if f.kind != "random"] for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
    for i, text in enumerate(texts):
        want = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        want += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert got[i] == sorted(want, key=lambda f: (f[1], secret_scan.KNOWN.index(f[0])))


def test_a_token_of_a_million_characters_is_scanned_in_seconds(spark):
    rng = random.Random(5)
    text = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    begin = time.monotonic()
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0].findings
    assert ("random", 0, 1_000_000) in [(f.kind, f.start, f.end) for f in found]
    assert time.monotonic() - begin < 60


def test_chats_read_back_whatever_they_hold(spark):
    hard = "\\1turn </turn>\n<turn user>\n\\0 > \\"
    rows = [(1, 0, "user", hard), (1, 1, "assistant", hard), (2, 0, "assistant", None), (3, 0, None, "a>\nb")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.withColumn("read", chat_format.read_back(chats["formatted"])).collect()}
    assert [tuple(t) for t in got[1].read] == [("user", hard), ("assistant", hard)] and got[1].valid_order
    assert [tuple(t) for t in got[2].read] == [("assistant", "")] and not got[2].valid_order
    assert [tuple(t) for t in got[3].read] == [("", "a>\nb")]


def test_scores_count_all_training_words(documents):
    got = {r.doc_id: r for r in lm_scoring.score_texts(documents).collect()}
    train = [(i, (t or "").lower().split()) for i, t, _ in ROWS if not got[i].held_out]
    assert {r.train_tokens for r in got.values()} == {sum(len(w) + 1 for _, w in train)}
    assert got[4].n_tokens == 1 and all(r.score < 0 for r in got.values())


def test_scores_equal_brute_force_over_all_counts(documents):
    got = {r.doc_id: r for r in lm_scoring.score_texts(documents).collect()}
    texts = {i: ["", *(t or "").lower().split(), ""] for i, t, _ in ROWS}
    learnt = [t for i, t in texts.items() if not got[i].held_out]
    alone = Counter(w for t in learnt for w in t[1:])
    pairs = Counter(p for t in learnt for p in pairwise(t))
    whole = alone.total() + lm_scoring.SMOOTHING * (len(alone) + 1)
    for i, text in texts.items():
        score = 0.0
        for before, word in pairwise(text):
            frequency = (alone[word] + lm_scoring.SMOOTHING) / whole
            score += log10(lm_scoring.BLEND * pairs[before, word] / alone[before] + (1 - lm_scoring.BLEND) * frequency if alone[before] else frequency)
        assert got[i].score == pytest.approx(score)
        assert got[i].n_known == sum(alone[w] > 0 for w in text[1:])


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    for report in (exact_dedup.duplicate_groups, ngram_join.link_documents, mixing.mix_report, substring_dedup.remove_repeats, lm_scoring.score_texts, secret_scan.find_secrets):
        assert report(none).count() == 0
