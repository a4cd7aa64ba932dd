"""The corpus operators against brute force, on small rows made up here; texts, labels and secrets are invented."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import language_model
from loanbook.llm import near_duplicates as near_duplicates_module
from loanbook.llm.decontamination import contamination
from loanbook.llm.exact_search import quantised, top_k
from loanbook.llm.language_model import score_documents
from loanbook.llm.licences import evaluate, scan_licences
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.packing import Capacity, best_fit, pack_documents
from loanbook.llm.passages import repeated_passages
from loanbook.llm.secrets import find_secrets, redact
from loanbook.llm.sharding import balanced_shards
from loanbook.llm.toxicity import Matcher, learned_attacks, score_toxicity

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = " ".join(f"shared{i}" for i in range(70))
ITEM = "The quick brown fox jumps over a lazy dog near the old river bank"


def make_texts() -> list[str | None]:
    """Random texts with a group of edited copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(11)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 4000}"
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 160))) for _ in range(120)]
    base = [word() for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 11)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + [f"{word()} {PASSAGE} {word()}" for _ in range(4)]
    texts += [f"{word()} {ITEM.upper()} {word()}", "über-ÜBER the quick brown", None, "", "  \n\t ", "One", "one", "a b " * 3000]
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns beside doc_id and text clash with names that operators use inside."""
    rows = [(i, text, "x", 1, 2, "src") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, row int, node int, source string")


def white_space_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def test_near_duplicates_are_the_components_of_the_similarity_graph(documents, texts):
    sets = []
    for text in texts:
        words = white_space_words(text)
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, shingle_words=2).collect()}
    assert found == {i: (len(s), top(i), top(i) == i) for i, s in enumerate(sets)}


def test_unrelated_documents_that_share_common_phrases_are_not_compared(spark, monkeypatch):
    rng = random.Random(5)
    # Made up for the test: any two texts share about one phrase in a hundred; the last one is a near copy.
    texts = [[f"w{rng.randrange(100)}" for _ in range(200)] for _ in range(400)]
    texts.append([*texts[7][:-5], "edited"])
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    compared, checked = [], near_duplicates_module._checked

    def counted(documents, pairs, *rest):
        compared.append(pairs.count())
        return checked(documents, pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_checked", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates(documents, shingle_words=2).collect()}
    assert found == {**{i: i for i in range(400)}, 400: 7}
    assert 0 < sum(compared) < len(texts)


def test_contamination_marks_every_word_inside_a_window(spark, documents, texts):
    items = spark.createDataFrame([(7, ITEM), (8, "quick brown"), (9, None), (10, "..."), (7, ITEM)], "item_id bigint, text string")
    windows = defaultdict(set)
    for item, text in ((7, ITEM), (8, "quick brown")):
        words = alphanumeric_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1):
            windows[tuple(words[i : i + size])].add(str(item))
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents, items).collect()}
    for i, text in enumerate(texts):
        words, hit, held = alphanumeric_words(text), set(), set()
        for size in (2, 10):
            for start in range(len(words) - size + 1):
                if at := windows.get(tuple(words[start : start + size])):
                    held |= at
                    hit |= set(range(start, start + size))
        assert found[i] == (len(words), len(hit), sorted(held)), text


@pytest.fixture(scope="module")
def passages(documents):
    return repeated_passages(documents).collect()


def test_repeated_passages_are_exactly_the_words_that_stand_in_two_documents(passages, texts):
    where = defaultdict(set)
    for i, text in enumerate(texts):
        words = white_space_words(text)
        for start in range(len(words) - 49):
            where[tuple(words[start : start + 50])].add((i, start))
    shared = [places for places in where.values() if len({i for i, _ in places}) > 1]
    expected = {(i, word) for places in shared for i, start in places for word in range(start, start + 50)}
    assert {(r.doc_id, word) for r in passages for word in range(r.first_word, r.end_word)} == expected
    assert all(r.other_doc_id != r.doc_id for r in passages)


def test_packing_is_an_exact_round_trip_close_to_the_bound(documents, texts):
    rows = pack_documents(documents).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert pieces.keys() == set(range(len(texts)))
    for cut in pieces.values():
        cut.sort()
        assert [s for _, s, _ in cut] == [sum(n for _, _, n in cut[:k]) for k in range(len(cut))]
        assert all(n == 1024 for _, _, n in cut[1:])
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_best_fit_keeps_every_capacity():
    rng, capacity = random.Random(4), Capacity(tokens=100, documents=4, attention=5000)
    counts = Counter(rng.randint(1, 70) for _ in range(3000))
    plan = best_fit(counts, capacity)
    used = defaultdict(list)
    for length, n in counts.items():
        for rank in range(n):
            sequence, offset = (int(x[0]) for x in plan.place(np.array([length]), np.array([rank])))
            used[sequence].append((offset, length))
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100 and len(places) <= 4 and sum(n * n for _, n in places) <= 5000


def test_language_model_counts_exactly_and_beats_the_unigram(documents, texts):
    rows = {r.doc_id: r for r in score_documents(documents, F.col("doc_id") % 5 == 2).collect()}
    tokens = [[*white_space_words(text), None] for text in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 5 != 2 for t in own)
    total, types = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("held", [300_000, 700])
def test_language_model_gives_rare_words_a_class(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "FREQUENT", held)
    rng = random.Random(8)
    # Words of two kinds take turns; most of them are too rare to be among the seeds.
    word = lambda kind: f"{kind}{int(1500 * rng.random() ** 2)}"
    rows = [(i, " ".join(word("ab"[k % 2]) for k in range(40))) for i in range(1000)]
    turned = [(1000 + i, " ".join(f"{kind}{900 + i}" for kind in order)) for i in range(500) for order in ("abab", "aabb")]
    table = spark.createDataFrame(rows + turned, "doc_id bigint, text string")
    scores = defaultdict(list)
    for r in score_documents(table, F.col("doc_id") >= 1000).where("held_out").collect():
        scores[r.doc_id].append(r.score)
    assert sum(max(s) - min(s) > 1 for s in scores.values()) > 450


def test_language_model_sends_a_words_neighbours_together(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(400))
    table = spark.createDataFrame([(text,), (text[::-1],), (None,)], "text string").coalesce(1)
    counts = language_model._count_words(table).orderBy("word").toArrow()
    words, n = counts.column("word").to_numpy(), counts.column("n").to_numpy()
    for held in (words, words[::2]):
        group = np.arange(len(held)) % language_model.CLASSES
        found = language_model._beside(language_model._encoded(table, held), held, group).collect()
        assert len({r.word for r in found}) == len(found)  # not one row for each class beside it
        if held is words:
            seen = {r.word: sum(code // (2 * language_model.WIDTH) for code in r.seen) for r in found}
            assert seen == dict(zip(words.tolist(), (2 * n).tolist()))


def test_licence_phrases_and_expressions(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. All rights\nreserved; cc by cc by"),
        (2, "// SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Apache-2.0)\nint main"),
        (3, None),
        (4, "xcc by"),
    ]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (14, 4, 2, 12)
    assert found[1].base_labels == "cc-by,reserved" and found[1].score == 0.9
    assert found[2].labels == "apache-2.0,gpl-2.0-only,mit" and found[2].permissive
    assert (found[3].n_words, found[3].first_word, found[4].n_base) == (0, None, 0)
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT") == ({"gpl-2.0-only", "mit"}, True)
    assert evaluate("MIT AND GPL-3.0-only the rest") == ({"mit", "gpl-3.0-only"}, False)
    assert evaluate(") OR (") is None


def test_toxicity_scores_clauses(spark):
    match = Matcher()
    kind = lambda text: [i for i, n in enumerate(match(text)) if n]
    assert [kind(t) for t in ("you are an idiot", "he is not an idiot", "she said you idiot", "I will kill you", "kill the process")] == [[1], [2], [3], [4], []]
    long = " and so on" * 30
    assert [kind(t) for t in (f"well. he said that{long} idiot", f"you{long} idiot{long} moron. ok", f"you. so{long} idiot")] == [[3], [1], [0]]
    rng = random.Random(2)
    plain = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(20))
    rows = [(i, f"{plain()} {'grubnik' if i % 4 == 0 else 'word'} {plain()}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", 0)], "doc_id bigint, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table, table.where("doc_id % 3 > 0")).collect()}
    assert all((scores[i] > 0.5) == bool(toxic) for i, _, toxic in rows)
    assert scores[400] == scores[401] < 0.3


def test_toxicity_learns_what_inflected_attacks_begin_with(spark):
    """No attack word of these made-up texts occurs twice, only their beginning does."""
    rng = random.Random(5)
    plain = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(20))
    ending = lambda i: "".join(string.ascii_lowercase[i // 26**k % 26] for k in range(3))
    rows = [(i, f"{plain()} {'Grubnik' if i % 4 == 0 else 'gruz'}{ending(i)} {plain()}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned = table.where("doc_id % 3 > 0")
    added, dropped = learned_attacks(learned)
    assert added and all(beginning.startswith("grub") for beginning in added) and not dropped
    scores = {r.doc_id: r.score for r in score_toxicity(table, learned).collect()}
    assert all((scores[i] > 0.5) == bool(toxic) for i, _, toxic in rows)
    copies = learned.where("toxic = 0 or doc_id = 4").withColumn("times", F.explode(F.sequence(F.lit(1), F.lit(20))))
    assert learned_attacks(copies.withColumn("doc_id", F.col("doc_id") * 100 + F.col("times")))[0] == []


def test_secrets_are_told_from_numbers_and_redacted(spark):
    rng = random.Random(3)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'before api_key = "{key()}" after' if i % 2 else f"call {rng.randrange(10**15, 10**16)} now") for i in range(60)]
    table = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id bigint, text string")
    found = find_secrets(table)
    assert {r.doc_id: r.is_secret for r in found.collect()} == {i: bool(i % 2) for i in range(60)}
    texts = {r.doc_id: r.text for r in redact(table, found).collect()}
    assert texts[1] == 'before api_key = "[secret]" after' and texts[0] == rows[0][1] and texts[60] is None


def test_secrets_are_parted_from_the_names_they_are_assigned_to(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # made up for this test
    forms = ("export API_KEY={}", "see https://a.example/x?token={}&page=2", "SECRET_KEY={}==", "commit {} merged")
    keys = [key() for _ in range(80)]
    table = spark.createDataFrame([(i, forms[i % 4].format(k)) for i, k in enumerate(keys)], "doc_id bigint, text string")
    found = find_secrets(table)
    assert {(r.doc_id, r.value, r.is_secret) for r in found.collect()} == {(i, k + "==" * (i % 4 == 2), i % 4 < 3) for i, k in enumerate(keys)}
    texts = {r.doc_id: r.text for r in redact(table, found).collect()}
    assert [texts[i] for i in range(3)] == ["export API_KEY=[secret]", "see https://a.example/x?token=[secret]&page=2", "SECRET_KEY=[secret]"]


def test_passwords_and_long_keys_are_found_whole(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.sample(string.ascii_letters, n))
    # All values are made up for this test.
    forms = [
        lambda: ('password = "{}"', word(9) + "7xyz"),
        lambda: ("password: {}", word(25)),
        lambda: ("passwd='{}' ok", f"{word(8)} {word(9)} &{word(3)}"),
        lambda: ("api_key={} ok", word(50) + word(30) + "4" + word(9)),
        lambda: ("pwd: {} ok", "P@" + word(8) + "!2(4"),
        lambda: ("the secret {} of old", "relationships"),
        lambda: ("token = {} + 1", "read_config(path)"),
    ]
    made = [forms[i % 7]() for i in range(210)]
    table = spark.createDataFrame([(i, form.format(value)) for i, (form, value) in enumerate(made)], "doc_id bigint, text string")
    found = find_secrets(table)
    assert {(r.doc_id, r.value, r.is_secret) for r in found.collect()} == {(i, value, i % 7 < 5) for i, (_, value) in enumerate(made)}
    texts = {r.doc_id: r.text for r in redact(table, found).collect()}
    assert all(texts[i] == form.format("[secret]" if i % 7 < 5 else value) for i, (form, value) in enumerate(made))


def test_shards_have_near_equal_bytes_and_gapless_slots(documents, texts):
    rows = balanced_shards(documents, shards=4).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_top_k_matches_brute_force_with_ties(spark):
    rng = random.Random(9)
    vectors = {i: [rng.choice([0.0, 0.25, -0.5, 0.7]) for _ in range(6)] for i in range(300)}
    rows = [*vectors.items(), (300, None), (301, [None, 1.0]), (302, [float("nan")] * 6), (400, [float("inf")] * 6)]
    table = quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = defaultdict(list)
    for r in top_k(table, table.where("vec_id % 100 = 0"), k=5, query_batch=2).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    for q in (0, 100, 200):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        assert found.pop(q) == [(i, scores[i]) for i in sorted(scores, key=lambda i: (-scores[i], i))[:5]]
    assert not found


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    results = [
        near_duplicates(none), contamination(none, none.withColumnRenamed("doc_id", "item_id")), repeated_passages(none), pack_documents(none),
        score_documents(none, F.lit(False)), scan_licences(none), score_toxicity(none, none.withColumn("toxic", F.lit(1))), find_secrets(none), balanced_shards(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
