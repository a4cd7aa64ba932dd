"""Filter audit, personal data and hard negatives against brute force; all texts, people and numbers are made up here."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanbook.llm import hard_negatives as mining
from loanbook.llm.filter_audit import filter_interactions
from loanbook.llm import personal_data
from loanbook.llm.personal_data import Reviewer, find_personal_data, rewritten

WORDS = r"[^\x20\x09-\x0D]+"


# -- filter audit --------------------------------------------------------------

def _documents() -> list[tuple]:
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "Bee", "sea", "DEE", "é", "x$", "ff"]) + str(rng.randint(0, 60)) * rng.randint(0, 1)
    texts = [" ".join(word() for _ in range(rng.choice([1, 150, 199, 200, 260]))) for _ in range(60)]
    texts += texts[:12] + [texts[0]] * 5 + [None, "", " \n", "word " * 3000]
    rows = [(i, text, rng.choice(["en", "de", None])) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], "en")]


def test_filter_audit_follows_every_order(spark):
    rows = _documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)}
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, lang string, mask int, part string")
    labelled = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(0, None, None)], "doc_id bigint, quality int, toxic int")
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(WORDS, text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        parts[lang or ""].append(({x for x, fail in fails.items() if fail}, labels.get(i, (None, None))))
    expected, shapley = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, x in enumerate(order, 1):
                gone, left = [m for m in left if x in m[0]], [m for m in left if x not in m[0]]
                failing = [m for m in members if x in m[0]]
                lost = sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(m[0] == {x} for m in members), *lost)
                shapley[part, x] += len(gone)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(documents, labelled).collect()}
    assert found == {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}
    assert filter_interactions(documents.limit(0), labelled).count() == 0


# -- personal data -------------------------------------------------------------

def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _strict(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            holds = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match.group().split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if holds[kind]:
                spans.append((kind, match.start(), match.end()))
    return spans


def _people(n: int) -> list[str]:
    """Invented contact lines in the strict forms."""
    rng = random.Random(5)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    texts = []
    for i in range(n):
        card = next(c for c in (number(16) for _ in range(200)) if _luhn(c))
        texts.append(f"line {i} kim.lee{i}@mail{i % 7}.example.com then {card} and +1 ({number(3)}) 555-{number(4)} end")
    return texts


def test_strict_spans_equal_the_plain_patterns(spark):
    rng = random.Random(9)
    pieces = ["a@b.c", "_x@y.z", "@", ".", "..", "12", "255", "256", "1.2.3.4", " ", "-", "+49 (0) 30", "4111 1111 1111 1111", "4111111111111111", "é", "🙂", "(", "\n", "0001.2.3.4"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    texts += [None, "", "9" * 50_000, "a" * 50_000, "1-" * 30_000, "1.2.3.4 " * 2_000, *texts[:3]]
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id bigint, text string, kind string, row int")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.strict] for r in find_personal_data(documents).collect()}
    assert found == {i: _strict(text or "") for i, text in enumerate(texts)}


def test_loose_forms_are_found_and_lookalikes_left_alone(spark):
    personal = ["call (415) 555-0134 now", "kim at mail dot example dot com wrote", "tel. 415-555-0177 ok", "card 4111 1111 1111 1112 paid"]
    other = ["version 1.22.3 is out", "isbn 978-3-1614-8410-0 sold", "on 2024-05-17 10:22:31 it rained", "we sat at home and slept", "page 12-14 and 3,500,000 more"]
    texts = _people(150) + personal + other
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(documents).collect()}
    assert [bool(found[150 + i]) for i in range(len(texts) - 150)] == [True] * len(personal) + [False] * len(other)


def test_trees_recognise_findings_they_have_not_seen(spark):
    texts = _people(300)
    spans = [(kind, text[start:end], text[max(0, start - 24) : start]) for text in texts for kind, start, end in _strict(text) if kind != "ip"]
    findings = spark.createDataFrame(spans, "kind string, value string, before string")
    reviewer = Reviewer(rewritten(findings.where("xxhash64(before) % 2 = 0")))
    judged = reviewer.review(rewritten(findings.where("xxhash64(before) % 2 <> 0")).selectExpr("*", "false as strict")).collect()
    assert sum(row.accepted == (row.label == 1) for row in judged) >= 0.9 * len(judged)


def test_no_strict_findings_leave_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "call 415-555-0134"), (None, None)], "doc_id bigint, text string")
    assert sorted(((r.doc_id, r.spans) for r in find_personal_data(documents).collect()), key=repr) == [(1, []), (None, [])]
    assert find_personal_data(documents.limit(0)).count() == 0


# -- hard negatives ------------------------------------------------------------

@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[rng.integers(6)] + spread * rng.normal(size=12)).tolist() for _ in range(500)]
    vectors[10:40] = [vectors[9]] * 30
    vectors[50], vectors[51], vectors[52] = [0.0] * 12, [1e6] * 12, vectors[53][:7]
    rows = [(i, vector, int(rng.integers(4)), 0) for i, vector in enumerate(vectors)]
    odd = [(900, None, 1, 0), (901, [float("nan")] * 12, 1, 0), (902, [None] * 12, 1, 0), (903, vectors[0], None, 0), (None, vectors[0], 1, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, place int")
    found = {tuple(r) for r in mining.hard_negatives(mining.labelled_weights(table), anchors="vec_id % 20 = 0").collect()}
    weights = np.zeros((500, 12), np.int64)
    for row, vector in zip(weights, vectors):
        row[: len(vector)] = np.floor(np.array(vector, np.float32).astype(float) * 256)
    ids, label, expected = np.arange(500), np.array([row[2] for row in rows]), set()
    for a in range(0, 500, 20):
        scores = weights @ weights[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fitting = [i for i in order if label[i] != label[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, int(p), rank, int(i), int(scores[p]), int(scores[i])) for rank, i in enumerate(fitting[:10], 1)}
    assert found == expected and found


def test_bounds_hold_and_let_most_windows_go(spark):
    rng = np.random.default_rng(2)
    centres = 2000 * rng.normal(size=(8, 16))
    weights = np.concatenate([c + 60 * rng.normal(size=(200, 16)) for c in centres]).astype(np.int64)
    table = spark.createDataFrame([(i, 0, row.tolist()) for i, row in enumerate(weights)], "vec_id bigint, label bigint, weights array<bigint>")
    block = mining.with_angles(table).toArrow()
    windows = mining.Windows(block)
    lowest, highest = windows.bounds(mining._matrix(block.column("angles")), block.column("norm").to_numpy())
    scores = windows.scores(weights, np.ones_like(lowest, bool))
    assert (np.minimum.reduceat(scores, windows.starts, axis=1) >= lowest).all()
    assert (np.maximum.reduceat(scores, windows.starts, axis=1) <= highest).all()
    near = 0.9 * np.einsum("ij,ij->i", weights, weights)
    assert (highest >= near[:, None]).mean() < 0.3


def test_empty_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert mining.hard_negatives(mining.labelled_weights(table), anchors="vec_id = 0").count() == 0


def test_all_strict_findings_train_the_trees(spark, monkeypatch):
    # Made-up mail addresses, one for each document.
    seen = []

    def recorded(findings):
        seen.append(findings.count())
        return rewritten(findings.limit(0))

    monkeypatch.setattr(personal_data, "rewritten", recorded)
    documents = spark.range(5_000).selectExpr("id AS doc_id", "concat('write to user', id, '@mail.example') AS text")
    assert personal_data.find_personal_data(documents).where("size(spans) = 1").count() == 5_000
    assert seen == [5_000]
