"""The corpus pipeline end to end, stage by stage; texts, labels and secrets are made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from loanbook.llm.secrets import find_secrets, redact

ITEM = "which river runs past the old mill before it meets the northern sea at dawn"
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic int, key string, places string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove haven islet jetty".split()) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a group of copies, toxic texts, a benchmark passage, a secret and odd rows; columns that clash with inner names."""
    rng, root = random.Random(7), tmp_path_factory.mktemp("corpus")
    texts = {i: prose(rng, 60) for i in range(60)}
    texts |= {i: f"{prose(rng, 30)}. You are a stupid idiot. {prose(rng, 30)}" for i in range(60, 80)}
    texts |= {80: texts[0], 81: texts[0] + " end", 82: f"{prose(rng, 40)} {ITEM} {prose(rng, 9)}", 83: f'{prose(rng, 40)} api_key = "{SECRET}" {prose(rng, 9)}', 84: None, 85: ""}
    texts[86] = prose(rng, 30_000)
    rows = [(i, text, "en", "web", len(text or ""), 9, "k", "p") for i, text in texts.items()] + [(None, "a text without an id", "en", "web", 20, 9, "k", "p")]
    spark.createDataFrame(rows + [rows[5], rows[5]], COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 80)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns, name
        left.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=repr))
    everyone = [*range(87), None]
    clean = [i for i in everyone if i is None or not 60 <= i < 80]
    assert left[0] == sorted(clean + [5, 5], key=repr)
    assert [i for i in left[1] if i not in (0, 80, 81)] == sorted((i for i in clean if i not in (0, 80, 81)), key=repr)
    assert len([i for i in left[1] if i in (0, 80, 81)]) == 1
    assert left[2] == left[3] == [i for i in left[1] if i != 82]
    cleaned = docs.where("doc_id = 83").first()
    assert SECRET not in cleaned.text and "[secret]" in cleaned.text and cleaned.n_chars == len(cleaned.text)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left[3])


def test_an_empty_corpus_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_only_the_place_of_a_secret_is_redacted(spark):
    # Invented passwords; the second text has the same letters inside a longer word, and ids repeat.
    texts = ['password = "monkey12x" but monkey12x3 and monkey12x stay', "monkey12x3 monkey12x", None, "", 'password = "monkey12x" again']
    documents = spark.createDataFrame([(i % 2, text, 1) for i, text in enumerate(texts)], "doc_id bigint, text string, place int")
    found = find_secrets(documents).drop("is_secret").selectExpr("*", "value = 'monkey12x' and before like 'password%' is_secret")
    cleaned = [r.text for r in redact(documents, found).collect()]
    expected = ['password = "[secret]" but monkey12x3 and monkey12x stay', "monkey12x3 monkey12x", None, "", 'password = "[secret]" again']
    assert sorted(cleaned, key=repr) == sorted(expected, key=repr)
