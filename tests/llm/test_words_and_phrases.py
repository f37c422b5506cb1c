"""Licence scans, spelling variants and collocations against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import expected
from conftest import data_dir
from scorecraft.llm import collocations, licences, spellings
from scorecraft.sources.tables import read_table

# Made up for these tests, with repeated, empty and very long texts and odd signs.
ODD_TEXTS = [
    None, "", " \n ", "MIT", "Under the MIT License. MIT\tlicense; CC-BY 4.0", "x SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND LGPL-2.1\nmore",
    "SPDX-License-Identifier: (MIT OR", "Apache licensed, not Apache License2", "mit license " * 20_000, "Éclair éclair ÉCLAIR eclair × ÷ ßßßßßßß " * 6,
    "running runing running runninGé " * 7, "of the of the of the, of the! of; the \x1c ß 今日 " * 40, "Licensed under the GNU General Public License"]


@pytest.fixture(scope="module")
def docs(spark):
    """The smallest documents with odd rows, one of them twice, and a column named like an inner one."""
    own = spark.createDataFrame([(10**6 + k, t, "en" if k % 3 else None) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string")
    rows = read_table(spark, data_dir(), "documents").select("doc_id", "text", "lang").union(own).union(own.where("doc_id = 1000010"))
    return rows.selectExpr("*", "1 as word", "2 as n", "3 as words").cache()


def test_licence_names_are_counted_where_they_stand(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = licences.scan_licences(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, places, labels = expected.licence_places(texts[r["doc_id"]])
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n, len(places), min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(sorted(labels)) and labels <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")
    tagged = {r["doc_id"]: r for r in rows}
    assert (tagged[1000005]["labels"], tagged[1000005]["obligation"]) == ("gpl,lgpl,mit", "weak copyleft")
    assert tagged[1000006]["n_expressions"] == 0 and tagged[1000012]["score"] == licences.GRANTED


@pytest.mark.parametrize("expression, labels, obligation", [
    ("MIT", "mit", 0), ("gpl-3.0-or-later OR mit", "gpl mit", 0), ("GPL-3.0-only AND MIT OR Apache-2.0", "apache gpl mit", 0),
    ("GPL-3.0-only AND (MIT OR Apache-2.0)", "apache gpl mit", 2), ("GPL-2.0-only WITH Classpath-exception-2.0", "gpl", 1),
    ("(((CC-BY-NC-4.0)))", "cc-by-nc", 3), ("MIT.", "mit", 0), ("MIT and more words", None, None), ("(MIT", None, None),
    ("MIT WITH ISC", None, None), ("", None, None), (")", None, None)])
def test_expressions_are_evaluated_by_precedence(expression, labels, obligation):
    terms, _ = licences.evaluate(expression.encode())
    assert terms == (None if labels is None else (frozenset(labels.split()), obligation))


@pytest.mark.parametrize("largest", [60_000, 50])
def test_spellings(docs, monkeypatch, largest):
    monkeypatch.setattr(spellings, "SUBTREE_WORDS", largest)
    rows = spellings.group_spellings(docs).collect()
    want = expected.spelling_forms([r["text"] for r in docs.collect()])
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == want
    assert any(form for form, *_ in want.values())


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{k}", f"w{k + 1}") for k in range(11)] + [("x", "y")]
    found = dict(map(tuple, spellings.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()))
    assert found == {f"w{k}": "w11" for k in range(11)} | {"x": "y"}


def test_crowded_maps_add_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEAST", 3)
    docs = spark.createDataFrame([(f"red fox {i} ran {i + 50}", "en") for i in range(5)], "text string, lang string")
    full = spark.sparkContext.broadcast(np.full(collocations.FILTER_BITS // 8, 255, np.uint8))
    assert collocations.candidate_phrases(docs, 2, full, full).count() == 1


@pytest.mark.parametrize("least, shard", [(100, 1_000_000), (6, 150)])
def test_collocations(docs, monkeypatch, least, shard):
    monkeypatch.setattr(collocations, "LEAST", least)
    monkeypatch.setattr(collocations, "SHARD_PHRASES", shard)
    want = expected.collocations([(r["text"], r["lang"]) for r in docs.collect()], least)
    assert set(map(tuple, collocations.mine_collocations(docs).collect())) == want and want


def test_double_array_accepts_exactly_its_phrases():
    rng = np.random.default_rng(5)
    phrases = {tuple(rng.integers(1, 9, rng.integers(2, 6)).tolist()) for _ in range(300)}
    rows = np.array([p + (0,) * (5 - len(p)) for p in phrases], dtype=np.uint64)
    trie, states = collocations.build_trie(rows)
    text = rng.integers(0, 10, 5000).astype(np.uint64)
    met = collocations.accepted(trie, text)
    windows = lambda k: [tuple(text[i:i + k].tolist()) for i in range(len(text) - k + 1)]
    assert all(met[s] == windows(len(p)).count(p) for p, s in list(zip(map(lambda r: tuple(int(x) for x in r if x), rows), states))[:60])
    assert len(set(states.tolist())) == len(phrases)


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    for job in (licences.scan_licences, spellings.group_spellings, collocations.mine_collocations):
        assert job(none).isEmpty()
