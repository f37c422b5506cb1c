"""Corpus operators against plain Python, the tokenizers library and held-out labels."""

import hashlib
import os
import time
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
import expected
from conftest import data_dir
from scorecraft.llm import archives, byte_pairs, languages, neighbours, overlap, packing, private_data, quality, repeats, toxicity
from scorecraft.llm import textarrays as ta
from scorecraft.sources.tables import read_table

# Made up for these tests: missing, empty, blank, very short and very long texts, and odd signs.
ODD_TEXTS = [None, "", " \n\t ", "word", "Two  words\n", "a b c " * 20_000, "x" * 5000, "\x1c ß İ Σας <|endoftext|> é",
             "+1 (555) 010-9999 me@host.example 4111 1111 1111 1111, 256.1.1.1 10.0.0.1", "one two three four five six seven"]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    """The smallest documents with odd rows, a repeated row, and columns named like inner ones."""
    own = spark.createDataFrame([(10**6 + k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    rows = read_table(spark, data_dir(), "documents").select("doc_id", "text").union(own).union(own.where("doc_id = 1000009"))
    return rows.selectExpr("*", "1 as digest", "'a' as hub", "2 as score", "3 as _base", "4 as _page", "string(null) as lang").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def labels(spark):
    return read_table(spark, data_dir(), "labels")


def test_rule_counts(docs, texts, labels):
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        counts = expected.rule_counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.COUNTS) == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_packing_keeps_every_token_once(docs, texts):
    path = f"{FOLDER}/{packing.VOCABULARY_FILE}"
    rows = packing.pack_texts(docs.dropDuplicates(["doc_id"]), path).collect()
    library, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert len(own) == -(-len(ids) // 2048) and sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 2048 + 1


def test_byte_pairs_match_the_library(docs, texts):
    path = f"{FOLDER}/{byte_pairs.WORD_FILE}"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in byte_pairs.round_trip_digests(docs, path).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), digest(np.array(ids, dtype="<u4").tobytes()))
        assert r["decoded_sha256"] == digest(library.decode(ids, skip_special_tokens=False).encode())


def test_every_character_is_encoded_as_the_library_does():
    path = f"{FOLDER}/{byte_pairs.WORD_FILE}"
    library, own = Tokenizer.from_file(path), byte_pairs.PairEncoder(path)
    # The planes above hold no characters but private ones and further han signs of the same classes.
    known, unknown = [], []
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200), 0x3D000, 0x10FFFD]):
        (unknown if unicodedata.category(c) == "Cn" else known).append(c)
    for characters in known, unknown:
        texts = ["".join(f" a{c}b {c}1{c}!{c}" for c in characters[i:i + 50]) for i in range(0, len(characters), 50)]
        for text, expected_ids in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == expected_ids.ids, ascii(text[:20])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 16)).round(2).astype(np.float32)
    vectors[50:90] = vectors[0]  # a group of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    unusable = [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [None] * 16)]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>")).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 400, 20))
    hits = 0
    for q, own in found.items():
        scores = vectors.astype(np.float64) @ vectors[q].astype(np.float64)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:20]
        assert [r for r, _, _ in sorted(own)] == list(range(1, 21))
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_private_data(docs, texts):
    for r in private_data.list_private(docs).collect():
        spans = expected.base_spans(texts[r["doc_id"]])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert r["spans"].startswith(written)
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(docs).collect()}
    assert clean[1000008] == "[PHONE] [EMAIL] [CARD], 256.1.1.1 [IP]" and clean[1000003] == "word"


def test_private_data_is_learned_from_every_text(spark):
    rows = spark.range(12_100).withColumnRenamed("id", "doc_id")
    last = rows.orderBy(F.xxhash64("doc_id").desc()).limit(20).select("doc_id", F.lit(True).alias("private"))
    # Addresses made up for the test.
    text = F.when(F.col("private"), F.concat(F.lit("write to reader"), "doc_id", F.lit("@example.org"))).otherwise("plain words only")
    assert private_data.fit_trees(rows.join(last, "doc_id", "left").select("doc_id", text.alias("text"))) is not None


def test_linked_texts(docs, texts):
    want = expected.linked_components(texts)
    rows = overlap.group_overlapping(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want


def test_small_sets_are_linked_at_exactly_the_least_similarity(spark):
    # Two texts with 3m common shingles and m others between them; each pair of sizes in twelve wordings.
    rows, want = [], {}
    for m in range(1, 6):
        for own in range(m // 2 + 1):
            for k in range(12):
                words = [f"w{len(rows)}x{j}" for j in range(4 + 4 * m)]
                first = len(rows)
                rows += [(first, " ".join(words[:len(words) - (m - own)])), (first + 1, " ".join(words[own:]))]
                want |= {first: (3 * m + own, first), first + 1: (4 * m - own, first)}
    found = overlap.group_overlapping(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(overlap, "GROUP_SHINGLES", 500)
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(60)]
    texts = {k: " ".join(w if rng.random() > 0.03 else f"v{rng.integers(99)}" for w in base) for k in range(80)}
    rows = overlap.group_overlapping(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected.linked_components(texts)


def test_places_in_near_copies_travel_packed(spark):
    passage = " ".join(str(n * n) for n in range(400))
    docs = spark.createDataFrame([(i, f"{passage} {i}") for i in range(50)], "doc_id long, text string")
    found = repeats.recurring_anchors(docs, 2)
    assert found.count() <= 8  # two groups of texts from each of four buckets
    sizes = [len(r["anchors"]) for r in repeats.by_text(found, "anchors").collect()]
    assert len(sizes) == 50 and min(sizes) > 10


def test_repeated_strings(docs, texts):
    once = docs.dropDuplicates(["doc_id"])
    want = expected.without_repeated(texts)
    rows = repeats.remove_repeats(once).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == want
    cut = {r["doc_id"]: r["text"] for r in repeats.without_repeats(once).collect()}
    assert all(len((cut[i] or "").encode()) <= n - gone for i, (n, gone, _, _) in want.items())


def test_stages_keep_columns_of_any_name(spark):
    # Made-up texts: an address to redact, a passage to cut and a copy to drop.
    passage = " ".join(f"p{j}" for j in range(90))
    own = [" ".join(f"{c}{j}" for j in range(60)) for c in "xy"]
    texts = ["write to me@host.example today", f"{own[0]} {passage} end", f"{own[1]} {passage} end", "a copy of some words", "a copy of some words"]
    names = ["_base", "_added", "_page", "_spans", "_bits", "row", "page", "bit", "bits", "spans", "n", "digest"]
    docs = spark.createDataFrame([(k, t, *(f"{c}{k}" for c in names)) for k, t in enumerate(texts)], ["doc_id", "text", *names])
    rows = private_data.redact(repeats.without_repeats(overlap.keep_one_of_each(docs))).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2, 3}
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in names)
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert texts[0] == "write to [EMAIL] today" and "p50" not in texts[1] + texts[2]


def test_copies_share_a_digest_wherever_they_stand():
    texts = ["some other words come first here", *["the same words again and again"] * 3, *[" ".join(f"w{k}" for k in range(3000))] * 2]
    (s,) = ta.slices(pa.array(texts))
    digests = overlap._digests(*overlap.shingle_sets(s), len(texts))[1].tolist()
    assert len(set(digests[1:4])) == 1 and digests[4] == digests[5] and len(set(digests)) == 3


def test_very_common_strings_are_compared_one_by_one(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_ANCHOR", 3)
    rows = repeats.remove_repeats(docs.dropDuplicates(["doc_id"])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {i: w[1] for i, w in expected.without_repeated(texts).items()}


def test_toxicity_of_held_out_texts(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), n) for n in ("documents", "labels"))
    rows = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = sum(r["toxic"] and r["predicted"] for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] for r in rows) and hits >= 0.9 * sum(r["predicted"] for r in rows)


def test_disguised_words_are_restored():
    triples = np.zeros((28,) * 3)
    for word in ("idiot", "silly", "hello") * 50:
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            triples[a, b, c] += 1
    restore = toxicity.Restorer(triples)
    assert [restore[w] for w in ("1d10t", "i-d-i-o-t", "s1lly", "heeello")] == ["idiot", "idiot", "silly", "hello"]


def test_toxic_words_spelled_with_blanks_are_found(spark):
    # Made-up texts; half of the labelled ones insult.
    rng = np.random.default_rng(4)
    fill = lambda: " ".join(rng.choice(["river", "house", "green", "walk", "seven", "you", "are", "paper"], 12))
    rows = [(k, f"{fill()} {'stupid crap' if k % 2 else 'kind'} {fill()}", k % 2) for k in range(200)]
    hidden = ["y o u s t u p i d", "Y O U  A R E  S T U P I D !", "$ t u p i d", "s t u p 1 d.", "c r 4 p"]
    plain = ["y o u a r e k i n d", "1 0 5 7", "a b c", "g r e e n h o u s e"]
    asked = [(1000 + k, f"{fill()} {t} {fill()}") for k, t in enumerate(hidden + plain)]
    docs = spark.createDataFrame([r[:2] for r in rows] + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = {r["doc_id"] - 1000: r["predicted"] for r in toxicity.score_toxicity(docs, labels).where("doc_id >= 1000").collect()}
    assert [found[k] for k in range(len(asked))] == [1] * len(hidden) + [0] * len(plain)


def test_languages_of_held_out_texts(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    letterless = ["12 34", "€ 100 – 200", "😀 ❤️ 👍🏽", "„ “ … — ×", "\u00a0 \u3000。"]
    odd = spark.createDataFrame([(-1, None), *((-2 - k, t) for k, t in enumerate(letterless)), (10**9, "é 😀"), (10**9 + 1, "今日は")], "doc_id long, text string")
    found = languages.label_languages(docs.unionByName(odd, allowMissingColumns=True))
    rows = found.where("held_out").join(docs.where("lang is not null"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows) > 0
    assert {r["lang_pred"] for r in found.where("doc_id < 0").collect()} == {"und"}
    assert "und" not in {r["lang_pred"] for r in found.where("doc_id >= 1000000000").collect()}


def test_audit_finds_exactly_the_damage(spark):
    pages = read_table(spark, data_dir(), "pages")
    records = archives.archive_pages(pages).cache()
    hit = {(r["archive"], r["offset"]) for r in records.orderBy("offset").limit(3).collect()}
    lost = max(hit)
    damage = F.concat(F.col("archive"), F.lit(":"), F.col("offset"))
    other = (records.where(damage != "%d:%d" % lost)
             .withColumn("record", F.when(damage.isin(["%d:%d" % h for h in hit]), F.lit("made-up damage").cast("binary")).otherwise(F.col("record"))))
    found = {(r["archive"], r["offset"]): r["finding"] for r in archives.audit_replicas(records, other).collect()}
    assert found == {h: "missing" if h == lost else "changed" for h in hit}
    assert archives.audit_replicas(records, records).isEmpty()


def test_a_lost_record_is_one_finding_whatever_moves_after_it(spark):
    # Made-up records of several lengths; the replica is packed anew after the damage.
    def packed(records):
        at, out = 0, []
        for r in records:
            out.append((1, at, bytearray(r)))
            at += len(r)
        return spark.createDataFrame(out, "archive long, offset long, record binary"), [o for _, o, _ in out]

    records = [b"record %d " % i + b"x" * (9_000 + 331 * i % 5_000) for i in range(120)]
    records[50] = records[40]
    first, offsets = packed(records)
    for damage, want in ((lambda r: r[:7] + r[8:], {(7, "missing")}),
                         (lambda r: r[:7] + r[8:90] + [b"short"] + r[91:], {(7, "missing"), (90, "changed")}),
                         (lambda r: r[1:-1], {(0, "missing"), (119, "missing")})):
        found = archives.audit_replicas(first, packed(damage(records))[0]).collect()
        assert sorted((r["offset"], r["finding"]) for r in found) == sorted((offsets[i], f) for i, f in want)
    found = archives.audit_replicas(first, packed(records[:7] + [b"one more"] + records[7:])[0]).collect()
    assert [(r["offset"], r["finding"]) for r in found] == [(offsets[7], "added")]
    twice = first.unionByName(first.where(F.col("offset") == offsets[3]))
    assert [r["finding"] for r in archives.audit_replicas(first, twice).collect()] == ["added"]


def test_a_long_text_of_numbers_and_addresses_is_searched_whole(spark):
    # Made-up addresses and numbers, about 500,000 characters each.
    texts = {1: "12 345, " * 62_500, 2: "a1@b.example 1.2.3.4; " * 22_000 + "end"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    started = time.monotonic()
    for r in private_data.list_private(rows).collect():
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in expected.base_spans(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(rows).collect()}
    assert clean[2] == "[EMAIL] [IP]; " * 22_000 + "end"
    assert time.monotonic() - started < 300


def test_empty_tables_give_empty_results(docs, labels, spark):
    none = docs.where("false")
    path = f"{FOLDER}/{packing.VOCABULARY_FILE}"
    for result in (quality.judge_quality(none, labels), packing.pack_texts(none, path), private_data.list_private(none),
                   byte_pairs.round_trip_digests(none, f"{FOLDER}/{byte_pairs.WORD_FILE}"), overlap.group_overlapping(none),
                   toxicity.score_toxicity(none, labels), languages.label_languages(none), repeats.remove_repeats(none),
                   neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark):
    rows = corpus_pipeline.run(spark, data_dir())
    kept = {r["doc_id"] for r in rows.select("doc_id").distinct().collect()}
    docs = read_table(spark, data_dir(), "documents")
    assert 0.5 * docs.count() < len(kept) < docs.count()
    groups = {r["component_id"] for r in overlap.group_overlapping(docs).collect()}
    assert len(kept) <= len(groups)


def test_documents_loaded_twice_keep_their_text(spark, tmp_path):
    # Made-up texts, long enough to be cut as repeated passages if two copies of them were left.
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(80))) for k in range(4)] + [(4, None), (5, "")]
    docs = spark.createDataFrame(rows + rows[1:] + rows[:2], "doc_id long, text string")
    kept = overlap.keep_one_of_each(docs)
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    lengths = {r["doc_id"]: r["n"] for r in corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert sorted(lengths) == list(range(6)) and all(lengths[k] > 80 for k in range(4))
