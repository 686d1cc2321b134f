"""The corpus operators against brute force, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import (
    fingerprints, html, mixing, neardup, neighbours, packing, passages, quality, repeats, similar, toxicity,
)
from clicklens.llm.shingles import bag_of, bag_similarity
from clicklens.llm.similar import similar_groups
from clicklens.llm.tokens import Encoder, read_vocabulary

SCHEMA = "doc_id long, text string, source string, size int, n_chars long"
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "se") for b in "rnlst" for c in ("", "ka", "po", "di")]


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS).capitalize() + " " + " ".join(pick.choices(WORDS, k=8)) + "." for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, edits, shared passages, odd rows and columns named like results."""
    texts = [prose(n, 30) for n in range(8)]
    edited = texts[0].split(" ")
    edited[40] = "changed"
    shared = prose(99, 12)
    rows = [(n, text) for n, text in enumerate(texts)]
    rows += [(10, texts[1]), (11, " ".join(edited)), (12, texts[2].upper())]
    rows += [(20, prose(20, 10) + "\n" + shared), (21, prose(21, 10) + " " + shared + " " + prose(22, 10))]
    rows += [(30, None), (31, ""), (32, "..."), (33, "word"), (None, "no id"), (34, "é " * 30_000)]
    return spark.createDataFrame(
        [(i, t, f"s{(i or 0) % 3}" if i != 5 else None, 7, len(t or "")) for i, t in rows], SCHEMA
    ).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    rows = neardup.near_duplicates(docs).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == docs.count()
    assert found[10] == 1 and found[11] == 0 and found[12] == 2 and found[None] is None
    assert found[30] == found[31] == 30 and found[32] == 32
    assert all(found[n] == n for n in range(8))
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*found.values()}
    assert neardup.near_duplicates(nothing).count() == 0


def test_every_pair_that_meets_is_compared(spark):
    # Three pairs of near copies of one template share their only bucket with a text that leads
    # it first and is like none of them.
    template = prose(50, 20).split(" ")
    rows = [(0, prose(51, 20))]
    for n in range(2, 8):
        own = [f"own{n // 2}x{word}" if place % 20 == 0 else word for place, word in enumerate(template)]
        rows.append((n, " ".join([*own, f"end{n}"])))
    texts = spark.createDataFrame(rows, "id long, text string")
    same = lambda bags: np.ones((len(bags), 1))
    found = similar_groups(texts, same, bands=1, shingle=5, least=0.8).collect()
    assert {r.id: r.group for r in found} == {0: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6}


def test_texts_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    # Each text has its own words at some places, so two share about two thirds of their shingles.
    template = prose(52, 30).split(" ")
    rows = []
    for n in range(50):
        own = [f"own{n}x{place}" if place % 50 == n else word for place, word in enumerate(template)]
        rows.append((n, " ".join(own)))
    rows.append((50, rows[49][1] + " end"))
    texts = spark.createDataFrame(rows, "id long, text string")
    bag = [bag_of(text, 5) for _, text in rows]
    likeness = [bag_similarity(bag[a], bag[b]) for a in range(50) for b in range(a)]
    assert 0.6 < min(likeness) and max(likeness) < 0.8
    compared, verified = [], similar._verified
    monkeypatch.setattr(
        similar, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest)
    )
    found = similar_groups(texts, neardup.bag_minhash, bands=16, shingle=5, least=0.8).collect()
    assert {r.id: r.group for r in found} == {n: min(n, 49) for n in range(51)}
    assert sum(compared) < 300  # of 1,275 pairs


def test_long_texts_just_below_the_least_similarity_are_not_compared_in_pairs(spark, monkeypatch):
    # Too long for a sample to tell that about three quarters of shared shingles are too few.
    pick, template, rows = random.Random(9), prose(53, 150).split(" "), []
    for n in range(40):
        own = list(template)
        for place in pick.sample(range(len(own)), 19):
            own[place] = f"own{n}x{place}"
        rows.append((n, " ".join(own)))
    rows.append((40, rows[39][1] + " more"))
    bag = [bag_of(text, 5) for _, text in rows]
    likeness = [bag_similarity(bag[a], bag[b]) for a in range(40) for b in range(a)]
    assert 0.7 < min(likeness) and max(likeness) < 0.8
    compared, verified = [], similar._verified
    monkeypatch.setattr(
        similar, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest)
    )
    texts = spark.createDataFrame(rows, "id long, text string")
    found = similar_groups(texts, neardup.bag_minhash, bands=16, shingle=5, least=0.8).collect()
    assert {r.id: r.group for r in found} == {n: min(n, 39) for n in range(41)}
    assert compared[-1] <= 1 and sum(compared) < 150  # of 820 pairs


def test_small_buckets_share_blocks_of_bounded_size(spark):
    pairs = spark.range(6_000).select(F.col("id").alias("bucket"), F.lit(1).alias("lefts"), F.lit(1).alias("rights"))
    cells = pairs.groupBy(similar._cell(F.lit(0), F.lit(0), 6_000).alias("cell")).count().collect()
    assert sum(r["count"] for r in cells) == 6_000
    assert max(r["count"] for r in cells) < 3 * similar.BLOCK


def test_samples_lose_no_similar_text():
    sizes, texts = (30, 200, 450, 700, 3_000), []
    for size in sizes:
        words = prose(size, size).split(" ")
        texts += [" ".join(words), " ".join(words[: -max(1, size // 12)]), " ".join(words[: size // 2])]
    samples = [similar._sample(*bag_of(text, 5)) for text in texts]
    sampled = similar._Sampled(samples, 0.8)
    for n, text in enumerate(texts):
        others = np.array([other for other in range(len(texts)) if other != n])
        close = [other for other in others if bag_similarity(bag_of(text, 5), bag_of(texts[other], 5)) >= 0.8]
        assert sampled.like(n, others).tolist() == close


def test_needed_texts_are_found_without_a_shuffle(spark):
    texts = spark.range(-3_000, 3_000).select("id", F.col("id").cast("string").alias("text"))
    ids = spark.range(-2_990, 3_000, 30)
    found = similar._holding(texts, ids)
    assert {r.id for r in ids.collect()} <= {r.id for r in found.collect()}
    assert found.count() < 220
    assert similar._holding(texts, ids.limit(0)).count() == 0
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(3)
    shingles = np.sort(pick.integers(0, 2**63, 200).astype(np.uint64))
    a, b = pick.integers(1, 9, 200), pick.integers(1, 9, 200)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert bag_similarity((shingles, a), (shingles, b)) == pytest.approx(exact)
    keys = [shingles ^ np.uint64(n) for n in range(200)]
    left, right = (neardup.bag_minhash([(k, w) for k in keys]) for w in (a, b))
    assert (left == right).mean() == pytest.approx(exact, abs=0.02)


def test_repeated_passages(docs, nothing):
    rows = {r.row.doc_id: r for r in passages.cut_passages(docs).collect()}
    shared = prose(99, 12)
    assert shared in rows[20].text and rows[20].passages == 0
    assert rows[21].passages == 1 and rows[21].text == prose(21, 10) + " " + prose(22, 10)
    assert rows[10].text == "" and rows[30].text is None and rows[None].text == "no id"
    left = passages.drop_passages(docs)
    assert left.columns == docs.columns and left.where("doc_id = 10").count() == 0
    assert left.where("n_chars <> length(text)").count() == 0
    assert passages.drop_passages(nothing).count() == 0


def test_passages_go_from_their_first_shared_word_to_their_last(spark):
    source = prose(70, 30).split(" ")
    rows, left = [(0, " ".join(source))], {}
    for n, length in enumerate((39, 40, 45, 57, 70), 1):
        # starts and ends inside sentences, between words that occur nowhere else
        around = [prose(70 + n, 12) + f" before{n}", f"after{n} " + prose(80 + n, 12)]
        rows.append((n, " ".join([around[0], *source[13 * n + 4 : 13 * n + 4 + length], around[1]])))
        left[n] = " ".join(around) if length >= 40 else rows[-1][1]
    found = passages.cut_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.text for r in found} == {0: rows[0][1], **left}


def test_runs_of_whole_copies_are_not_looked_up(spark):
    text, other = prose(90, 20), prose(91, 20)
    rows = [(1, text), (2, text.upper()), (3, f"{other} {text}"), (4, other), (4, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in passages._earlier_runs(docs, 40).collect()}
    words = len(text.split())
    assert {n: r.copied for n, r in found.items()} == {2: words, 3: None, 4: words}
    assert found[2].places is None and len(found[3].places) == words - 19
    left = sorted((r.row.doc_id, r.text) for r in passages.cut_passages(docs).collect())
    assert left[:3] == [(1, text), (2, ""), (3, other)]


def test_repeated_strings_match_brute_force(spark, docs, nothing):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id is not null").collect()}
    texts[34] = texts[34][:3_000]
    some = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    length = 60
    count = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    rows = repeats.remove_repeats(some, length=length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, gone = texts[row.doc_id], set()
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert sum(r.end - r.start for r in row.removed) == len(gone)
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(nothing).count() == 0


def test_packing_keeps_every_token_once(docs, nothing):
    encoder = Encoder(read_vocabulary())
    rows = packing.pack(docs, buffer_tokens=5_000).collect()
    windows, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        windows[row.sequence_id].append(row)
        pieces[row.doc_id].append(row)
    for held in windows.values():
        end = 0
        for row in sorted(held, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end == row.context <= 2048 and end & (end - 1) == 0
    for row in docs.collect():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces[row.doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*encoder.encode(row.text or ""), 1]
    assert packing.pack(nothing).count() == 0


def test_added_tokens_are_one_id_inside_texts():
    encoder = Encoder(read_vocabulary())
    assert encoder.encode("a <|endoftext|> b").tolist() == [64, 220, 50256, 275]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up texts with the token in odd places
    for text in ("<|endoftext|>", "x  <|endoftext|>\n\n<|endoftext|><|endoftext|> é", "<|endoftext|", "a  b \n"):
        assert encoder.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_mixing_meets_targets(spark, nothing):
    pick = random.Random(5)
    rows = [(n, "w " * pick.choice((1, 5, 40, 300)), pick.choice("aaaabc"), 0, 0) for n in range(900)]
    rows += [(900, None, None, 0, 0), (901, "x y", None, 0, 0), (902, "", "a", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows) and mixed[0].copies in (0, 1, 2)
    taken, target = collections.Counter(), {}
    for row in mixed:
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
        assert row.target <= 2 * row.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in mixed}
    whole = mixing.take(docs)
    assert whole.columns == docs.columns and whole.count() == sum(r.copies for r in mixed)
    assert mixing.mix(nothing).count() == 0


def test_fingerprints_follow_edits(docs, nothing):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0), reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for row, following in zip(rows, rows[1:] + rows[:1]):
        text, half = row.text or "", len(row.text or "") // 2
        edited = text[: len(text) - half] + (following.text or "")[:half]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[row.doc_id].n_chars == len(text)
    assert found[1].fingerprint == found[10].fingerprint != found[2].fingerprint
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One  <b>two</b>
    three.<div class="ad-banner">Buy</div><p>Four</article><div id=comments><p>First!</p></div>
    <footer>&copy; us</footer></body></html>"""
    assert html.main_text(page) == "A & B\nOne two three.\nFour"
    assert html.main_text("<p>caf&eacute;") == "café"
    assert [html.main_text(p) for p in (None, "", "<nav>x</nav>", "<!-- open")] == ["", "", "", ""]


def test_nearest_vectors(spark):
    pick = np.random.default_rng(1)
    data = pick.normal(size=(1_500, 16))
    data[100:140] = data[99]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(data)]
    rows += [(5_000, None), (5_020, [0.0] * 16), (5_040, [float("nan")] * 16), (None, data[0].tolist()), (5_060, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=10, block=400).orderBy("rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = 0
    for query in range(0, 1_500, 20):
        scores = (data * data[query]).sum(axis=1)
        exact = [n for n in np.lexsort((np.arange(1_500), -scores)).tolist() if n != query][:10]
        hits += len(set(exact) & set(found[query]))
    assert len(found) == 75 and hits >= 0.9 * 750
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_labels_are_learnt(spark):
    pick = random.Random(2)
    rows, labels = [], []
    for n in range(600):
        words, bad, insult = prose(n, 6).split(" "), n % 5 == 0, n % 3 == 0
        if insult:
            # invented insults, some misspelt
            words[pick.randrange(len(words))] = pick.choice(["grobblesnark", "grobblesnerk", "grobbelsnark"])
        rows.append((n, " ### ".join(words) if bad else " ".join(words)))
        labels.append((n, int(insult), int(not bad)))
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, toxic int, good int")
    held = lambda n: zlib.crc32(str(n).encode()) % 4 == 2
    known = table.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
    truth = {n: (toxic, good) for n, toxic, good in labels}
    for at, (module, score) in enumerate(((toxicity, toxicity.toxicity), (quality, quality.quality))):
        name = ("toxic", "good")[at]
        model = module.train(docs, known.select("doc_id", F.col(name).alias("label")))
        scored = docs.select("doc_id", score(F.col("text"), docs, model).alias("s")).collect()
        assert len(scored) == len(rows) and all(0 <= r.s <= 1 for r in scored)
        tested = [(r.s >= 0.5) == truth[r.doc_id][at] for r in scored if r.doc_id < 600 and held(r.doc_id)]
        assert np.mean(tested) > 0.95
        unlabelled = module.train(docs, known.limit(0).select("doc_id", F.col(name).alias("label")))
        assert unlabelled.score("any text") == 0.5


def test_training_needs_little_memory():
    words = [f"{n * 7919 % 1_000_003:x}{n:x}q" for n in range(60_000)]
    texts = [" ".join(words[n::100]) for n in range(100)]
    tracemalloc.start()
    toxicity.train_vectors(texts, [n % 2 for n in range(100)], steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 85_000_000


def test_similarity_of_texts_without_words():
    assert bag_similarity(bag_of("", 5), bag_of("?", 5)) == 1.0
    assert bag_similarity(bag_of("a b", 5), bag_of("a b c", 5)) == 0.0


def test_blocks_find_the_links_of_brute_force(spark, monkeypatch):
    """Many texts of one template around the least similarity, in more parts than one."""
    from clicklens.llm import similar

    monkeypatch.setattr(similar, "BLOCK", 12)
    monkeypatch.setattr(similar, "PART", 12)
    pick, template, rows = random.Random(8), prose(90, 12).split(" "), []
    for n in range(90):
        own = list(template)
        for place in pick.sample(range(len(own)), n % 4):
            own[place] = f"own{n}x{place}"
        rows.append((n, " ".join(own)))
    bags = [bag_of(text, 5) for _, text in rows]
    want = list(range(len(rows)))
    for _ in rows:
        for a, b in ((a, b) for a in range(len(rows)) for b in range(a)):
            if want[a] != want[b] and bag_similarity(bags[a], bags[b]) >= 0.93:
                want[a] = want[b] = min(want[a], want[b])
    texts = spark.createDataFrame(rows, "id long, text string")
    found = similar_groups(texts, neardup.bag_minhash, bands=16, shingle=5, least=0.93).collect()
    assert [r.group for r in sorted(found)] == want and 1 < len(set(want)) < 80


def test_sketches_of_similar_texts_agree_often_enough():
    from clicklens.llm.similar import least_agreement

    assert 34 <= least_agreement(64, 0.8) <= 37 and least_agreement(1, 0.8) == 0


def test_endless_white_space_is_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 9_999 + "x", "\t " * 5_000 + "<|endoftext|> y"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(read_vocabulary())
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sizes = {r.doc_id: r.doc_tokens for r in pieces.select("doc_id", "doc_tokens").distinct().collect()}
    assert sizes == {n: len(encoder.encode(text)) + 1 for n, text in enumerate(texts)}


def test_chosen_runs_are_the_least_of_each_stretch():
    hashes = np.random.default_rng(3).integers(1, 2**63, 300).astype(np.uint64)
    for size in (0, 1, 20, 21, 300):
        for reach in (1, 2, 8, 21):
            found = hashes[:size]
            least = {start + int(found[start : start + reach].argmin()) for start in range(size - reach + 1)}
            assert passages._chosen(found, reach).tolist() == sorted(least)
