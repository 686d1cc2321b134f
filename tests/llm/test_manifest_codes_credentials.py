"""Dataset manifests, vector codes and secret scans against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import codes, credentials, manifest, queries

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, row int"
VECTORS = "vec_id long, embedding array<float>, label int, code string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([sha(*last[n : n + 16]) for n in range(0, len(last), 16)])
    return found


def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], DOCS)


@pytest.fixture(scope="module")
def records():
    """One source of three levels, runs of 1 and 16, a lone document, odd and repeated rows."""
    rows = [(n * 3, "big", "en", n, f"Text {n}") for n in range(273)]
    rows += [(1000 + n, "even", None, None, None) for n in range(16)]
    rows += [(2000, None, "en", 0, ""), (2001, "é", "fr", 2, "éà"), (None, "odd", "en", 1, "x")]
    return rows + [(2002, "odd", "en", 1, "same")] * 3


def test_manifest_equals_a_tree_built_in_order(spark, records):
    built = manifest.build(documents(spark, records))
    trees = {}
    for row in records:
        fields = ("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)
        trees.setdefault(row[1], []).append((row[0] if row[0] is not None else -1, sha(*fields)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = {name: levels([own for _, own in sorted(trees[name])]) for name in names}
    top = levels([grown[name][-1][0] for name in names])
    assert built.root == top[-1][0]
    path = F.col("path")
    found = manifest.prove(built).select(
        "doc_id", "leaf", "subroot", manifest.proof(path), manifest.fold(F.col("leaf"), path)
    )
    want = []
    for place, name in enumerate(names):
        for rank, (doc_id, own) in enumerate(sorted(trees[name])):
            siblings = []
            for tree, at in ((grown[name], rank), (top, place)):
                for level in tree[:-1]:
                    start = at - at % 16
                    siblings += level[start:at] + level[at + 1 : start + 16]
                    at //= 16
            want.append((None if doc_id < 0 else doc_id, own, grown[name][-1][0], "".join(siblings), top[-1][0]))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_some_leaves_are_proved_alone_and_changed_ones_fail(spark, records):
    changed = manifest.leaf(text=F.lower("text"))
    built = manifest.build(documents(spark, records).withColumn("seen", changed), carried=["doc_id", "seen"])
    asked = built.sources.leaves.where("row.doc_id in (0, 600, 2000)")
    rows = manifest.prove(built, asked).select(
        "doc_id", manifest.fold(F.col("seen"), F.col("path")).alias("root")
    ).collect()
    assert {r.doc_id: r.root == built.root for r in rows} == {0: False, 600: False, 2000: True}


def test_manifest_of_nothing(spark):
    built = manifest.build(documents(spark, []))
    assert built.root is None and manifest.prove(built).count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 16])
def test_transform_scales_distances_and_finds_the_first_nearest_entry(width):
    pick = np.random.default_rng(width)
    parts, entries = pick.integers(-9, 9, (500, width)), pick.integers(-9, 9, (20, width))
    entries[7] = entries[3]
    plain = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    turned = codes.transform(parts)
    assert turned.dtype == parts.dtype
    entry, distance = codes.nearest_entries(turned, codes.transform(entries))
    assert (entry == plain.argmin(axis=1)).all()
    assert (distance == plain.min(axis=1) * turned.shape[1]).all()


def test_transform_starts_with_the_sum_and_ends_with_alternating_signs():
    turned = codes.transform(np.array([[5, 1, 2, 7]]))
    assert turned[0, 0] == 15 and turned[0, 3] == 5 - 1 + 2 - 7


def plain_codes(kept, parts, entries, rounds):
    x = np.floor(np.array(kept, float) * 256).astype(np.int64).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        gaps = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = gaps.argmin(axis=2)
        if last == rounds:
            return books, nearest, gaps.min(axis=2).sum(axis=1)
        for part in range(parts):
            for entry in set(nearest[:, part].tolist()):
                own = x[nearest[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)


def test_codes_equal_a_plain_version(spark, tmp_path):
    pick = np.random.default_rng(5)
    vectors = [pick.normal(size=32).astype(np.float32).tolist() for _ in range(150)]
    vectors[100:110] = [vectors[3]] * 10
    rows = [(n, vector, n % 3 or None, "clash") for n, vector in enumerate(vectors)]
    broken = [None, [], [None] * 32, [float("nan")] * 32, [1.0] * 31 + [float("-inf")]]
    rows += [(500 + n, vector, 1, None) for n, vector in enumerate(broken)]
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in queries.compress_vectors(spark, str(tmp_path)).collect()}
    books, nearest, errors = plain_codes(vectors, 16, 64, 2)
    assert set(found) == set(range(150))
    for n, row in found.items():
        assert row.code == bytes(nearest[n].tolist()).hex() and row.error == errors[n]
        assert row.label_error == sum(e for m, e in enumerate(errors) if m % 3 == n % 3)
        assert row.codebooks_sha256 == sha(",".join(map(str, books.ravel().tolist())))


def test_codes_of_few_short_and_no_vectors(spark):
    rows = [(2, [1.0, 2.0, 3.0], 0, ""), (None, [1.0], 0, ""), (1, [1e30, 0.0, 0.0], 0, "")]
    kept, books = codes.train(spark.createDataFrame(rows, VECTORS), parts=2)
    assert books.entries.tolist() == [[[256, 512], [256, 0]], [[768, 0], [0, 0]]]
    coded = kept.select("vec_id", codes.encode(F.col("embedding"), books).alias("c")).select("vec_id", "c.*")
    assert {tuple(r) for r in coded.collect()} == {(2, "0000", 0), (None, "0101", 0)}
    assert codes.train(spark.createDataFrame([], VECTORS))[1] is None


# All credentials below are made up for the tests.
TEXTS = [
    None, "", "no secret here", "password = hunter22 and Token:'abc' then API-key=1234567",
    "é PASSWD\":  \"a.b/c+d=\" api_key=short apikey=longenough", "AKIA" + "Q7" * 8, "xAKIA" + "Q7" * 7 + " AKIAAKIA",
    "0123456789abcdef01234567 0123456789abcdef0123456 " + "f" * 300, "toKen=token=secret:password", "pass\nword=abcdef",
    "\u017fecret=abcdefg to\u212aen=abcdefg", "x" * 3_000_000 + " secret=abcdef", "-----BEGIN RSA PRIVATE KEY-----",
]


def test_secrets_equal_a_full_scan(spark):
    rows = [(n % 10 if n else None, text, "clash") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = [(r.row.text, [tuple(s) for s in r.found]) for r in credentials.find(docs).collect()]
    want = []
    for text in TEXTS:
        spans = [
            (m.start(), n, m.end(), rule.kind)
            for n, rule in enumerate(credentials.RULES)
            for m in re.compile(rule.pattern, re.ASCII).finditer(text or "")
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        ]
        want.append((text, [(kind, start, end) for start, _, end, kind in sorted(spans)]))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert sum(len(spans) for _, spans in found) == 9
    assert credentials.find(docs.where("false")).count() == 0


@pytest.mark.parametrize(
    "pattern, sets",
    [
        ("abcd", [["abc", "bcd"]]),
        ("(abc|xyz)+", [["abc"], ["xyz"]]),
        ("ab?cd", [["abc", "bcd"], ["acd"]]),
        ("abc.*def", [["abc", "def"]]),
        ("(?i:ABC)[a-z]+", [["abc"]]),
        ("(abc)?", [[]]),
        ("abc|x", [[]]),
        ("[0-9a-f]{24,}", [[]]),
        ("ñab", [["\xc3\xb1a", "\xb1ab"]]),
    ],
)
def test_trigrams_that_a_pattern_requires(pattern, sets):
    assert credentials.required_trigrams(pattern) == frozenset(map(frozenset, sets))


def test_only_documents_that_complete_a_set_are_candidates(spark):
    docs = spark.createDataFrame(
        [(1, "a password"), (2, "pass the word"), (3, "to"), (4, "ken"), (5, "TOKEN"), (6, None)],
        "doc_id long, text string",
    )
    required = {"assign": credentials.required_trigrams(credentials.ASSIGN.pattern)}
    trigrams = sorted({t for s in required["assign"] for t in s})
    likely = credentials.candidates(credentials.index(docs, trigrams), required)
    assert {r.doc_id for r in likely.collect()} == {1, 5}
