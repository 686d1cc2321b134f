"""Secrets in texts, by an inverted index of trigrams.

A rule is a regular expression. From its parts one can tell which trigrams every match
must contain: all of one of several sets. The index lists, for each trigram, the
documents that have it. Documents whose lists complete one of a rule's sets are
candidates, and only on these does the rule run. Rules that any text might match, such as
long runs of hexadecimal digits, have no such sets and run on all texts.

Trigrams are taken from the bytes of a text with ASCII letters in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """What a secret looks like. Matches whose ``group`` is shorter than ``least`` do not count."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


ASSIGN = Rule(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    least=6,
    group=2,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=20)
# Whole runs of digits; shorter ones are skipped at once instead of being matched and dropped.
HEX = Rule("hex", r"[0-9a-f]{24,}")
RULES = (
    ASSIGN,
    ACCESS,
    HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)

Sets = frozenset[frozenset[str]]  # a match has all trigrams of one of these sets
ANY: Sets = frozenset([frozenset()])
_MOST_TEXTS, _MOST_SETS = 64, 64


def required_trigrams(pattern: str) -> Sets:
    """The sets of trigrams of which every match of ``pattern`` has one; ``ANY`` if unknown."""
    return _sequence(_parser.parse(pattern, re.ASCII))[1]


def _least(sets: Iterable[frozenset[str]]) -> Sets:
    """Without the sets that include another one."""
    sets = set(sets)
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _both(a: Sets, b: Sets) -> Sets:
    if len(a) * len(b) > _MOST_SETS:  # either is right; take the one that asks for more
        return max(a, b, key=lambda sets: min(map(len, sets)))
    return _least(x | y for x in a for y in b)


def _of_texts(texts: Iterable[str]) -> Sets:
    return _least(frozenset(t[n : n + 3] for n in range(len(t) - 2)) for t in texts)


def _sequence(items) -> tuple[set[str] | None, Sets]:
    """All texts that ``items`` match, None if too many, and the trigrams that they require."""
    run, found, whole = {""}, ANY, True
    for item in items:
        texts, sets = _item(*item)
        if texts is not None and len(run) * len(texts) <= _MOST_TEXTS:
            run = {a + b for a in run for b in texts}
            continue
        found, whole = _both(_both(found, _of_texts(run)), sets), False
        run = texts or {""}
    return (run if whole else None), _both(found, _of_texts(run))


def _item(kind, value) -> tuple[set[str] | None, Sets]:
    if kind is sre.LITERAL:
        return {_fold(chr(value))}, ANY
    if kind is sre.AT:
        return {""}, ANY
    if kind is sre.SUBPATTERN:
        return _sequence(value[-1])
    if kind is sre.IN and all(k in (sre.LITERAL, sre.RANGE) for k, _ in value):
        spans = [(v, v) if k is sre.LITERAL else v for k, v in value]
        if sum(high - low + 1 for low, high in spans) <= _MOST_TEXTS:
            return {_fold(chr(c)) for low, high in spans for c in range(low, high + 1)}, ANY
    if kind is sre.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        sets = _least(s for _, own in found for s in own)
        if all(texts is not None for texts, _ in found):
            return set().union(*(texts for texts, _ in found)), sets
        return None, sets if len(sets) <= _MOST_SETS else ANY
    if kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
        low, high, items = value
        texts, sets = _sequence(items)
        if texts is not None and high == 1:
            return texts | ({""} if low == 0 else set()), sets if low else ANY
        return None, sets if low else ANY
    return None, ANY


def _fold(text: str) -> str:
    """``text`` as the index has it: one character for each byte, capitals of ASCII made small."""
    return text.encode().lower().decode("latin-1")


_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int32)
_STRETCH = 1 << 21  # bytes indexed at once


def _number(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


def index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The postings of ``trigrams``: ``trigram, doc_id`` for each text that has one.

    A new rule may need further trigrams; others are never asked for and not listed.
    """
    wanted = np.zeros(1 << 24, bool)
    wanted[[_number(t) for t in trigrams]] = True
    packed = np.packbits(wanted)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            found = [np.zeros((0, 2), np.int64)]
            for start in range(bounds[0], bounds[-1], _STRETCH):
                part = _SMALL[data[start : min(start + _STRETCH + 2, bounds[-1])]]
                codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
                at = np.flatnonzero(wanted[codes])
                doc = np.searchsorted(bounds, at + start, "right") - 1
                inside = at + start + 3 <= bounds[doc + 1]
                found.append(np.unique(np.stack([codes[at], doc], axis=1)[inside], axis=0))
            codes, doc = np.unique(np.concatenate(found), axis=0).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.astype(np.int32)), batch.column(0).take(pa.array(doc))], ["trigram", "doc_id"]
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
        .mapInArrow(post, "trigram int, doc_id long")
    )


def candidates(postings: DataFrame, required: dict[str, Sets]) -> DataFrame:
    """``doc_id, kinds``: documents whose postings complete a set, and the rules they do it for."""
    has = F.collect_set("trigram")
    asked = sorted({_number(t) for sets in required.values() for s in sets for t in s})
    found = postings.where(F.col("trigram").isin(asked)).groupBy("doc_id").agg(has.alias("has"))

    def completed(sets: Sets):
        every = [F.array(*map(F.lit, sorted(map(_number, s)))) for s in sorted(sets, key=sorted)]
        return F.exists(F.array(*every), lambda s: F.size(F.array_except(s, F.col("has"))) == 0)

    kinds = F.array_compact(F.array(*(F.when(completed(sets), F.lit(kind)) for kind, sets in required.items())))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row, found``: every row of ``docs`` (``doc_id``, ``text``) and the secrets of its text.

    ``found`` lists ``kind, start, end`` by start, then in the order of ``rules``; places
    count characters, the end being the first after the secret. Matches of one rule do not
    overlap. A null text has none. Rows that repeat an id, or lack one, are searched for
    what any row of that id could hold, so they lose nothing. An empty table gives no rows.
    """
    required = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    always = {kind for kind, sets in required.items() if sets == ANY}
    indexed = {kind: sets for kind, sets in required.items() if sets != ANY}

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def verify(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        patterns = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        found = []
        for text, own in zip(texts, kinds):
            text, own = text.as_py() or "", always.union(own.as_py() or ())
            spans = [
                (match.start(), order, match.end(), rule.kind)
                for order, (rule, pattern) in enumerate(patterns)
                if rule.kind in own
                for match in pattern.finditer(text)
                if match.end(rule.group) - match.start(rule.group) >= rule.least
            ]
            found.append([{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    rows = docs.select(F.struct("*").alias("row"))
    kinds = F.lit(None).cast("array<string>")
    if indexed:
        trigrams = sorted({t for sets in indexed.values() for s in sets for t in s})
        likely = candidates(index(docs, trigrams), indexed)
        rows = rows.join(likely, F.col("row.doc_id").cast("long").eqNullSafe(likely["doc_id"]), "left")
        kinds = F.col("kinds")
    return rows.select("row", verify("row.text", kinds).alias("found"))
