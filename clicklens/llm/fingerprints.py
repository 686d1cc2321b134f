"""Document fingerprints that survive edits, by I-Match over many random lexicons.

A term takes part if its inverse document frequency lies in a band: terms of nearly
every document say nothing, and terms of next to no document are as often slips as
words. The sorted distinct terms that a text shares with a lexicon are hashed into one
number. One lexicon would change its number with any edit, so there are many, each a
random part of all terms, from half of them down to a few thousandths: texts of any
length have some lexicons that hold only a few of their terms, and an edit leaves many
of those alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shingles import STEP, chunks, hashed_words, mix

FAMILIES = 32
HALVINGS = 10  # the lexicons of a family hold 1/1, 1/2, ... 1/512 of the terms, each half of the last

# The shares of documents that a term of the band may be in. As a document has a few
# hundred terms on average, at most a few hundred / LEAST terms can reach the lower
# bound, however large the corpus: that bounds the list of terms that tasks share.
LEAST, MOST = 0.001, 0.2


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``term, docs``: in how many texts each hashed word occurs, over all documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for part in chunks(frame["text"]):
                hashes, bounds = hashed_words(part)
                found += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            terms, docs = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "docs": docs})

    return (
        docs.select("text")
        .mapInPandas(count, "term long, docs long")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"))
    )


@dataclass
class Lexicons:
    """The terms of the band, sorted. Which lexicons hold a term follows from its hash."""

    terms: np.ndarray

    def fingerprint(self, words: np.ndarray) -> np.ndarray:
        """A number for each lexicon, 0 where the text has no term of it.

        A text without any term of the band is known by all its words.
        """
        words = np.unique(words)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            known = words[self.terms[at] == words]
            words = known if len(known) else words
        numbers = np.zeros((HALVINGS, FAMILIES), np.uint64)
        for start in range(0, len(words), 4096):
            term = words[start : start + 4096, None]
            draw, value = mix(term ^ _SEEDS), mix(term + STEP)
            for n in range(HALVINGS):
                held = np.where(draw <= _MOST >> np.uint64(n), value, 0)
                numbers[n] ^= np.bitwise_xor.reduce(held, axis=0)
        return (mix(numbers.ravel()) >> np.uint64(48)).astype(np.uint16)


_SEEDS = mix(np.arange(1, FAMILIES + 1, dtype=np.uint64) * STEP)
_MOST = np.uint64(2**64 - 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of families whose smallest lexicon that either text has terms of agrees.

    That lexicon holds next to one term of the two texts, so the share is close to the
    share of their terms that they have in common. Two empty texts are alike.
    """
    a, b = a.reshape(HALVINGS, FAMILIES), b.reshape(HALVINGS, FAMILIES)
    used = (a != 0) | (b != 0)
    smallest = HALVINGS - 1 - used[::-1].argmax(axis=0)
    family = np.arange(FAMILIES)
    return float((a[smallest, family] == b[smallest, family]).mean())


def build_lexicons(docs: DataFrame) -> Lexicons:
    """The terms of ``docs`` whose document frequency lies in the band."""
    total = docs.count()
    rows = (
        document_frequencies(docs)
        .where((F.col("docs") >= max(2.0, LEAST * total)) & (F.col("docs") <= MOST * total))
        .select("term")
        .toPandas()
    )
    return Lexicons(np.sort(rows["term"].to_numpy(np.int64).view(np.uint64)))


def with_next(docs: DataFrame, most_chunks: int = 4_096) -> DataFrame:
    """Rows of ``doc_id, text`` in chunks of neighbouring ids, for a walk from each to the next.

    Returns ``chunk, edge, doc_id, text``, each chunk whole in one partition and in
    order: by falling id, ties by text, rows without an id last. A chunk ends with a
    copy, marked ``edge``, of the first row of the next; the last chunk with that of
    the first. Only the chunks' first ids reach the driver.
    """
    parts = max(1, min(most_chunks, docs.count() // 1_000))
    shares = [n / parts for n in range(1, parts)]
    cuts = docs.approxQuantile("doc_id", shares, 0.1 / parts) if shares else []
    cuts = sorted({int(cut) for cut in cuts}, reverse=True)
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("doc_id")) if cuts else F.array()
    last = F.col("doc_id").isNull()
    rows = docs.withColumn("chunk", F.when(last, len(cuts) + 1).otherwise(F.size(above)))
    firsts = rows.groupBy("chunk").agg(F.max("doc_id").alias("first")).orderBy("chunk").collect()
    if not firsts:
        return rows.select("chunk", F.lit(False).alias("edge"), "doc_id", "text")
    edges = docs.sparkSession.createDataFrame(
        [(row.chunk, row.first, firsts[n - 1].chunk) for n, row in enumerate(firsts)],
        "chunk int, first long, before int",
    )
    own = F.struct("chunk", F.lit(False).alias("edge"))
    copy = F.struct(F.col("before").alias("chunk"), F.lit(True).alias("edge"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first"))
    return (
        rows.join(F.broadcast(edges), "chunk")
        .select(F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))).alias("to"),
                "doc_id", "text")
        .select("to.chunk", "to.edge", "doc_id", "text")
        .repartition("chunk")
        .sortWithinPartitions("chunk", "edge", F.col("doc_id").desc_nulls_last(), "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id``, ``text``) and how they bear a heavy edit.

    The edit replaces the last half of a text's characters by the first as many of
    the next document, in the order of falling ids; after the last comes the first.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts are empty; equal texts have equal
    fingerprints; rows that repeat an id, or lack one, are documents of their own.
    Other columns are not used. An empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    lexicons = docs.sparkSession.sparkContext.broadcast(build_lexicons(rows))

    def prints(texts: list[str]) -> list[np.ndarray]:
        found = []
        for part in chunks(texts):
            hashes, bounds = hashed_words(part)
            for text, start, end in zip(part, bounds[:-1], bounds[1:]):
                own = hashes[start:end]
                if text and not len(own):  # no words: known by the text itself
                    own = np.frombuffer(hashlib.sha256(text.encode()).digest()[:8], np.uint64)
                found.append(lexicons.value.fingerprint(own))
        return found

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row before, whose next row has not come yet
        for frame in frames:
            own = prints(frame["text"].tolist())
            todo = list(zip(frame["chunk"], frame["edge"], frame["doc_id"], frame["text"], own))
            if held:
                todo.insert(0, held)
            held = todo[-1]
            pairs = [
                (a[2], a[3], a[4], b[4], a[3][: (len(a[3]) + 1) // 2] + b[3][: len(a[3]) // 2])
                for a, b in zip(todo, todo[1:])
                if a[0] == b[0] and not a[1]
            ]
            edited = prints([pair[4] for pair in pairs])
            yield pd.DataFrame(
                [
                    (None if pd.isna(doc_id) else int(doc_id), len(text),
                     hashlib.sha256(changed.encode()).hexdigest(), mark.tobytes().hex(),
                     new.tobytes().hex(), likeness(mark, new), likeness(mark, following))
                    for (doc_id, text, mark, following, changed), new in zip(pairs, edited)
                ],
                columns=_COLUMNS,
            ).astype({"doc_id": "Int64"})

    return with_next(rows).mapInPandas(
        walk,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


_COLUMNS = [
    "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
]
