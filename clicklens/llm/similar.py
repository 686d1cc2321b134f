"""Linking texts whose signatures collide and whose shingles overlap enough.

The steps that near-duplicate search shares whatever its signature: texts with the
same words are one item; items meet in buckets, one for each band of the signature.
In each bucket one member leads and is compared with the others: the member that
meets the most others in all its buckets, which among edited copies is their source.
In the next turn a member leads that no leader has been linked to, and so on while
turns are worth it. A bucket of thousands of copies so costs a comparison per member
and turn, not one per pair. At last, members that still share a bucket but no group are
compared pair by pair, so no link between texts that meet is lost.

Members carry a sketch of their whole signature. Only pairs whose sketches agree as often
as those of similar texts do are compared by their texts, so the many texts that meet
because of a common template cost a look at their sketches. Where pairs are many, samples
of their shingles and then all of them decide, too, before a pair becomes a row, so that
next to none but links are left. All comparisons take place in blocks of bounded size, to
which a text or sketch goes once, however many pairs it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shingles import STEP, Bag, bags, chunks, hashed_words, mix
from clicklens.operators.components import connected_components
from clicklens.workspace import stored

# From bags to a row of numbers for each.
Signature = Callable[[list[Bag]], np.ndarray]

MISSED = 1e-5  # the chance that a pair of the least similarity fails by its sketches
BLOCK = 250  # texts on either side of a block
PART = 2_000  # sketches and samples on either side of a block; long texts count as several
SAMPLE = 512  # shingles in a sample
MARKS = 1 << 26  # bits that tell which texts are needed
WORTH = 10  # a turn is worth another if one in so many comparisons finds a link


def least_agreement(size: int, least: float) -> int:
    """How many of ``size`` components agree, but for a chance of ``MISSED``, at a similarity of ``least``."""
    missed = 0.0
    for agreeing in range(size + 1):
        missed += comb(size, agreeing) * least**agreeing * (1 - least) ** (size - agreeing)
        if missed > MISSED:
            return agreeing
    return size


def _agree(least: float):
    """Whether two sketches agree in enough components for a similarity of ``least``."""

    @F.arrow_udf("boolean")
    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        if not len(left):
            return pa.array([], pa.bool_())
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(len(side), -1) for side in (left, right))
        return pa.array((a == b).sum(axis=1) >= least_agreement(a.shape[1], least))

    return agree


def signed(
    texts: DataFrame, signature: Signature, bands: int, shingle: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``id, text`` as ``id, same_a, same_b, words, bands, sketch`` and the columns to be ``carried``.

    Texts with equal words agree in ``same_a`` and ``same_b``; texts without words
    agree if they are equal. ``words`` counts them, ``bands`` holds a hash of each band
    of the signature, ``sketch`` 16 bits of each component.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same, words, found, sketches = [], [], [], []
            for part in chunks(frame["text"]):
                hashes, bounds = hashed_words(part)
                words += np.diff(bounds).tolist()
                for text, start, end in zip(part, bounds[:-1], bounds[1:]):
                    content = hashes[start:end].tobytes() if end > start else "\0" + text
                    same.append(np.frombuffer(xxhash.xxh3_128_digest(content), np.int64))
                points = signature(bags(hashes, bounds, shingle)).view(np.uint64)
                sketches += [row.tobytes() for row in (mix(points) >> np.uint64(48)).astype(np.uint16)]
                points = points.reshape(len(part), bands, -1)
                band = np.arange(1, bands + 1, dtype=np.uint64) + np.zeros_like(points[:, :, 0])
                for component in range(points.shape[2]):
                    band = mix(band * np.uint64(31) + points[:, :, component])
                band = band.view(np.int64)
                found += [b if end > start else None for b, start, end in zip(band, bounds[:-1], bounds[1:])]
            same = np.array(same, np.int64).reshape(-1, 2)
            both = {"same_a": same[:, 0], "same_b": same[:, 1]}
            columns = {"id": frame["id"], **both, "words": words, "bands": found, "sketch": sketches}
            yield pd.DataFrame(columns | {name: frame[name] for name in carried})

    kinds = "".join(f", `{name}` {texts.schema[name].dataType.simpleString()}" for name in carried)
    return texts.select("id", "text", *carried).mapInPandas(
        sign, f"id long, same_a long, same_b long, words long, bands array<long>, sketch binary{kinds}"
    )


def _holding(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is in ``ids``, and a few others.

    Every id sets one of ``MARKS`` bits. Each task gets all bits, so no text is shuffled
    to find out that it isn't needed.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    place = F.bitmap_bit_position(mark)
    marks = ids.groupBy(F.bitmap_bucket_number(mark).alias("stretch")).agg(
        F.bitmap_construct_agg(place).alias("marks")
    )
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return texts.join(F.broadcast(marks), (F.bitmap_bucket_number(mark) == F.col("stretch")) & marked, "left_semi")


def _sample(shingles: np.ndarray, counts: np.ndarray) -> bytes:
    """The hashes of a bag, in order, so that the first ``SAMPLE`` are a sample.

    A shingle that occurs several times has a hash for each time, so shares of hashes
    are weighted Jaccard similarities.
    """
    time = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = mix(np.repeat(shingles, counts) + STEP * time.astype(np.uint64))
    return np.sort((hashes >> np.uint64(32)).astype(np.uint32)).tobytes()


def _samples(texts: DataFrame, shingle: int) -> DataFrame:
    """``item, samples`` of rows of ``id, text``: the hashed shingles of each version."""

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for part in chunks(frame["text"]):
                found += [_sample(*bag) for bag in bags(*hashed_words(part), shingle)]
            yield pd.DataFrame({"item": frame["id"], "sample": found})

    samples = texts.select("id", "text").mapInPandas(sample, "item long, sample binary")
    return samples.groupBy("item").agg(F.collect_set("sample").alias("samples"))


class _Sampled:
    """Samples of many texts, to find those that may be like one of them."""

    def __init__(self, samples: list[bytes], least: float):
        self.hashes = [np.frombuffer(sample, np.uint32) for sample in samples]
        self.sizes = sizes = np.array([len(hashes) for hashes in self.hashes])
        first = np.concatenate([hashes[:SAMPLE] for hashes in self.hashes])
        hashes, ranks = np.unique(first, return_inverse=True)
        self.ranks = np.full((len(samples), SAMPLE), len(hashes), np.int32)
        self.ranks[np.arange(SAMPLE) < sizes[:, None]] = ranks
        self.whole = sizes < SAMPLE
        # Beyond its last hash a full sample doesn't tell what its text has.
        self.last = np.where(self.whole, len(hashes) - 1, self.ranks[:, -1])
        self.held = np.zeros(len(hashes) + 1, bool)
        self.least, self.least_sampled = least, least_agreement(SAMPLE, least) / SAMPLE

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose similarity to ``one`` may be the least one or more."""
        own, ranks = self.ranks[one], self.ranks[others]
        self.held[own] = True
        self.held[-1] = False
        shared = self.held[ranks].sum(axis=1)
        self.held[own] = False
        last = np.minimum(self.last[one], self.last[others])
        every = np.searchsorted(own, last, "right") + (ranks <= last[:, None]).sum(axis=1) - shared
        # One more, as two shingles of a text may have the same hash.
        exact = self.whole[one] & self.whole[others]
        fits = shared + 1 >= np.where(exact, self.least, self.least_sampled) * every
        unsure = np.flatnonzero(fits & ~exact)
        if len(unsure):
            fits[unsure] = self._like_as_a_whole(one, others[unsure])
        return others[fits]

    def _like_as_a_whole(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether all hashes of ``one`` and of each of ``others`` allow the least similarity."""
        own, keys = self.hashes[one], np.concatenate([self.hashes[other] for other in others])
        held = own[np.minimum(np.searchsorted(own, keys), len(own) - 1)] == keys
        shared = np.bincount(np.repeat(np.arange(len(others)), self.sizes[others]), held, len(others))
        return shared + 1 >= self.least * (len(own) + self.sizes[others] - shared)


def _cell(left: Column, right: Column, rows: int) -> Column:
    """The block of a bucket's part ``left`` and ``right``; buckets of one part share blocks.

    A shared block gets about as many of all ``rows`` as a block has texts.
    """
    shared = max(1, rows // (2 * BLOCK))
    whole = (F.col("lefts") == 1) & (F.col("rights") == 1)
    return F.when(whole, F.pmod(F.xxhash64("bucket"), F.lit(shared))).otherwise(F.xxhash64("bucket", left, right))


def _parts(count: Column, size: int = BLOCK) -> Column:
    return F.ceil(count / size)


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, least: float) -> DataFrame:
    """The ``a, b`` of ``pairs`` (``bucket, a, b``) whose texts have a similarity of ``least`` or more."""

    def verify(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        own = texts.drop_duplicates("id")
        every = (bag for part in chunks(own["text"]) for bag in bags(*hashed_words(part), shingle))
        found = dict(zip(own["id"], every))
        alike = [pairs[:0]]
        for one, group in pairs.groupby("a"):
            others = [found[other] for other in group["b"]]
            alike.append(group[_similarities(found[one], others) >= least])
        return pd.concat(alike)[["a", "b"]]

    sizes = pairs.groupBy("bucket").agg(
        _parts(F.approx_count_distinct("a")).alias("lefts"), _parts(F.approx_count_distinct("b")).alias("rights")
    )
    parts = [F.pmod(F.xxhash64(side), F.col(count)) for side, count in (("a", "lefts"), ("b", "rights"))]
    placed = pairs.join(sizes, "bucket").select(_cell(*parts, pairs.count()).alias("cell"), "a", "b")
    needed = placed.select(F.col("cell").alias("at"), F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = _holding(texts, needed)
    return placed.groupBy("cell").cogroup(needed.join(texts, "id").groupBy("at")).applyInPandas(verify, "a long, b long")


def _similarities(bag: Bag, others: list[Bag]) -> np.ndarray:
    """Weighted Jaccard similarity of a bag that isn't empty with each of ``others``."""
    keys, counts = (np.concatenate(column) for column in zip(*others))
    at = np.minimum(np.searchsorted(bag[0], keys), len(bag[0]) - 1)
    shared = np.where(bag[0][at] == keys, np.minimum(counts, bag[1][at]), 0)
    owner = np.repeat(np.arange(len(others)), [len(other[0]) for other in others])
    both, own = (np.bincount(owner, weights, len(others)) for weights in (shared, counts))
    return both / (bag[1].sum() + own - both)


def similar_groups(
    texts: DataFrame, signature: Signature, *, bands: int, shingle: int, least: float, carried: Sequence[str] = ()
) -> DataFrame:
    """The group of every row of ``id, text``: ``id, group`` and the columns to be ``carried``.

    A group is named by its smallest id. Rows are in one group if their words are
    equal, or if links of similarity ``least`` or more connect them. Rows with equal
    ids count as versions of one text. A row without an id is in a group of its own,
    named null.
    """
    texts = texts.where("id is not null")
    marked = stored(signed(texts, signature, bands, shingle, carried), "similar")
    texts = texts.select("id", "text")
    items = marked.groupBy("same_a", "same_b").agg(
        F.min("id").alias("item"),
        *(F.first(name).alias(name) for name in ("words", "bands", "sketch")),
    )
    members = items.select("item", F.posexplode("bands")).select(
        F.xxhash64("pos", "col").alias("bucket"), "item"
    )
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared.hint("shuffle_hash"), "bucket"), "similar")
    meets = members.groupBy("item").agg(F.sum("size").alias("meets"))
    compared = stored(_holding(texts, meets.select(F.col("item").alias("id"))), "similar")
    met = items.select("item", "words", "sketch").join(meets, "item")
    members = stored(members.select("bucket", "item").join(met, "item"), "similar")

    links = led = groups = None
    while True:
        pairs = stored(_turn(members, groups, led, least), "similar")
        found = stored(_verified(pairs, compared, shingle, least), "similar")
        count = found.count()
        if count:
            links = found if links is None else links.unionByName(found)
            groups = connected_components(links)
        if count * WORTH <= pairs.count():
            break
        leaders = pairs.select(F.col("a").alias("item"))
        led = leaders if led is None else led.unionByName(leaders)
    pairs = stored(_rest(members, _samples(compared, shingle), groups, least), "similar")
    found = stored(_verified(pairs, compared, shingle, least), "similar")
    if not found.isEmpty():
        groups = connected_components(found if links is None else links.unionByName(found))

    items = items.select("same_a", "same_b", "item")
    named = items.withColumn("group", F.col("item")) if groups is None else _placed(items, groups)
    return marked.select("id", "same_a", "same_b", *carried).join(
        named.select("same_a", "same_b", "group"), ["same_a", "same_b"]
    ).select("id", "group", *carried)


def _placed(items: DataFrame, groups: DataFrame) -> DataFrame:
    """``items`` with the ``group`` of each ``item``, which is its own while it has no link."""
    return (
        items.join(groups.withColumnRenamed("node", "item"), "item", "left")
        .withColumn("group", F.coalesce("component", "item"))
        .drop("component")
    )


def _turn(members: DataFrame, groups: DataFrame | None, led: DataFrame | None, least: float) -> DataFrame:
    """``bucket, a, b``: the next leader of each bucket and the members outside its group that may be like it.

    Groups that a leader came from have none again.
    """
    if groups is None:
        placed = members.select("*", F.col("item").alias("group"), F.lit(None).alias("settled"))
    else:
        settled = _placed(led.distinct(), groups).select("group", F.lit(True).alias("settled"))
        placed = _placed(members, groups).join(settled.distinct(), "group", "left")
    rank = F.struct("meets", (-F.col("item")).alias("order"), "item", "group", "sketch")
    leaders = (
        placed.groupBy("bucket")
        .agg(F.max(F.when(F.col("settled").isNull(), rank)).alias("lead"))
        .where("lead is not null")
    )
    return (
        placed.join(leaders, "bucket")
        .where("group <> lead.group")
        .where(_agree(least)("lead.sketch", "sketch"))
        .groupBy(F.col("lead.item").alias("a"), F.col("item").alias("b"))
        .agg(F.min("bucket").alias("bucket"))
    )


def _rest(members: DataFrame, samples: DataFrame, groups: DataFrame | None, least: float) -> DataFrame:
    """``bucket, a, b``: every pair that shares a bucket but no group, and may be alike by its sketches and samples."""
    room = F.ceil((F.col("words") + 1) / SAMPLE).alias("room")  # in samples
    members = members.select("bucket", "item", "sketch", room)
    placed = members.withColumn("group", F.col("item")) if groups is None else _placed(members, groups)
    mixed = placed.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), _parts(F.sum("room"), PART).alias("lefts")
    ).where("low < high")
    placed = placed.join(mixed.select("bucket", "lefts", F.col("lefts").alias("rights")), "bucket")
    placed = placed.join(samples, "item").withColumn("sample", F.explode("samples")).drop("samples")
    own = F.pmod(F.xxhash64("item"), F.col("lefts")).alias("own")
    every = F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("other")
    rooms = members.agg(F.sum("room")).first()[0] or 0
    cell = _cell(F.least("own", "other"), F.greatest("own", "other"), rooms * 2)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "item"])
        item, group, own = (rows[name].to_numpy() for name in ("item", "group", "own"))
        bucket = rows["bucket"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), -1)
        sampled = _Sampled(rows["sample"].tolist(), least)
        # Parts of a bucket meet each other here; pairs within one part meet in its own block.
        across = (rows["own"] != rows["other"]).to_numpy()
        need, ends = least_agreement(sketch.shape[1], least), np.searchsorted(bucket, bucket, "right")
        found = []
        for n, end in enumerate(ends.tolist()):
            fits = group[n + 1 : end] != group[n]
            if across[n]:
                fits &= own[n + 1 : end] != own[n]
            at = n + 1 + np.flatnonzero(fits)
            at = sampled.like(n, at[(sketch[at] == sketch[n]).sum(axis=1) >= need])
            found.append((np.full(len(at), bucket[n]), np.full(len(at), item[n]), item[at]))
        return pd.DataFrame(dict(zip(("bucket", "a", "b"), map(np.concatenate, zip(*found)))))

    return (
        placed.select("*", own)
        .select("*", every)
        .select(cell.alias("cell"), "bucket", "item", "group", "sketch", "sample", "own", "other")
        .groupBy("cell")
        .applyInPandas(compare, "bucket long, a long, b long")
        .groupBy("a", "b")
        .agg(F.min("bucket").alias("bucket"))
    )
