"""The corpus jobs over the tables of a data folder.

Each function takes a session and the folder, applies one operator to its whole
table and returns the operator's findings in short columns: counts, hashes, scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    codes, credentials, fingerprints, html, manifest, mixing, neardup, neighbours, packing, passages, quality,
    repeats, toxicity,
)
from clicklens.sources.tables import read_table
from clicklens.workspace import stored


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their weights."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training windows."""
    return packing.pack(read_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step",
    )


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are held out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return _scores(docs, held_out, toxicity.toxicity(F.col("text"), docs, model))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 0 of 5 are held out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return _scores(docs, held_out, quality.quality(F.col("text"), docs, model))


def _scores(docs: DataFrame, held_out, score) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return neardup.near_duplicates(read_table(spark, base_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    cut = passages.cut_passages(read_table(spark, base_dir, "documents"))
    return cut.select("row.doc_id", "passages", F.length("text").alias("n_chars"), "text")


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages")
    text = html.extract(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def remove_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def verify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the manifest, checked after a fifth of the texts were tampered with.

    Tampering turns capital letters of ASCII into small ones, in documents whose id
    has a checksum divisible by 5. Only those that had such letters fail.
    """
    docs = read_table(spark, base_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = manifest.leaf(text=F.translate("text", capitals, capitals.lower()))
    built = manifest.build(
        docs.withColumn("tampered", F.when(_fold(5) == 0, tampered)), carried=["doc_id", "tampered"]
    )
    found = manifest.fold(F.coalesce("tampered", "leaf"), F.col("path"))
    root = F.lit(built.root).cast("string")
    return manifest.prove(built).select(
        "doc_id", "leaf", "subroot", root.alias("root"),
        F.sha2(manifest.proof(F.col("path")), 256).alias("proof_sha256"), found.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every usable vector, what it misses, and what the codes of its label miss."""
    vectors, books = codes.train(read_table(spark, base_dir, "embeddings"))
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    coded = stored(
        vectors.select("vec_id", "label", codes.encode(F.col("embedding"), books).alias("coded")), "codes"
    )
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("coded.error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "coded.code", "coded.error", "label_error", F.lit(books.digest).alias("codebooks_sha256")
    )


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many of the three basic kinds."""
    found = credentials.find(read_table(spark, base_dir, "documents")).select("row.doc_id", "found")
    basic = [rule.kind for rule in (credentials.ASSIGN, credentials.ACCESS, credentials.HEX)]

    def of(*kinds: str):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
