"""What customers search for on the site, and how much there is to find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.search import words


def percent_decoded(text: Column) -> Column:
    """``text`` with each ``%`` and two hexadecimal digits as a byte of UTF-8; other ``%`` stay.

    Bytes that are no valid text become replacement characters.
    """
    plain = F.regexp_replace(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.url_decode(plain)


def search_report(searches: DataFrame, docs: DataFrame) -> DataFrame:
    """``word, searches, documents`` of every word that was searched for.

    ``searches`` has the ``query`` of each request, still percent-encoded; ``docs`` has
    ``fields`` of each document. ``documents`` counts those with a word that starts with
    the searched one. Case is ignored.

    Beginnings of words are counted for the lengths that searched words have, before they
    meet the searches, so a word that is in most documents is counted where they are read.
    """
    wanted = (
        searches.select(F.explode(F.array_distinct(words(percent_decoded(F.col("query"))))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("searches"))
    )
    lengths = wanted.agg(F.collect_set(F.length("word"))).scalar()
    found = F.array_distinct(F.flatten(F.transform(F.map_values("fields"), lambda v: words(F.coalesce(v, F.lit(""))))))
    fitting = docs.select(found.alias("words"), lengths.alias("lengths"))
    starts = F.flatten(F.transform("words", lambda word: F.transform(
        F.filter("lengths", lambda n: n <= F.length(word)), lambda n: F.substring(word, F.lit(1), n)
    )))
    counts = fitting.select(F.explode(F.array_distinct(starts)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return wanted.join(counts, "word", "left").select("word", "searches", F.coalesce("documents", F.lit(0)).alias("documents"))
