"""Known licences in texts, by the digest of a canonical form.

Case, punctuation, spacing, copyright lines and equivalent spellings differ between copies of
a licence and say nothing about it.  The canonical form leaves them out, so that one hash join
finds every copy of a known text.  Whole texts are looked up, and each of their lines, where
notices stand inside other prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.licence_texts import LICENCES, whole_texts

# Spellings that count as the same, as whole words of lower case.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non infringement": "noninfringement", "non commercial": "noncommercial", "copyright holders": "copyright owners",
    "copyright holder": "copyright owner", "favour": "favor", "organisation": "organization", "whilst": "while",
    "merchantibility": "merchantability", "http": "https", "v2 0": "version 2 0", "v3": "version 3",
}


def canonical(text: Column) -> Column:
    """``text`` in canonical form, with a space around every word; lines stay apart."""
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\n©]+", " ")
    text = F.regexp_replace(text, r"(?m)^ ?(?:copyright (?:c |©|\d)|c \d{4}|©|all rights reserved *$).*$", "")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return text


def whole_digest(form: Column) -> Column:
    """The digest of all words of a canonical form; null without words."""
    words = F.trim(F.regexp_replace(form, r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def known_digests(known: DataFrame) -> DataFrame:
    """(licence, digest) of each different text of ``known`` (licence, text)."""
    return (known.select("licence", whole_digest(canonical(F.col("text"))).alias("digest"))
            .where("digest IS NOT NULL").groupBy("digest").agg(F.min("licence").alias("licence")))


def common_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with this library."""
    return spark.createDataFrame(LICENCES + whole_texts(), "licence string, text string")


def licence_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, line, licence) for each text, and each line of a text, that is a known licence.

    ``line`` counts from 0 and is null where the whole text is the licence; a text of one line
    is only reported as a whole.  Where two known texts have the same canonical form, the first
    licence by name stands for both.  Null texts and texts without words match nothing; rows that
    repeat are each reported.  Other columns are ignored.
    """
    form = canonical(F.col(text_col))
    parts = docs.select(F.col(id_col).alias("id"), F.split(form, "\n").alias("lines"))
    lines = F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array().cast("array<string>"))
    whole = F.array_join("lines", " ")
    units = parts.select("id", F.posexplode(F.concat(F.array(whole), lines)).alias("place", "unit"))
    return (units.select("id", "place", whole_digest(F.col("unit")).alias("digest"))
            .join(known_digests(known), "digest")
            .select(F.col("id").alias(id_col), F.when(F.col("place") > 0, F.col("place") - 1).alias("line"), "licence"))
