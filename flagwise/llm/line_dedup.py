"""Removal of multi-line chunks that occur more than once in the corpus.

A window of two lines moves over each text line by line. A repeated chunk, however short, is a run of windows that
all occurred before, so it is found from its first line to its last, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.columns import bind, lines
from flagwise.session import materialize


def line_pairs(text_lines: Column) -> Column:
    """Every two neighbouring lines that aren't both blank: number of the first, and a digest that stands for their bytes."""
    pair = lambda line, i: F.struct(i.alias("first"), F.concat(line, F.lit("\n"), F.get(text_lines, i + 1)).alias("text"))
    pairs = F.transform(F.slice(text_lines, 1, F.size(text_lines) - 1), pair)
    with_text = F.filter(pairs, lambda p: p["text"].rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(with_text, lambda p: F.struct(p["first"].alias("first"), F.unhex(F.md5(p["text"])).alias("digest")))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep only the first occurrence (by id, then place) of every chunk of two or more lines.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed_lines`` and the remaining ``text`` (null
    stays null). Chunks are judged on the input, not on what is left. Blank chunks and texts without an id stay as
    they are. Different texts that share an id count as documents of their own; equal ones count as one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    pairs = rows.where("doc_id IS NOT NULL").select("doc_id", "version", F.inline(bind(lines(F.col("text")), line_pairs)))
    place = F.struct("doc_id", "version", "first")
    repeated = pairs.groupBy("digest").agg(F.min(place).alias("stays"), F.max(place).alias("newest")).where("stays < newest")
    repeated = materialize(repeated.select("digest", "stays"), "repeated-lines")
    # In a run of equal lines, the second window shares its first line with the occurrence that stays.
    overlaps = F.col("stays") == F.struct("doc_id", "version", F.col("first") - 1)
    marked = (
        pairs.join(repeated, "digest")
        .where(place != F.col("stays"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.when(~overlaps, F.col("first"))).alias("firsts"), F.collect_set(F.col("first") + 1).alias("seconds"))
    )

    def remaining(ls: Column) -> Column:
        gone = F.concat("firsts", "seconds")
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), gone), lambda i: F.get(ls, i))

    left = F.when(F.col("firsts").isNull(), lines(F.col("text"))).otherwise(bind(lines(F.col("text")), remaining))
    return rows.join(marked, ["doc_id", "version"], "left").select(
        "doc_id", F.size(lines(F.col("text"))).alias("n_lines"), left.alias("left"), "text"
    ).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("left")).alias("n_removed_lines"),
        F.when(F.col("text").isNotNull(), F.array_join("left", "\n")).alias("text"),
    )
