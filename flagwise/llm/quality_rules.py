"""Line-first quality rules: drop bad lines, then reject documents that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.columns import WHITE, bind, lines, words

WINDOW = 8
MOST_LOST_PERCENT = 50
# Phrases of page furniture. A line is only dropped for them if it is short.
BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|enable javascript|"
    r"sign up for our newsletter|share on (facebook|twitter)|click here|read more|skip to (main )?content|lorem ipsum)\b"
)


def repeated_words(all_words: Column) -> Column:
    """Words inside eight-word windows that occur twice or more in the text."""

    def covered(at: Column) -> Column:
        step = lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1), p + WINDOW) - p)
        return F.aggregate(F.transform(at, step), F.lit(0), lambda a, b: a + b)

    def places(ordered: Column) -> Column:
        same = lambda w, k: F.get(ordered, k - 1)["h"].eqNullSafe(w["h"]) | F.get(ordered, k + 1)["h"].eqNullSafe(w["h"])
        return F.array_sort(F.transform(F.filter(ordered, same), lambda w: w["at"]))

    def count(windows: Column) -> Column:
        numbered = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        # Most texts repeat nothing, and are spared the sort.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bind(bind(F.sort_array(numbered), places), covered)
        )

    hashed = F.transform(all_words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
    return F.when(F.size(all_words) <= WINDOW, 0).otherwise(bind(bind(hashed, windows), count))


def good_line(line: Column) -> Column:
    """Whether a line reads like prose: no menu, no decoration, shouting or stutter, no page furniture, an end mark if short."""
    n = F.size(F.split(F.trim(line), WHITE))
    menu = F.regexp_count(line, F.lit(r"\|")) * 4 >= n
    noisy = F.regexp_count(line, F.lit(r"[#*$%&]{2,}|!!")) * 3 >= n
    furniture = (n < 30) & line.rlike(BOILERPLATE)
    unfinished = (n < 4) & ~line.rlike(r"[\p{P}\p{S}]\s*$")
    stutter = line.rlike(r"(?:^|\s)(\S+)(?:\s\1){3,}(?:\s|$)")
    return ~(menu | noisy | furniture | unfinished | stutter)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, verdict and cleaned text of every document, in no shuffle.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them repeated), ``kept`` (false too if
    bad lines hold more than half of the text) and ``clean_text`` (without the bad lines). A null or empty text has
    no words and fails.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    by_word = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    without = lambda bad: F.array_join(F.filter(lines(F.col("text")), lambda line: ~F.array_contains(bad, line)), "\n")
    by_line = lambda ls: bind(F.filter(ls, good_line), lambda good: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(ls, "")).alias("chars"),
        F.length(F.array_join(good, "\n")).alias("good_chars"),
        F.when(F.size(good) == F.size(ls), F.col("text")).otherwise(bind(F.array_except(ls, good), without)).alias("clean_text"),
    ))
    with_word = F.filter(lines(F.col("text")), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = rows.select(
        "doc_id",
        bind(words(F.col("text")), by_word).alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(with_word, by_line).alias("l"),
    ).select("doc_id", "w.*", "n_symbols", "l.*")
    base_failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    lost = F.col("chars") - F.col("good_chars")
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (lost * 100 <= F.col("chars") * MOST_LOST_PERCENT)).alias("kept"),
        "clean_text",
    )
