"""Quality rules: a table of thresholds compiled into one Spark projection.

Every statistic and every rule is a column expression, so a corpus is judged in
one pass inside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was on are as with by at this "
    "le la les de des et un une est que du pour dans en qui sur au "
    "der die das und ist in den von zu mit ein eine nicht auf für des "
    "el los las y que es por con para una del se no lo"
)


@dataclass(frozen=True)
class Rule:
    """A document fails when ``top / bottom`` lies outside ``least`` to ``most``."""

    top: str
    bottom: str
    least: float = 0.0
    most: float = float("inf")


#: The thresholds by which documents are kept.
RULES = (
    Rule("word_chars", "n_words", least=2.0, most=12.0),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_stop_words", "n_words", least=0.05),
    Rule("n_dup_lines", "n_lines", most=0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a window of WINDOW words that the text has twice or more.

    Windows are compared by their 64-bit hashes, sorted together with their
    positions, so the work grows as n log n with the length of the text.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
        )
        return let(
            F.array_sort(F.transform(repeated, lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW), p - F.coalesce(F.get(at, i - 1), F.lit(-WINDOW)))),
                F.lit(0),
                lambda total, new: total + new,
            ),
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return let(words, lambda w: F.when(F.size(w) < WINDOW, 0).otherwise(let(windows(w), count)))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id and the counts that the rules use; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    stop_words = sorted(set(STOP_WORDS.split()))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    parts = docs.select(
        "doc_id",
        text.alias("body"),
        F.array_remove(F.split(text, WHITE_SPACE_RUN), "").alias("words"),
        lines.alias("lines"),
    )
    return parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
    )


def passes(rules: Sequence[Rule]) -> Column:
    """True when a row is within every threshold; a ratio over nothing counts as 0."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.coalesce(F.try_divide(F.col(rule.top), F.col(rule.bottom)), F.lit(0.0))
        verdict = verdict & ratio.between(rule.least, rule.most)
    return verdict


def quality_rule_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: its counts, base_failed and kept.

    ``base_failed`` marks texts of fewer than LEAST_WORDS words and those with
    more than half of their words in repeated windows; null and empty texts fail.
    Other columns are ignored, and repeated rows get equal results.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_measures(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(rules)).alias("kept"),
        "n_lines",
        "n_stop_words",
    )
