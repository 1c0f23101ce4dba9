"""Quality rules, run as a short-circuit cascade.

Each rule says which documents to reject. Before the cascade runs, every rule is
tried on a small sample to see how long it takes and how much it rejects; the
rules then run in order of rejections per second, and a document leaves at the
first rule that rejects it. The order decides only how fast the verdict comes,
never what it is.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import bind, split_words, text_or_empty

#: Words of a window; a power of two.
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop; it may use ``text`` and the measures."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules for prose: decoration, repeated lines, odd word lengths, shouting, digits."""
    text, words = text_or_empty(), F.col("n_words")
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("exclamation", 5 * F.regexp_count(text, F.lit("!")) > words),
        Rule("shouting", 3 * F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) > words),
        Rule("digits", 3 * F.regexp_count(text, F.lit("[0-9]")) > F.col("word_chars")),
    ]


def _repeated_words(words: Column) -> Column:
    """Words that lie in some ``WINDOW``-word window found twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, i: (F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))
                | (F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
            )
            starts = F.sort_array(F.transform(again, lambda x: x["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda a, x: F.struct((a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n"), x.alias("last")),
                lambda a: a["n"],
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(placed, of_sorted))

    def of_runs(hashes: Column, length: int) -> Column:
        # Two runs of ``length`` words that touch make one of twice the length.
        if length == WINDOW:
            return covered(hashes)
        n = F.size(hashes) - length
        joined = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + length, n), lambda a, b: F.xxhash64(a, b))
        return bind(joined, lambda longer: of_runs(longer, 2 * length))

    return F.when(F.size(words) > WINDOW, bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: of_runs(h, 1))).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the word, symbol, line and repetition counts of each whole text.

    A null text has no words. Columns of ``docs`` that bear a measure's name are replaced.
    """
    text = text_or_empty()
    counts = bind(
        split_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (
        docs.drop("_counts", *MEASURES)
        .withColumn("_counts", counts)
        .select(
            "*",
            *[F.col("_counts")[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeats.cast("long").alias("n_dup_lines"),
        )
        .drop("_counts")
    )


def order_rules(measured: DataFrame, rules: list[Rule], sample_rows: int = 200) -> list[Rule]:
    """``rules`` with the highest rejection per second of run time first.

    Each rule runs by itself over ``sample_rows`` rows, which only bring back
    whether it rejects them.
    """

    def tried(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        rows = measured.select(F.coalesce(rejects, F.lit(False)).alias("r")).take(sample_rows)
        return time.perf_counter() - began, sum(r["r"] for r in rows) / max(1, len(rows))

    if len(rules) < 2:
        return list(rules)
    tried(rules[0].rejects)  # the first run also pays for opening the table
    rates = {}
    for rule in rules:
        seconds, share = tried(rule.rejects)
        rates[rule.name] = share / seconds
    return sorted(rules, key=lambda rule: -rates[rule.name])


def apply_quality_rules(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 200) -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` marks texts under 20 words and texts with over 30 % of their
    words in repeated windows; the cascade only sees the others.
    ``rejected_by`` names the first rule of the cascade that rejected the
    document. Null and empty texts fail the base; an empty table gives an
    empty result; repeated rows are judged alike.
    """
    measured = with_measures(docs).drop("base_failed", "rejected_by", "kept")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), "base")
    for rule in order_rules(measured, default_rules() if rules is None else rules, sample_rows):
        verdict = verdict.when(rule.rejects, rule.name)
    return (
        measured.withColumn("base_failed", base)
        .withColumn("rejected_by", verdict)
        .withColumn("kept", F.col("rejected_by").isNull())
    )
