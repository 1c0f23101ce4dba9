"""Finding secrets: known formats, and strings that look random.

Two Markov models of character pairs, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A stretch of a long token whose
likelihood under the first exceeds that under the second by enough is a secret,
whatever stands around it, be it a path of plain words or another secret.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import bind, text_or_empty
from quotewise.llm.spans import find_spans, no_spans

#: Kind, pattern, group that must have a least length, and that length.
KNOWN_FORMATS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: What a text must contain for a format to be looked for at all.
HINTS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": "AKIA",
    "hex": r"[0-9a-f]{16}",
}
RANDOM = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: A part of a text, of some 4000 characters at least: it ends after a character that no secret
#: holds, or after a space that can't stand between a name and its secret.
PART = r"""(?s).{4000,}?(?:[^A-Za-z0-9+/_.=:"'\x20-]|[^:=\x20]\x20(?![\x20:=]))|.+"""
#: Weight of a pair's character classes beside the pair itself.
BACK_OFF = 0.2
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def labelled_samples(docs: DataFrame, words: int = 20_000, random_strings: int = 5_000) -> DataFrame:
    """``token`` and ``is_random`` for training.

    Ordinary identifiers are made from at most ``words`` words of ``docs``: as
    they are, in capitals, and joined in the usual ways. Dates, numbers and runs of
    one character count as ordinary, too. The random strings are
    ``random_strings`` digests, written in hexadecimal and in Base64.
    """
    spark = docs.sparkSession
    found = docs.select(F.explode(F.regexp_extract_all(text_or_empty(), F.lit("[A-Za-z]{2,32}"), F.lit(0))).alias("w"))
    # The sample is bounded, so it can travel inside the plan.
    some = " ".join(["value", "name", *(r["w"] for r in found.take(words))])
    pairs = spark.range(1).select(F.split(F.lit(some), " ").alias("w"))
    pair = F.zip_with("w", F.slice("w", 2, words + 2), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pairs = pairs.select(F.explode(pair).alias("p"))
    a, b = F.col("p")["a"], F.coalesce(F.col("p")["b"], F.lit("id"))
    ordinary = [a, F.upper(a), F.concat(a, F.initcap(b)), F.concat(a, b)]
    ordinary += [F.concat_ws(mark, a, b) for mark in ("_", "-", "/", "=")] + [F.upper(F.concat_ws("_", a, b))]
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = spark.range(random_strings).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_")))
    )
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    written = [F.date_format(day, form) for form in ("yyyy-MM-dd-HH-mm-ss", "yyyy/MM/dd/yyyyMMddHHmmss")]
    runs = [F.repeat(F.substring(F.lit(ALPHABET), (F.col("id") % len(ALPHABET) + 1).cast("int"), F.lit(1)), F.lit(32))]
    plain = spark.range(random_strings).select(F.explode(F.array(*written, *runs)))
    return (
        pairs.select(F.explode(F.array(*ordinary)).alias("token"), F.lit(False).alias("is_random"))
        .unionAll(plain.select(F.col("col"), F.lit(False)))
        .unionAll(random.select(F.col("col"), F.lit(True)))
    )


def train_pair_models(samples: DataFrame) -> list[float]:
    """Per pair of ``ALPHABET`` characters, the log of how much likelier it is in random strings.

    ``samples`` has ``token`` and ``is_random``; other characters are skipped.
    Position ``(n + 1) * before + after`` of the result holds the pair, 0 standing
    for the start of a token. The driver receives the pair counts only: two
    numbers for each pair of the alphabet.
    """
    chars = F.split("token", "")
    before = F.concat(F.array(F.lit("")), chars)
    pair = F.explode(F.zip_with(before, chars, lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("p")
    counts = Counter()
    for r in samples.select("is_random", pair).groupBy("is_random", "p.a", "p.b").count().collect():
        if r["b"] and r["b"] in ALPHABET and r["a"] in ALPHABET:
            counts[r["is_random"], ALPHABET.index(r["a"]) + 1 if r["a"] else 0, ALPHABET.index(r["b"]) + 1] = r["count"]
    size = len(ALPHABET) + 1
    # Pairs never seen are judged by their classes: start, capital, small letter, digit, other.
    kinds = [0] + [1 if c.isupper() else 2 if c.islower() else 3 if c.isdigit() else 4 for c in ALPHABET]
    by_kind = Counter()
    for (label, before, after), n in counts.items():
        by_kind[label, kinds[before], kinds[after]] += n
    width = Counter(kinds)

    def chance(label: bool, before: int, after: int) -> float:
        pairs = sum(counts[label, before, x] for x in range(size))
        classes = sum(by_kind[label, kinds[before], x] + 1 for x in range(1, 5))
        of_class = (by_kind[label, kinds[before], kinds[after]] + 1) / classes / width[kinds[after]]
        return (1 - BACK_OFF) * counts[label, before, after] / max(1, pairs) + BACK_OFF * of_class

    cells = [(before, after) for before in range(size) for after in range(size)]
    return [math.log(chance(True, *cell) / chance(False, *cell)) for cell in cells]


def random_score(token: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of ``token`` (``ALPHABET`` characters only): above 0 it looks random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def step(seen: Column, char: Column) -> Column:
        at = F.instr(F.lit(ALPHABET), char)
        score = F.get(table, seen["before"] * (len(ALPHABET) + 1) + at)
        return F.struct(at.alias("before"), (seen["score"] + score).alias("score"))

    begin = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("score"))
    return F.aggregate(F.split(token, ""), begin, step, lambda seen: seen["score"])


def random_stretches(token: Column, model: list[float], min_score: float) -> Column:
    """``start`` and ``end`` in ``token`` of the parts around stretches that score ``min_score`` or more.

    The running score begins anew when it falls to 0, or by ``min_score`` below its peak. A
    stretch is widened to the next ``/`` or ``=``, so that no end of a secret stays behind.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    state = "struct<at:int,before:int,score:double,start:int,peak:double,end:int,found:array<struct<start:int,end:int>>>"

    def with_peak(seen: Column) -> Column:
        stretch = F.array(F.struct(seen["start"].alias("start"), seen["end"].alias("end")))
        return F.when(seen["peak"] >= min_score, F.concat(seen["found"], stretch)).otherwise(seen["found"])

    def step(seen: Column, char: Column) -> Column:
        def scored(x: Column) -> Column:
            over = x["score"] <= F.greatest(F.lit(0.0), seen["peak"] - min_score)
            higher = x["score"] > seen["peak"]
            after = seen["at"] + 1
            return F.struct(
                after.alias("at"),
                x["char"].alias("before"),
                F.when(over, 0.0).otherwise(x["score"]).alias("score"),
                F.when(over, after).otherwise(seen["start"]).alias("start"),
                F.when(over, 0.0).when(higher, x["score"]).otherwise(seen["peak"]).alias("peak"),
                F.when(higher, after).otherwise(seen["end"]).alias("end"),
                F.when(over, with_peak(seen)).otherwise(seen["found"]).alias("found"),
            ).cast(state)

        def add(at: Column) -> Column:
            gain = F.get(table, seen["before"] * (len(ALPHABET) + 1) + at)
            return F.struct(at.alias("char"), (seen["score"] + gain).alias("score"))

        return bind(bind(F.instr(F.lit(ALPHABET), char), add), scored)

    def widened(s: Column) -> Column:
        left = F.regexp_extract(F.substring(token, F.lit(1), s["start"]), "[^/=]*$", 0)
        right = F.regexp_extract(F.substring(token, s["end"] + 1, F.length(token)), "^[^/=]*(?:=+$)?", 0)
        return F.struct((s["start"] - F.length(left)).alias("start"), (s["end"] + F.length(right)).alias("end"))

    numbers = [F.lit(x).alias(n) for n, x in (("at", 0), ("before", 0), ("score", 0.0), ("start", 0), ("peak", 0.0), ("end", 0))]
    begin = F.struct(*numbers, F.array().alias("found")).cast(state)
    return F.array_distinct(F.transform(F.aggregate(F.split(token, ""), begin, step, with_peak), widened))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, which are sorted by start."""

    def step(seen: Column, s: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(F.lit(0), s["start"] - seen["at"]))
        blank = F.repeat(F.lit(" "), F.greatest(F.lit(0), s["end"] - F.greatest(seen["at"], s["start"])))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["out"], gap, blank).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = F.aggregate(spans, begin, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, end).otherwise(text)


def _named(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    ).cast(SPANS)


def _in_part(part: Column, model: list[float], min_score: float) -> Column:
    """The secrets of one part of a text: ``known`` and ``random`` spans, counted from its start."""

    def stretches(rest: Column) -> Column:
        def within(span: Column) -> Column:
            def moved(s: Column) -> Column:
                return F.struct((span["start"] + s["start"]).alias("start"), (span["start"] + s["end"]).alias("end"))

            token = F.substring(rest, span["start"] + 1, span["end"] - span["start"])
            return F.transform(bind(token, lambda t: random_stretches(t, model, min_score)), moved)

        return F.when(rest.rlike(TOKEN), F.flatten(F.transform(find_spans(rest, TOKEN), within))).otherwise(no_spans())

    found = [
        _named(F.when(part.rlike(HINTS[kind]), find_spans(part, pattern, group, least)).otherwise(no_spans()), kind, i)
        for i, (kind, pattern, group, least) in enumerate(KNOWN_FORMATS)
    ]

    def both(known: Column) -> Column:
        chosen = bind(_blanked(part, known), stretches)
        return F.struct(known.alias("known"), _named(chosen, RANDOM, len(KNOWN_FORMATS)).alias("random"))

    return bind(F.sort_array(F.concat(*found)), both)


def _in_parts(docs: DataFrame, model: list[float] | None, min_score: float) -> Column:
    """For each part of ``text`` its own ``text`` and its secrets.

    Parts end where no secret can be, so that the work on a long text with many
    secrets grows with its length only.
    """
    model = train_pair_models(labelled_samples(docs)) if model is None else model
    parts = F.regexp_extract_all(text_or_empty(), F.lit(PART), F.lit(0))
    return F.transform(parts, lambda p: F.struct(p.alias("text"), _in_part(p, model, min_score).alias("secrets")))


def find_secrets(docs: DataFrame, model: list[float] | None = None, min_score: float = 12.0) -> DataFrame:
    """``docs`` with ``known_secrets`` and ``random_secrets``: arrays of start, rank, end and kind.

    Places are code points of the whole text, ends exclusive. Known formats are
    found per kind, leftmost first, without overlap. A random string holds a stretch
    that scores at least ``min_score`` and touches no known one. Without ``model`` one is trained
    on words of ``docs``. Null and empty texts have no secrets; an empty
    table gives an empty result; repeated rows get the same spans.
    """

    def moved(spans: Column, by: Column) -> Column:
        def shift(s: Column) -> Column:
            return F.struct((s["start"] + by).alias("start"), s["rank"], (s["end"] + by).alias("end"), s["kind"])

        return F.transform(spans, shift)

    def whole(parts: Column) -> Column:
        starts = F.aggregate(
            parts, F.array(F.lit(0)), lambda seen, p: F.concat(seen, F.array(F.element_at(seen, -1) + F.length(p["text"])))
        )

        def of(kind: str) -> Column:
            return F.flatten(F.zip_with(parts, starts, lambda p, at: moved(F.coalesce(p["secrets"][kind], F.array()), at)))

        return F.struct(of("known").cast(SPANS).alias("known"), of("random").cast(SPANS).alias("random"))

    found = F.col("_secrets")
    return (
        docs.drop("known_secrets", "random_secrets", "_secrets")
        .withColumn("_secrets", bind(_in_parts(docs, model, min_score), whole))
        .withColumn("known_secrets", found["known"])
        .withColumn("random_secrets", found["random"])
        .drop("_secrets")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_secrets() -> Column:
    return F.sort_array(F.concat("known_secrets", "random_secrets"))


def mask_secrets(
    docs: DataFrame, model: list[float] | None = None, mask: str = "[SECRET]", min_score: float = 12.0
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones become one mask.

    Texts without secrets, null ones included, stay as they are, and so does every other column.
    """

    def masked(part: Column) -> Column:
        text = part["text"]

        def step(seen: Column, s: Column) -> Column:
            gap = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
            out = F.when(s["start"] >= seen["at"], F.concat(seen["out"], gap, F.lit(mask))).otherwise(seen["out"])
            return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), out.alias("out"))

        return F.aggregate(
            F.sort_array(F.concat(part["secrets"]["known"], part["secrets"]["random"])),
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            step,
            lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))),
        )

    text = F.array_join(F.transform(_in_parts(docs, model, min_score), masked), "")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
