"""Secrets in texts: assigned passwords, access keys, long hex numbers and random-looking strings.

Known forms are found by their patterns. Other candidates are long runs of
characters that keys are written in. A window slides over each run; the
Shannon entropy of its characters comes from counts that are changed by the
one character that enters and the one that leaves. A run is reported if some
window reaches the entropy of its character class and no allowed form matches.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasworks.llm.text import characters, find_all, in_order, let

# Names before a value are matched in either case; group 2 is the value.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
# A possessive run of enough characters is what a run of any length leaves once short ones are dropped.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_NUMBER = r"[0-9a-f]{24,}+"
WINDOW = 20
# Character classes: their letters, and the entropy in bits that a window must reach.
CLASSES = {
    "random_hex": ("0123456789ABCDEFabcdef", 3.0),
    "random_text": ("+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", 3.7),
}
KINDS = ("assign", "access", "hex", *CLASSES)
# Harmless forms: words and paths without digits, numbers without letters, and identifiers with the usual dashes.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")


def largest_entropy(run: Column, letters: str, window: int = WINDOW) -> Column:
    """The largest Shannon entropy of ``window`` consecutive characters of ``run``, in bits a character.

    ``run`` has at least ``window`` characters, all of them among ``letters``.
    """
    # n log2 n for each count n that a window can hold
    weight = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])
    codes = F.transform(characters(run), lambda c: F.instr(F.lit(letters), c) - 1)

    def slide(state: Column, step: Column) -> Column:
        entering, leaving = step["entering"], step["leaving"]
        left = F.when(leaving >= 0, F.get(state["counts"], leaving)).otherwise(0)
        there = F.get(state["counts"], entering) - (entering == leaving).cast("int")
        total = (state["total"] + F.when(left > 0, F.get(weight, left - 1) - F.get(weight, left)).otherwise(0.0)
                 + F.get(weight, there + 1) - F.get(weight, there))
        return F.struct(
            F.transform(state["counts"], lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"))
            .alias("counts"),
            total.alias("total"),
            F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    steps = let(codes, lambda codes: F.transform(codes, lambda code, i: F.struct(
        code.alias("entering"), F.when(i >= window, F.get(codes, i - window)).otherwise(-1).alias("leaving"),
        (i >= window - 1).alias("full"))))
    start = F.struct(F.array_repeat(F.lit(0), len(letters)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(window * log2(window)).alias("least"))
    return F.aggregate(steps, start, slide, lambda state: F.lit(log2(window)) - state["least"] / window)


def find_secrets(documents: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add the spans of secrets in each whole text: an array of (kind, start, end) in order.

    Positions are code points, ends exclusive. Random-looking runs within a
    span of a known form aren't repeated. A null or empty text has no spans.
    An input column called as ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    known = F.concat(
        spans("assign", F.filter(find_all(whole, ASSIGNED, group=2), lambda x: F.length(x["found"]) >= 6)),
        spans("access", find_all(whole, ACCESS_KEY)),
        spans("hex", find_all(whole, HEX_NUMBER)))

    def random(kind: str) -> Column:
        letters, least = CLASSES[kind]
        # Runs stand alone, so that a hex number inside a longer key isn't taken for one.
        members = letters.replace("-", r"\-")
        runs = find_all(whole, rf"(?<![+/_A-Za-z0-9-])[{members}]{{{WINDOW},}}+(?![+/_A-Za-z0-9-])")
        return spans(kind, F.filter(runs, lambda x: ~F.array_max(F.array(
            *[x["found"].rlike(form) for form in ALLOWED])) & (largest_entropy(x["found"], letters) >= least)))

    return documents.withColumn(secrets, let(known, lambda known: in_order(F.concat(known, F.filter(
        F.concat(*map(random, CLASSES)), lambda x: ~F.exists(
            known, lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"])))), KINDS)))
