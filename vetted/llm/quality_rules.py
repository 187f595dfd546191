"""Quality rules kept as a ledger: every rule is evaluated once per document.

The ledger holds the measurements and one failure bit per rule.  A policy is a
named set of rules, so applying another version, or asking what a rule alone
rejects, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.llm.common import words_of

#: Each rule's failure condition over the measurements.  The position is the rule's bit:
#: append new rules, never reorder them.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["word_chars"],
    "repeated_lines": lambda m: (m["n_dup_lines"] >= 3) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
    "capitals": lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"],
}
#: Versions of the policy; a document is kept if it fails none of the version's rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "strict": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals")
_WINDOW = 8
_WHITE = " \t\n\x0b\f\r"


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside eight-word windows that occur twice or more."""

    def places(windows: Column) -> Column:  # (window, place) in order, so that equal ones are neighbours
        return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(p: Column) -> Column:
        again = lambda x, i: F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False)) | \
            F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(p, again), lambda x: x["i"]))

    def covered(s: Column) -> Column:
        reach = F.transform(s, lambda x, i: F.least(
            F.coalesce(F.get(s, i + 1) - x, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def count(windows: Column) -> Column:
        found = _with(places(windows), lambda p: _with(starts(p), covered))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found) \
            .otherwise(F.lit(0).cast("bigint"))

    def windows_of(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - _WINDOW),
                           lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(_WINDOW)]))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > _WINDOW, _with(codes, lambda c: _with(windows_of(c), count))) \
        .otherwise(F.lit(0).cast("bigint"))


def text_ledger(text: Column) -> Column:
    """The measurements of a text and ``failed``, a number with bit i set if rule i fails.

    ``n_repeat_words`` counts the words that lie in an eight-word window found
    twice or more in the text, the first occurrence included.  ``n_dup_lines``
    counts lines with a word that equal an earlier line.  A null or empty text
    measures 0 everywhere and fails ``few_words``.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_lines": F.size(lines), "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}"))}
        return F.struct(*[found[m].cast("bigint").alias(m) for m in MEASURES])

    def judged(m: Column) -> Column:
        failed = sum((rule(m).cast("int") * (1 << bit) for bit, rule in enumerate(RULES.values())),
                     F.lit(0))
        return F.struct(*[m[k].alias(k) for k in MEASURES], failed.alias("failed"))

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "")
    return _with(words_of(text), lambda w: _with(lines, lambda x: _with(measured(w, x), judged)))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and the failure bits of every row of ``docs``."""
    return docs.select("doc_id", text_ledger(F.col("text")).alias("ledger")).select("doc_id", "ledger.*")


def kept_by(policy: str, failed: Column) -> Column:
    """True if the ledger's ``failed`` bits hold none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that no other rule rejects."""
    mask = policy_mask(POLICIES[policy])
    rejecting = ledger.select(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")) \
        .groupBy("bits").agg(F.count(F.lit(1)).alias("n"))
    bits = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit"))
                     for r in POLICIES[policy]])
    each = rejecting.select("bits", "n", F.inline(bits))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))),
                   F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))),
                   F.lit(0)).alias("failing_only_this"))
