"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is only a mask: changing which rules
count, comparing policy versions or asking what a rule alone removes never
reads a text again.

Odd input: a null text counts as an empty one, which has no words and fails
``too_few_words``.  Repeated rows each get their own ledger.  An input column
that is already called ``ledger`` is replaced.  Texts of any length are
measured whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` is a SQL condition over the measurements."""

    name: str
    fails: str


RULES: tuple[Rule, ...] = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > n_words"),
    Rule("shouting", "10 * n_upper_words > 3 * n_words"),
    Rule("duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 40 * n_words"),
)

#: Policy versions: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "strict": tuple(rule.name for rule in RULES),
}


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found at least twice in ``words``.

    Windows are compared by a 64-bit hash.  Sorting (hash, start) puts equal
    windows side by side, so the cost is n log n however often one repeats.
    """

    def covered(starts: Column) -> Column:
        fresh = F.aggregate(
            starts,
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
            lambda a, s: F.struct(s.alias("last"), (a["n"] + F.least(F.lit(width), s - a["last"])).alias("n")),
        )
        return fresh["n"]

    def repeated(found: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(found, i)["h"] == x["h"], F.lit(False))
        return F.filter(found, lambda x, i: same(x, i + 1) | (F.when(i > 0, same(x, i - 1)).otherwise(False)))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _bound(ordered, lambda found: F.sort_array(F.transform(repeated(found), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_bound(starts, covered))

    def hashed(w: Column) -> Column:
        last = F.size(w) - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(width))))

    return _bound(_bound(words, hashed), count)


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def with_ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the struct column ``ledger``: the measurements and ``failed``, the bits of the failed rules."""
    kept = [c for c in docs.columns if c != "ledger"]
    split = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body")
    ).select(
        "row",
        "body",
        F.array_remove(F.split("body", SPACE), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    measured = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.regexp_count("body", F.lit(r"(?<![^ \t-\r])\p{Lu}{2}[^ \t-\r]*(?<!\p{Ll})(?![^ \t-\r])")).cast("long").alias("n_upper_words"),
    )
    bits = sum((F.when(F.expr(r.fails), 1 << i).otherwise(0).cast("long") for i, r in enumerate(rules)), F.lit(0).cast("long"))
    names = [c for c in measured.columns if c != "row"]
    return measured.withColumn("failed", bits).select("row.*", F.struct(*names, "failed").alias("ledger"))


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether the ledger passes every rule that ``policy`` names."""
    return F.col("ledger.failed").bitwiseAND(F.lit(mask_of(policy, rules))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule in it: documents that fail the rule, and those that only this rule rejects.

    Columns: policy, rule, documents, failed, only_this_rule.  The documents
    are first counted by their bits, so the policies are compared on at most
    2 ** (number of rules) rows.  An empty ledger gives an empty table.
    """
    by_bits = ledger.groupBy(F.col("ledger.failed").alias("failed")).agg(F.count("*").alias("n"))
    cases = F.array(
        *(
            F.struct(F.lit(p).alias("policy"), F.lit(name).alias("rule"), F.lit(mask_of(names, rules)).cast("long").alias("mask"), F.lit(mask_of([name], rules)).cast("long").alias("bit"))
            for p, names in policies.items()
            for name in names
        )
    )
    each = by_bits.select("failed", "n", F.inline(cases))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")
    return each.groupBy("policy", "rule").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("only_this_rule"),
    )
