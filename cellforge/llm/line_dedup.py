"""Removal of lines that repeat an earlier line exactly or with few edits.

Two lines within ``edits`` edits share at least one of ``edits + 1`` segments,
found at nearly the same place.  Every distinct line is therefore entered in an
index under its segments, and looks up the substrings that could be a segment
of a line of similar length.  Lines that meet under a key are compared by a
banded edit distance that keeps one column of the band in the bits of a number.

A line goes when an earlier line is equal or within ``edits`` edits; the
earliest always stays.  To tell that, every line under a key is first compared
with the earliest ones there, so a large group of variants costs one comparison
a line.  Lines that this doesn't settle are compared with the others under their
keys whose letter counts are near enough.

Lines of any length are compared for equality.  Only those with ``least``
characters or more are also compared by edits, since two edits make another
word of a short one.

Odd input: blank lines always stay, as do null texts.  Repeated rows and documents that share an id are told apart by their
place in the table, so the later ones lose their lines.  ``docs`` is read twice
and must give its rows in the same order, as a stored table does.  Input
columns named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.session import BROADCAST_ROW_LIMIT, cut_lineage, row_count_at_most, sized_broadcast

EDITS, LEAST = 2, 20


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def within_edits(left: Column, right: Column, edits: int = EDITS) -> Column:
    """Whether the edit distance of two strings is at most ``edits``.

    Bit ``b`` of the state stands for the cell ``b - edits`` rows off the main
    diagonal: ``up`` and ``down`` hold the cells that are one more or one less
    than their upper neighbour.  ``far`` is the distance along the band's lower
    edge, then along the last row, whose bit is ``last``.
    """
    band = 2 * edits + 1
    full = (1 << band) - 1
    long = lambda n: F.lit(n).cast("long")

    def column(rows: Column, size: Column, state: Column, char: Column, i: Column) -> Column:
        equal = sum(
            (F.when(F.get(rows, i + (b - edits)) == char, long(1 << b)).otherwise(long(0)) for b in range(band)), long(0)
        )
        up, down = state["up"], state["down"]
        diagonal = _bound(
            equal, lambda e: ((e.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(e).bitwiseOR(down).bitwiseAND(long(full))
        )

        def advance(same: Column) -> Column:
            right_up = down.bitwiseOR(same.bitwiseOR(up).bitwiseXOR(long(full)))
            right_down = same.bitwiseAND(up)
            lower = F.shiftright(same, 1)
            last = state["last"]
            along = F.when(right_up.bitwiseAND(last) != 0, 1).when(right_down.bitwiseAND(last) != 0, -1).otherwise(0)
            edge = F.when(same.bitwiseAND(long(1 << band - 1)) == 0, 1).otherwise(0)
            return F.struct(
                right_down.bitwiseOR(lower.bitwiseOR(right_up).bitwiseXOR(long(full))).alias("up"),
                lower.bitwiseAND(right_up).alias("down"),
                (state["far"] + F.when(i < size - edits, edge).otherwise(along)).alias("far"),
                F.when(i < size - edits, last).otherwise(F.shiftright(last, 1)).alias("last"),
            )

        return _bound(diagonal, advance)

    def distance(rows: Column, columns: Column) -> Column:
        numbered = F.transform(columns, lambda c, i: F.struct(c.alias("c"), i.alias("i")))
        start = F.struct(long(full >> edits << edits).alias("up"), long(0).alias("down"), F.lit(edits).alias("far"), long(1 << band - 2).alias("last"))
        size = F.size(rows)
        beyond = 2 * edits + F.size(columns) - size  # from here the last row cannot come back within reach
        return F.aggregate(
            numbered,
            start,
            lambda state, x: F.when(state["far"] > beyond, state).otherwise(column(rows, size, state, x["c"], x["i"])),
        )["far"]

    chars = lambda s: F.split(s, "")
    near = _bound(chars(left), lambda rows: _bound(chars(right), lambda columns: distance(rows, columns))) <= edits
    apart = F.abs(F.length(left) - F.length(right)) > edits
    short = F.least(F.length(left), F.length(right)) <= 2 * edits
    return F.when(apart, False).when(short, F.levenshtein(left, right) <= edits).otherwise(near)


def _entries(lines: DataFrame, edits: int) -> DataFrame:
    """(at, key, own): the keys under which each line is indexed (``own``), and those it looks up.

    A key holds a segment's number and text and the length of the indexed line.
    """
    parts = edits + 1
    cases = [(i, 0, 0, True) for i in range(parts)] + [
        (i, shorter, shift, False)
        for shorter in range(parts)
        for i in range(parts)
        for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
        if shorter or shift
    ]
    table = ", ".join(f"struct({i} as i, {shorter} as shorter, {shift} as shift, {own} as own)" for i, shorter, shift, own in cases)
    return (
        lines.select("at", "line", F.length("line").alias("size"), F.expr(f"inline(array({table}))"))
        .withColumn("total", F.expr("size - shorter"))
        .withColumn("begin", F.expr(f"cast(total div {parts} as int) * i + greatest(total % {parts} - ({parts} - i), 0)"))
        .withColumn("length", F.expr(f"cast(total div {parts} as int) + if(total % {parts} > {edits} - i, 1, 0)"))
        .select("at", F.expr("xxhash64(i, total, substring(line, begin + shift + 1, length))").alias("key"), "own")
    )


def _letter_counts(line: Column) -> Column:
    """How often letters of each group occur; one edit changes these counts by two in all, at most."""
    groups = ("a", "e", "i", "o", "u", "n", "t", "s", "r", "[hl]", "[dc]", "[mpg]", "[ ,.]")
    return F.struct(*(F.regexp_count(line, F.lit(g)).alias(f"c{i}") for i, g in enumerate(groups)))


def _counts_apart(left: str, right: str) -> str:
    return " + ".join(f"abs({left}.c{i} - {right}.c{i})" for i in range(13))


def repeats_of_earlier(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(at) of each distinct line (at, line) that is within ``edits`` edits of a line with a smaller ``at``."""
    entries = _entries(lines, edits)
    first = lambda own: F.min(F.when(F.col("own") == own, F.col("at")))
    shared = entries.groupBy("key").agg(first(True).alias("a"), first(False).alias("b"), F.count("*").alias("n"))
    shared = cut_lineage(shared.filter("n > 1 and a is not null and (b is null or a <> b or n > 2)"), "shared")
    met = cut_lineage(entries.join(sized_broadcast(shared), "key"), "met")
    texts = cut_lineage(
        lines.join(sized_broadcast(cut_lineage(met.select("at").distinct(), "met-ids")), "at", "left_semi").withColumn("counts", _letter_counts(F.col("line"))), "met-lines"
    )

    def settled(pairs: DataFrame) -> DataFrame:
        """The later line of each pair that is near enough."""
        pairs = pairs.filter("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        compared = (
            pairs.join(texts.select(F.col("at").alias("u"), F.col("line").alias("left"), F.col("counts").alias("x")), "u")
            .join(texts.select(F.col("at").alias("v"), F.col("line").alias("right"), F.col("counts").alias("y")), "v")
            .filter(f"{_counts_apart('x', 'y')} <= {2 * edits}")
        )
        near = compared.filter(within_edits(F.col("left"), F.col("right"), edits))
        return cut_lineage(near.select(F.col("v").alias("at")).distinct(), "settled")

    with_first = met.select(F.col("at").alias("u"), F.col("a").alias("v")).union(
        met.filter("own and b is not null").select("at", "b")
    )
    easy = settled(with_first)
    counted = met.join(texts.select("at", "counts"), "at")
    open_ = counted.join(easy, "at", "left_anti").select("key", F.col("at").alias("v"), F.col("own").alias("v_own"), F.col("counts").alias("y"))
    others = counted.filter("at <> a and (b is null or at <> b or own)").select("key", F.col("at").alias("u"), "own", F.col("counts").alias("x"))
    near_enough = f"u < v and (own or v_own) and {_counts_apart('x', 'y')} <= {2 * edits}"
    rest = open_.join(others, "key").filter(near_enough).select("u", "v")
    return easy.union(settled(rest)).distinct()


def without_repeated_lines(docs: DataFrame, text: str = "text", edits: int = EDITS, least: int = LEAST) -> DataFrame:
    """Take repeated lines out of ``text``; add ``n_lines`` and how many went, ``n_equal`` and ``n_near``."""
    given = [c for c in docs.columns if c not in ("n_lines", "n_equal", "n_near")]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"), F.monotonically_increasing_id().alias("place")
    )
    found = (
        rows.select("place", F.posexplode(F.split(f"row.{text}", "\n")).alias("nth", "line"))
        .withColumn("at", F.monotonically_increasing_id())
        .filter(F.col("line").rlike(r"[^ \t-\r]"))
    )
    name = F.struct(F.xxhash64("line").alias("x"), F.crc32(F.col("line").cast("binary")).alias("y"))
    lines = cut_lineage(found.groupBy("line").agg(F.min("at").alias("at")), "lines", "zstd")
    near = repeats_of_earlier(lines.filter(F.length("line") >= least), edits).withColumn("near", F.lit(True))
    judged = lines.select(name.alias("name"), F.col("at").alias("first")).join(near.withColumnRenamed("at", "first"), "first", "left")
    repeats = found.select("place", "nth", "at", name.alias("name")).join(judged, "name").filter("near or at <> first")
    repeats = cut_lineage(repeats.select("place", "nth", (F.col("at") != F.col("first")).alias("equal")), "repeats")
    gone = repeats.groupBy("place").agg(F.collect_list("nth").alias("gone"), F.count_if("equal").alias("n_equal"))
    if row_count_at_most(repeats, BROADCAST_ROW_LIMIT) is not None:  # else the texts are shuffled
        gone = F.broadcast(gone)
    split = F.split(f"row.{text}", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone"))
    joined = rows.join(gone, "place", "left")
    rebuilt = F.when(F.col("gone").isNull(), F.col(f"row.{text}")).otherwise(
        _bound(split, lambda every: F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n"))
    )
    n_equal = F.coalesce("n_equal", F.lit(0)).cast("long")
    return joined.select(
        *((rebuilt if c == text else F.col(f"row.`{c}`")).alias(c) for c in given),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        n_equal.alias("n_equal"),
        (F.coalesce(F.size("gone"), F.lit(0)) - n_equal).cast("long").alias("n_near"),
    )
