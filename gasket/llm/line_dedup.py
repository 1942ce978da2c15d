"""Removal of repeated lines and runs of lines, by winnowing over line hashes.

A line of ``line_bytes`` bytes or more is a window of its own.  Shorter ones
often recur by chance, so they count only in windows of ``run_lines``
consecutive lines, or as a whole text that has fewer.  The line with the
smallest hash of each window is its fingerprint; equal windows have equal
fingerprints.  Each document sends out its selected fingerprints alone, once
for all windows that share one, with the few lines around them.  Fingerprints that occur at two
places are joined, and from them the match is extended to both sides: every
window around them is compared, by the hash of all its lines, with the first
place where it stands.  Blank lines are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_LINES = 3
LINE_BYTES = 20  # without white space around it: about four words, or seven characters of Chinese
SPACE = " \t\r\x0b\f"


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & F.col(f"{a}.mark").eqNullSafe(F.col(f"{b}.mark"))


def _windows(own: Column, near: Column, run_lines: int) -> Column:
    """The windows whose fingerprint is the line ``own``, from the lines ``near`` it."""
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.size(near) - run_lines + 1, F.lit(1))), lambda i: F.slice(near, i, run_lines))
    # A window of long lines alone repeats only if each of them does.
    mixed = F.filter(every, lambda run: F.exists(run, lambda x: x["short"]) & (F.array_min(run)["line"] == own["line"]))
    return F.concat(mixed, F.filter(F.array(F.array(own)), lambda _: ~own["short"]))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, line_bytes: int = LINE_BYTES) -> DataFrame:
    """``id, mark, lines``: the numbers (from 0) of the lines to remove from each document that has any.

    ``mark`` is the hash of the text; id and mark name a document.
    """
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), F.split("text", "\n").alias("text"))
    size = lambda t: F.octet_length(F.btrim(t, F.lit(SPACE)))
    lines = keyed.select("id", "mark", F.filter(F.transform("text", lambda t, i: F.when(size(t) > 0, F.struct(
        F.xxhash64(t).alias("hash"), i.alias("line"), (size(t) < line_bytes).alias("short")))), F.isnotnull).alias("lines"))
    first = lambda i: F.greatest(i - run_lines + 2, F.lit(1))
    around = F.transform("lines", lambda x, i: F.struct(
        x.alias("own"), F.slice("lines", first(i), i + run_lines - first(i) + 1).alias("near")))
    selected = lines.select("id", "mark", F.inline(F.filter(
        around, lambda x: F.size(_windows(x["own"], x["near"], run_lines)) > 0))).withColumn("fingerprint", F.col("own.hash"))
    place = F.struct("id", "mark", "own.line")
    several = selected.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    runs = selected.join(several.select("fingerprint"), "fingerprint", "left_semi").select(
        "id", "mark", F.explode(_windows(F.col("own"), F.col("near"), run_lines)).alias("run")).select(
        F.xxhash64(F.transform("run", lambda x: x["hash"])).alias("whole"),
        F.struct("id", "mark", F.col("run")[0]["line"].alias("line")).alias("at"), F.transform("run", lambda x: x["line"]).alias("run"))
    firsts = runs.groupBy("whole").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    later = runs.join(firsts, "whole").where("at > first")
    return later.select("at.id", "at.mark", F.explode("run").alias("line")).groupBy("id", "mark").agg(
        F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, removed: str = "removed_lines",
                        line_bytes: int = LINE_BYTES) -> DataFrame:
    """``docs`` without lines that stand earlier in the table.

    That is any line of ``line_bytes`` bytes or more (1: any line), and shorter
    ones in a run of ``run_lines`` or more that stands earlier, or in a text of
    fewer lines that is all of an earlier text, too.  Blank lines, with nothing
    but white space, are passed over.

    Documents come in the order of ``doc_id`` (null first), then of a hash of
    the text; the first occurrence stays.  The column ``removed``, added
    or replaced, says how many lines went.  A text that loses nothing, a null
    and an empty one stay as they are.  Repeated rows, alike in id and text,
    count as one document and come out alike.  Other columns pass through,
    whatever their names; an empty table gives no rows.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    found = whole.alias("a").join(repeated_lines(docs, run_lines, line_bytes).alias("b"), _same_document("a", "b"), "left").select("row", "lines")
    text = F.split("row.text", "\n")
    kept = F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(text) - 1), "lines"), lambda i: F.get(text, i)), "\n")
    row = F.col("row").withField("text", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept))
    return found.select(row.withField(removed, F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))).alias("row")).select("row.*")
