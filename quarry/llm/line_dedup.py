"""Removal of line runs that repeat earlier text, by winnowing over line hashes.

A window starts at every line and ends with the line that completes ``min_words`` words, so it depends on
nothing outside itself.  The least line hash of a window is its fingerprint: two equal runs of at least that length
hold equal windows and thus share a fingerprint.  Only windows whose fingerprint also occurs elsewhere are
compared.  A run can go on for a few lines after its last full window; these belong to the window that ends with
the run and reaches back to ``min_words`` words.  Such a window starts like a full one, so it is kept as that one's further
lines.  Both kinds together cover every repeated run, and it is deleted but for its first occurrence.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stage_table
from quarry.sources.tables import table

MIN_WORDS = 50
#: Sorts documents without an id after all others.
LAST = (1 << 63) - 1


def document_key(documents: DataFrame) -> list:
    """Rows are told apart by id and text; identical rows count as one document."""
    return [F.coalesce(documents["doc_id"], F.lit(LAST)).alias("_id"), F.xxhash64(documents["text"]).alias("_hash")]


def line_windows(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per window: document key, first and last line number, fingerprint with its line, hash of all lines, and
    the lines ``more`` after it up to which the lines behind the first hold fewer than ``min_words`` words."""
    lines = documents.select(*document_key(documents), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    content = F.trim(F.translate("content", "\t\r", "  "))
    words = F.when(content == "", 0).otherwise(F.size(F.split(content, " +")))
    lines = lines.select("_id", "_hash", "line", F.xxhash64(content).alias("print"), words.alias("words")).where("words > 0")
    lines = lines.repartition("_id", "_hash").dropDuplicates(["_id", "_hash", "line"])
    text = Window.partitionBy("_id", "_hash")
    before = text.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    window = text.orderBy("start").rangeBetween(0, min_words - 1)
    lines = lines.select(
        "_id", "_hash", "line", "start", F.min(F.struct("print", "line")).over(window).alias("least"),
        F.collect_list(F.struct("line", "print")).over(window).alias("held"), F.sum("words").over(window).alias("size"))
    following = text.orderBy("start")
    after, full = F.lead("held").over(following), F.lead("size").over(following) >= min_words
    lines = lines.withColumn("after", F.coalesce(after, F.array())).withColumn("full", F.coalesce(full, F.lit(False)))
    # The next line's window holds this one's other lines, then those wanted, and at last the line that completes it.
    # A window of one line takes the next in any case, so that blank lines between the two are inside a window.
    count = F.size("after") - F.size("held") + 1 - F.col("full").cast("int")
    return lines.where(F.col("size") >= min_words).select(
        "_id", "_hash", F.col("line").alias("first"), F.element_at("held", -1)["line"].alias("last"),
        F.col("least.print").alias("print"), F.col("least.line").alias("at"), F.xxhash64("held.print").alias("content"),
        F.slice("after", F.size("held"), F.greatest(count, (F.size("held") == 1).cast("int"))).alias("more"))


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``_id, _hash, runs``: for each document with repeats the runs of lines ``(first, last)`` covered by windows that also
    occur earlier (in a document with a smaller id, or further up in the same one)."""
    windows = stage_table(line_windows(documents, min_words), "windows")
    place = F.struct("_id", "_hash", "at")
    prints = windows.groupBy("print").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    shared = windows.join(prints.where("low != high").select("print"), "print")
    longer = F.transform("more", lambda x, i: F.struct(
        x["line"].alias("last"), F.xxhash64("content", F.slice("more.print", 1, i + 1)).alias("content")))
    shared = shared.select("print", "_id", "_hash", "first", F.inline(F.concat(F.array(F.struct("last", "content")), longer)))
    origin = F.struct("_id", "_hash", "first")
    firsts = shared.groupBy("print", "content").agg(F.min(origin).alias("origin"), F.count(F.lit(1)).alias("copies"))
    later = shared.join(firsts.where("copies > 1"), ["print", "content"]).where(origin != F.col("origin"))
    text = Window.partitionBy("_id", "_hash").orderBy("first", "last")
    reach = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("opens", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("_id", "_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("_id", "_hash").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later repeats of line runs of at least ``min_words`` words cut from ``text``, plus
    ``removed_lines`` (how many lines were cut).

    Null texts stay null; other columns are unchanged, and one named ``removed_lines`` is replaced.
    """
    runs = repeated_runs(documents, min_words)
    marked = documents.join(runs, (F.coalesce(documents["doc_id"], F.lit(LAST)) == runs["_id"])
                            & (F.xxhash64(documents["text"]) == runs["_hash"]), "left")
    lines = F.split(documents["text"], "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists(runs["_runs"], lambda r: i.between(r["first"], r["last"])))
    cut = F.when(runs["_runs"].isNull(), documents["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
    count = F.coalesce(F.aggregate(runs["_runs"], F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
    return marked.select(*[cut if c == "text" else documents[c] for c in documents.columns if c != "removed_lines"],
                         count.alias("removed_lines"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Id, remaining text and number of removed lines of every document of the folder."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
