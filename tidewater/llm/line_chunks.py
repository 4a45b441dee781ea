"""Removal of passages that repeat across documents, by content-defined chunks of lines.

Where a passage begins and ends is seen from the lines around its lines in all
documents. Inside it a rolling hash over the hashes of the last lines sets the
borders, so chunks stay short however long a passage is, and a line put in or
taken out moves only the borders next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidewater.llm.common import UNSPACED, in_slots, stored, whole_text

# Repeated passages that have fewer words and also fewer lines with text stay: headings, greetings and the like.
LEAST_WORDS = 50
LEAST_LINES = 3
# The rolling hash covers this many lines and ends a chunk after one line in CHUNK_LINES.
HASHED_LINES = 3
CHUNK_LINES = 16
DOCUMENT = ["doc_id", "text_hash"]


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _words(line: Column) -> Column:
    """Words of a line; in scripts without spaces each character is one."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    unspaced = F.when(F.octet_length(line) > F.length(line), F.regexp_count(line, F.lit(f"[{UNSPACED}]"))).otherwise(0)
    return F.when(F.trim(line) == "", 0).otherwise(spaces + 1 + unspaced)


def _long_enough(over: WindowSpec) -> Column:
    """Whether the chunks of a window are long enough together to go."""
    return (F.sum("words").over(over) >= LEAST_WORDS) | (F.sum("filled").over(over) >= LEAST_LINES)


def repeated_chunks(rows: DataFrame) -> DataFrame:
    """Chunks of lines that occur more than once: doc_id, text_hash, start, end, words, filled, passage, chunk_hash.

    A stretch ends between two lines unless each is the other's only neighbour
    on that side wherever it occurs; the start and the end of a text count as
    neighbours. The rolling hash starts anew with each stretch and cuts it into
    chunks. So a line is in the same chunk in every document, and its first
    line stands for the chunk. Neighbouring chunks that also follow each other
    elsewhere form a passage. Chunks in passages of fewer than LEAST_WORDS
    words and LEAST_LINES lines with text are left out; `filled` counts these.
    """
    parts = F.transform(_lines("text"), lambda x: F.struct(F.xxhash64(x).alias("line"), _words(x).alias("words")))
    texts = stored(rows.select(*DOCUMENT, parts.alias("parts")), "lines")
    edge, hashes = F.array(F.lit(0).cast("long")), F.col("parts.line")
    before = F.concat(edge, hashes)
    after = F.concat(F.slice(hashes, F.lit(2), F.size("parts")), edge)
    around = texts.select(*DOCUMENT, F.posexplode(F.arrays_zip(hashes.alias("line"), before.alias("before"), after.alias("after"))))
    around = around.where("col.line is not null").select("col.*", F.xxhash64(*DOCUMENT, "pos").alias("place"))
    single = lambda name: F.min(name) == F.max(name)
    repeated = around.groupBy("line").agg(*[single(c).alias(f"one_{c}") for c in ("before", "after", "place")])
    repeated = repeated.where("not one_place").drop("one_place")

    lines = texts.select(*DOCUMENT, F.posexplode("parts").alias("at", "part")).select(*DOCUMENT, "at", "part.*")
    lines = lines.join(repeated, "line").repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "at"])
    along = Window.partitionBy(*DOCUMENT).orderBy("at")
    joined = F.col("one_before") & F.lag("one_after", 1, False).over(along) & (F.lag("at").over(along) == F.col("at") - 1)
    lines = lines.withColumn("begins", ~F.coalesce(joined, F.lit(False)))
    lines = lines.withColumn("stretch", F.sum(F.col("begins").cast("int")).over(along))
    inside = Window.partitionBy(*DOCUMENT, "stretch").orderBy("at")
    rolling = F.xxhash64(*[F.lag("line", k).over(inside) for k in reversed(range(HASHED_LINES))])
    lines = lines.withColumn("cut", (F.pmod(rolling, F.lit(CHUNK_LINES)) == 0).cast("int"))
    lines = lines.withColumn("chunk", F.sum("cut").over(inside) - F.col("cut"))
    chunks = lines.groupBy(*DOCUMENT, "stretch", "chunk").agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.sum("words").alias("words"),
        F.count_if(F.col("words") > 0).alias("filled"),
        F.min_by("line", "at").alias("chunk_hash"),
    )

    along = Window.partitionBy(*DOCUMENT).orderBy("start")
    follows = F.lag("end").over(along) == F.col("start") - 1
    # A chunk that follows no other gets a value of its own, which no other chunk shares.
    pair = F.when(follows, F.xxhash64(F.lag("chunk_hash").over(along), "chunk_hash")).otherwise(F.xxhash64(*DOCUMENT, "start"))
    chunks = stored(chunks.withColumn("pair", pair).drop("stretch", "chunk"), "chunks")
    pairs = chunks.groupBy("pair").count().where("count > 1")
    chunks = chunks.join(pairs, "pair", "left").withColumn("passage", F.sum(F.col("count").isNull().cast("int")).over(along))
    chunks = chunks.withColumn("long", _long_enough(Window.partitionBy(*DOCUMENT, "passage"))).where("long")
    return chunks.select(*DOCUMENT, "start", "end", "words", "filled", "passage", "chunk_hash")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages from the column text, keeping the first of each.

    Needs doc_id and text and returns all rows and columns of `docs`, with
    `removed_lines`, the number of lines that went (an earlier column of that
    name is replaced). The first occurrence is that in the smallest doc_id
    (null before all others), and there the earliest; chunks count as equal
    when all their bytes are. A document may be left with an empty text.

    Null and empty texts stay as they are. Rows that repeat both id and text
    are one document: they are cut alike. Lines go only in runs of at least
    LEAST_WORDS words or LEAST_LINES lines with text, so a first occurrence keeps the blank lines it repeats.
    """
    docs = docs.drop("removed_lines")
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    chunks = stored(repeated_chunks(rows), "chunks")

    def matching(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = keys.withColumnsRenamed({c: f"_{c}" for c in DOCUMENT})
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
        return documents.join(keys, same, how).drop("_doc_id", "_text_hash")

    # Byte comparison: a chunk goes only if all its bytes are those of the first one.
    held = in_slots(rows, ["text_hash"], chunks, "held").where("held").select(*DOCUMENT, "text")
    size = F.col("end") - F.col("start") + 1
    content = F.array_join(F.slice(_lines("text"), F.col("start") + 1, size), "\n")
    place = F.struct(*DOCUMENT, "start").alias("place")
    texts = matching(held, chunks, "inner").select("chunk_hash", place, "end", "words", "filled", "passage", content.alias("content"))
    texts = stored(texts, "chunk-texts")
    firsts = texts.groupBy("chunk_hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = texts.join(firsts, "chunk_hash").where(F.col("place").eqNullSafe(F.col("first")))
    firsts = firsts.select("chunk_hash", "first", F.col("content").alias("first_content"))
    gone = texts.join(firsts, "chunk_hash").where(~F.col("place").eqNullSafe(F.col("first")) & (F.col("content") == F.col("first_content")))
    gone = gone.select("place.*", "end", "words", "filled", "passage").distinct()
    along = Window.partitionBy(*DOCUMENT, "passage").orderBy("start")
    begins = F.coalesce(F.lag("end").over(along) != F.col("start") - 1, F.lit(True))
    gone = gone.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(along))
    gone = gone.withColumn("long", _long_enough(Window.partitionBy(*DOCUMENT, "passage", "run"))).where("long")
    gone = gone.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    gone = stored(gone, "removed-lines")

    # Only documents that lose lines are shuffled.
    packed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), F.struct("*").alias("doc"))
    packed = in_slots(packed, ["text_hash"], gone, "touched")
    touched = matching(packed.where("touched"), gone, "left")
    inside = lambda at: F.exists("gone", lambda x: (at >= x["start"]) & (at <= x["end"]))
    kept = F.filter(_lines("doc.text"), lambda _, at: ~inside(at))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.aggregate("gone", F.lit(0), lambda n, x: n + x["end"] - x["start"] + 1)
    result = lambda frame, text, removed: frame.select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns], removed.alias("removed_lines")
    )
    return result(touched, text, F.coalesce(removed, F.lit(0))).union(
        result(packed.where("not touched"), F.col("doc.text"), F.lit(0))
    )
