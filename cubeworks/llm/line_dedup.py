"""Remove lines that nearly repeat an earlier line, within or across documents.

An exact set-similarity join on the five-word shingles of each line. In any fixed order of
shingles, two similar lines must share several of their first few. Most lines share too few
with all others together and are done. The rest are compared with shingles ordered from rare to
common; length and position rule out most remaining candidates, and the Jaccard similarity of
the full sets decides. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.scratch import discard, keep

#: Shingle counts are kept for this many hash classes, whatever the size of the corpus.
#: They only order shingles; sharing a class costs candidates, never a match.
CLASSES = 1 << 16
#: How many of a line's first shingles other lines must have before it is compared. Each one more
#: adds a shingle per line to those matched, and leaves fewer lines that share some by chance.
IN_COMMON = 3


def lines_of(docs: DataFrame) -> DataFrame:
    """One row per line with words: ``line`` (from 0), its lower-case text and the other columns."""
    others = [c for c in docs.columns if c != "text"]
    lines = docs.select(*others, F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "text"))
    return lines.where(F.ltrim("text", F.lit(" \t\n\x0b\f\r")) != "")


def hashed_words() -> Column:
    """The hashes of the words of ``text``, as shingles overlap and numbers combine faster than texts.

    Blanks split words fastest, so rare white space becomes blanks first.
    """
    text = F.col("text")
    odd = text.contains("\t") | text.contains("\r") | text.contains("\x0b") | text.contains("\f")
    blanks = F.when(odd, F.translate(text, "\t\r\x0b\f", "    ")).otherwise(text)
    return F.transform(F.array_remove(F.split(blanks, " "), ""), lambda word: F.xxhash64(word))


def with_words(lines: DataFrame) -> DataFrame:
    """Replace ``text`` by the hashes of its ``words``."""
    return lines.withColumn("words", hashed_words()).drop("text")


def shingle(hashed: Column, first: Column, start: Column, words: int) -> Column:
    """The hash of the shingle of word ``first`` at ``start``; places past the end of the line add nothing to it."""
    return F.xxhash64(first, *[F.get(hashed, start + k) for k in range(1, words)])


def first_words(hashed: Column, words: int) -> Column:
    """The words that begin a shingle. A line with fewer than ``words`` words is one shingle."""
    return F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - (words - 1), F.lit(1)))


def shingles(hashed: Column, words: int) -> Column:
    """The distinct shingles of a line with these hashed words."""
    # As the only element of an array, the words are a variable that is read once a line, not once a shingle.
    found = F.transform(F.array(hashed), lambda own: F.transform(
        first_words(own, words), lambda first, start: shingle(own, first, start, words)))
    return F.array_distinct(F.get(found, F.lit(0)))


def shingle_ranks(lines: DataFrame, words: int) -> Column:
    """For each class of shingles, the number of binary digits of its count in all lines.

    Small numbers, as the driver keeps a description of every plan that holds them.
    """
    hashed = F.col("words")
    found = shingle(hashed, F.col("first"), F.col("start"), words)
    counts = dict(lines.select("words", F.posexplode(first_words(hashed, words)).alias("start", "first"))
                  .groupBy(found.bitwiseAND(F.lit(CLASSES - 1)).alias("class")).count().collect())
    ranks = ",".join(str(counts.get(k, 0).bit_length()) for k in range(CLASSES))
    return F.split(F.lit(ranks), ",").cast("array<tinyint>")


def with_marks(lines: DataFrame, words: int, ranks: Column) -> DataFrame:
    """Replace ``words`` by ``marks``: a line's distinct shingles, rarest first.

    A mark is a shingle's rank above 57 bits of its hash, so its value sorts by rarity.
    """
    def mark(hashed: Column) -> Column:
        rank = F.get(ranks, hashed.bitwiseAND(F.lit(CLASSES - 1)).cast("int")).cast("long")
        # Numbers that can't be null sort much faster.
        return F.coalesce(F.shiftleft(rank, 57), F.lit(0).cast("long")).bitwiseOR(F.shiftrightunsigned(hashed, 7))

    marks = F.array_distinct(F.transform(shingles(F.col("words"), words), mark))
    return lines.withColumn("marks", F.sort_array(marks)).drop("words")


def head_of(ordered: Column, similarity: float, shared: int = 1) -> Column:
    """The first of a line's ordered shingles: any similar line has ``shared`` of them among its own first."""
    size = F.size(ordered)
    return F.slice(ordered, F.lit(1), (size - F.ceil(size * similarity) + shared).cast("int"))


def parity_of(marks: Column) -> Column:
    """64 bits, each flipped once for every mark that falls on it."""
    one = F.lit(1).cast("long")
    return F.aggregate(marks, F.lit(0).cast("long"), lambda bits, mark: bits.bitwiseXOR(
        F.call_function("shiftleft", one, mark.bitwiseAND(F.lit(63)).cast("int"))))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The lines of ``pairs`` (line ``x``, earlier line ``y``) whose sets are similar enough."""
    shared = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.select(F.col("at").alias("x"), F.col("marks").alias("a")), "x")
            .join(sets.select(F.col("at").alias("y"), F.col("marks").alias("b")), "y")
            .where(shared >= similarity * (F.size("a") + F.size("b") - shared))
            .select("x", "y"))


def repeated_lines(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return doc_id, line and an earlier line (first_doc_id, first_line) it nearly repeats.

    Covers every line whose shingle set has a Jaccard similarity of ``similarity`` or more with
    that of any earlier line, documents being in doc_id order. A line with fewer than
    ``shingle_words`` words repeats only lines of the same words. Lines without words are left
    alone, as are those of null texts or ids. Rows with the same doc_id count as one document:
    a line is never earlier than itself.
    """
    # Rounded products must not exclude pairs that are exactly as similar as asked.
    similarity -= 1e-9
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    at = F.struct("doc_id", "line")
    ordered = F.col("ordered")
    heads = keep(lines_of(docs).withColumn("ordered", F.sort_array(shingles(hashed_words(), shingle_words))).select(
        "doc_id", "line", F.size(ordered).alias("n"), F.xxhash64(ordered).alias("whole"),
        head_of(ordered, similarity, IN_COMMON).alias("head")), "heads")

    # Lines with equal sets need no comparison; the first of them stands for all.
    repeated = heads.groupBy("whole", "n").count().where("count > 1").drop("count")
    equal = keep(heads.select(at.alias("x"), "whole", "n").join(repeated, ["whole", "n"]), "equal")
    copies = keep(equal.join(equal.groupBy("whole", "n").agg(F.min("x").alias("y")), ["whole", "n"])
                  .where("x <> y").select("x", "y").distinct(), "copies")
    # Only shingles of two different sets matter, and a set this small is like no other.
    starts = (heads.where(F.col("n") >= similarity / (1 - similarity) - 1e-6)
              .select("doc_id", "line", "n", "whole", F.explode("head").alias("shingle")))
    often = keep(starts.groupBy("shingle").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
                 .where("low <> high").select("shingle"), "often")
    suspects = (starts.join(often, "shingle", "left_semi").groupBy("doc_id", "line")
                .agg(F.count("*").alias("met"), F.min("n").alias("n"))
                .where(F.col("met") >= F.least(F.lit(IN_COMMON), F.ceil(F.col("n") * similarity)))
                .join(copies.select("x.doc_id", "x.line"), ["doc_id", "line"], "left_anti")
                .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    chosen = lines_of(docs.join(suspects, "doc_id")).where(F.array_contains("lines", F.col("line"))).drop("lines")
    chosen = keep(with_words(chosen), "chosen")
    discard(heads)

    sets = keep(with_marks(chosen, shingle_words, shingle_ranks(chosen, shingle_words))
                .select(at.alias("at"), F.size("marks").alias("n"), "marks", parity_of(F.col("marks")).alias("parity")),
                "sets")
    discard(chosen)
    met = sets.select("at", "n", "parity", F.posexplode(head_of(F.col("marks"), similarity)).alias("pos", "mark"))
    firsts = (met.groupBy("mark").agg(F.min(F.struct("at", "n", "parity")).alias("first"), F.max("at").alias("last"))
              .where("first.at <> last").drop("last"))
    shared = keep(met.join(firsts, "mark"), "shared")

    def alike(a: str, b: str) -> Column:
        """Whether sizes and parities allow enough in common: two sets differ in no fewer marks than bits."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        apart = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
        return ((n >= similarity * m) & (m >= similarity * n)
                & (apart * (1 + similarity) <= (n + m) * (1 - similarity)))

    # The earliest line with a shingle settles most copies, in one comparison each.
    near = keep(shared.alias("own").where((F.col("first.at") < F.col("at")) & alike("own", "first"))
                .select(F.col("at").alias("x"), F.col("first.at").alias("y")).distinct(), "pairs")
    settled = keep(verified(near, sets, similarity).groupBy("x").agg(F.min("y").alias("y")), "settled")

    # Whatever is left is compared with every earlier line that shares a rare shingle.
    rest = shared.join(settled.select(F.col("x").alias("at")), "at", "left_anti").alias("r")
    past = shared.alias("p")
    # Both heads are in the same order. After the last shingle that they share, no more can be
    # common than is left of the shorter rest; together with those met so far, that must suffice.
    met_so_far = (rest.join(past, (F.col("r.mark") == F.col("p.mark")) & (F.col("p.at") < F.col("r.at"))
                            & (F.col("p.at") != F.col("r.first.at")) & alike("r", "p"))
                  .groupBy(F.col("r.at").alias("x"), F.col("p.at").alias("y"))
                  .agg(F.count("*").alias("common"), F.max(F.col("r.n") + F.col("p.n")).alias("both"),
                       F.min(F.least(F.col("r.n") - F.col("r.pos"), F.col("p.n") - F.col("p.pos")) - 1).alias("rest")))
    others = keep(met_so_far.where(F.col("common") + F.col("rest") >= similarity / (1 + similarity) * F.col("both"))
                  .select("x", "y"), "others")
    found = settled.unionByName(verified(others, sets, similarity)
                                .groupBy("x").agg(F.min("y").alias("y"))).unionByName(copies)
    return found.select("x.doc_id", "x.line", F.col("y.doc_id").alias("first_doc_id"),
                        F.col("y.line").alias("first_line"))


def remove_repeated_lines(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, each text without the lines that repeat earlier ones."""
    gone = (repeated_lines(docs.select("doc_id", "text"), shingle_words, similarity)
            .groupBy("doc_id").agg(F.collect_set("line").alias("_gone_lines")))
    kept = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda _, at: ~F.array_contains("_gone_lines", at)), "\n")
    return (docs.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))


def deduplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of a folder's documents that nearly repeats an earlier one, with that one."""
    return repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
