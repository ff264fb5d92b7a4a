"""Find credentials in texts, with a random forest that removes the false positives.

Every long run of key characters is a candidate, and so is whatever is assigned to a name like
``password``, however short and whatever its characters. A forest learned from labelled findings
judges it by its length, its changes between kinds of characters, the share of it that
dictionary words cover, the path of its document and the words around it. Only DataFrame
functions and Spark's own machine learning are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

#: A name with a credential word in it, up to where its value or the value's quote begins.
NAMED = (r"(?<![A-Za-z0-9_])[A-Za-z0-9_.-]{0,40}?"
         r"(?i:pass|pwd|secret|token|credential|(?:api|access|private|account|auth)[_-]?key)[A-Za-z0-9_-]{0,20}"
         r"[\"'`]?(?:[ \t]{0,9}(?:=>|:=|==?|:)[ \t]{0,9}|[ \t]{1,9}(?=[\"'`]))")
#: Its value: up to the closing quote, or without quotes up to a separator or final punctuation.
VALUE = (r"(?<=\")[^\s\"]{4,}|(?<=')[^\s']{4,}|(?<=`)[^\s`]{4,}"
         r"|(?<![\"'`])[^\s\"'`&;<>]{3,}[^\s\"'`&;<>.,:)\]}]")
#: 16 or more characters that keys are written in, with the padding of base64.
KEY = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?"
#: A candidate. Group 1 is what stands before a named value.
CANDIDATE = rf"({NAMED}[\"'`]?+)(?:{VALUE})|{KEY}"
#: Paths of files that usually hold made-up keys, and of files that hold settings.
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
SETTINGS_PATH = r"(?i)(env|conf|cfg|ini|ya?ml|toml|json|properties|secret|credential)"
#: Characters looked at on each side of a candidate for neighbouring words.
NEAR = 60
NUMBERS = ["length", "changes", "digits", "capitals", "symbols", "distinct", "covered", "in_path",
           "sample_path", "settings_path", "assigned", "quoted"]


def common_words(docs: DataFrame, size: int = 4000) -> list[str]:
    """The ``size`` most frequent words of three or more letters in all texts, lower-case."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    top = (words.where(F.length("word") >= 3).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(size))
    return [row.word for row in top.collect()]


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, path, start (from 0), found, before and after.

    ``before`` and ``after`` are the characters next to it. ``path`` names a column of ``docs``.
    """
    found = (docs.select("doc_id", (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
                         F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("all"), "text")
             .where(F.size("all") > 0)
             .withColumn("gaps", F.split("text", CANDIDATE, -1)))
    # Where each candidate starts: the lengths of all gaps and candidates before it.
    steps = F.zip_with(F.slice("gaps", 1, F.size("all")), "all",
                       lambda gap, one: F.struct(gap.alias("gap"), one.alias("found")))

    def name(match: Column) -> Column:
        return F.coalesce(F.regexp_extract(match, CANDIDATE, 1), F.lit(""))

    following = F.concat(F.get("gaps", F.col("at") + 1), name(F.get("all", F.col("at") + 1)))
    return (found.select("doc_id", "path", F.posexplode(steps).alias("at", "step"), "gaps", "all")
            .withColumn("name", name(F.col("step.found")))
            .select("doc_id", "path",
                    F.substring("step.found", F.length("name") + 1, F.length("step.found")).alias("found"),
                    F.substring(F.concat("step.gap", "name"), -NEAR, NEAR).alias("before"),
                    F.substring(following, 1, NEAR).alias("after"),
                    (F.aggregate(F.slice("gaps", 1, F.col("at") + 1), F.lit(0), lambda s, x: s + F.length(x))
                     + F.aggregate(F.slice("all", F.lit(1), F.col("at")), F.lit(0),
                                   lambda s, x: s + F.length(x))
                     + F.length("name")).cast("long").alias("start")))


def with_features(rows: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's ``features`` to rows with path, found, before and after."""
    found = F.col("found")
    size = F.greatest(F.length(found), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)) / size

    parts = F.regexp_extract_all(found, F.lit(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0))
    known = F.filter(parts, lambda part: F.lower(part).isin(dictionary or [""]))
    path = F.coalesce("path", F.lit(""))
    numbers = {
        "length": F.length(found),
        "changes": share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(found, ""))) / F.least(size, F.lit(64)),
        "covered": F.aggregate(known, F.lit(0), lambda s, part: s + F.length(part)) / size,
        "in_path": share("[/]") + F.col("before").rlike(r"[/.\\:]$").cast("int"),
        "sample_path": path.rlike(SAMPLE_PATH).cast("int"),
        "settings_path": path.rlike(SETTINGS_PATH).cast("int"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted": F.col("before").rlike("[\"']$").cast("int"),
    }
    # The last three words before the candidate and the first one after it.
    words = F.lower("before"), F.lower("after")
    near = F.concat(F.slice(F.concat(F.array(F.lit(""), F.lit(""), F.lit("")),
                                     F.regexp_extract_all(words[0], F.lit(r"\p{L}+"), F.lit(0))), -3, 3),
                    F.transform(F.slice(F.regexp_extract_all(words[1], F.lit(r"\p{L}+"), F.lit(0)), 1, 1),
                                lambda word: F.concat(F.lit("> "), word)))
    rows = rows.withColumns({name: value.cast("double") for name, value in numbers.items()})
    rows = HashingTF(numFeatures=128, binary=True, inputCol="near", outputCol="words").transform(
        rows.withColumn("near", F.filter(near, lambda word: word != "")))
    return VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features").transform(rows).drop(
        *NUMBERS, "near", "words")


def scan(docs: DataFrame, labelled: DataFrame, path: str | None = None, threshold: float = 0.5,
         trees: int = 40) -> DataFrame:
    """Return doc_id, start, length, found, score and secret for every candidate of ``docs``.

    ``labelled`` holds earlier findings: text, path, start (from 0), length and secret (1 or 0);
    rows with a null in text, start, length or secret are left out. ``score`` is the forest's
    probability, ``secret`` whether it reaches ``threshold``. Without labelled findings of both
    kinds nothing can be told apart: every candidate then scores 1 and is kept. Null and empty
    texts have no candidates; repeated rows are scanned each; other columns are ignored.
    """
    dictionary = common_words(docs)
    start = F.col("start").cast("int")
    known = labelled.dropna(subset=["text", "start", "length", "secret"]).select(
        F.col("secret").cast("double").alias("label"), F.col("path").cast("string").alias("path"),
        F.substring("text", start + 1, F.col("length").cast("int")).alias("found"),
        F.substring(F.substring("text", F.lit(1), start), -NEAR, NEAR).alias("before"),
        F.substring("text", start + F.col("length").cast("int") + 1, F.lit(NEAR)).alias("after"))
    known = keep(known, "findings")
    rows = with_features(candidates(docs, path), dictionary)
    if known.select("label").distinct().count() < 2:
        scored = rows.withColumn("score", F.lit(1.0))
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, featureSubsetStrategy="onethird",
                                        seed=7).fit(with_features(known, dictionary))
        scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", F.length("found").cast("long").alias("length"), "found",
                         "score", (F.col("score") >= threshold).alias("secret"))
