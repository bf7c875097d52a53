"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

A few base rules are fixed. For each further score (share of symbols, of repeated lines, ...)
a cutoff is learned from labelled documents, for each stratum such as a language: going from
the most lenient cutoff to stricter ones, an exact binomial test must show of each that it
rejects less than the allowed share of good documents, and the first that fails ends the walk. The
confidence is divided by the number of walks. So with probability 1 - error no stratum loses
more than `risk` of its good documents to the learned rules. A stratum with too few labels to
show that has no cutoff and loses none.

Only DataFrame functions are used. All labelled documents count; what is gathered from them is
a table of counts by score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stmtlens.llm.components import keep

BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Scores that grow as a text gets worse, from the counts.
SCORES = {
    "symbols": lambda c: F.try_divide(c["n_symbols"], c["n_words"]),
    "repeated_lines": lambda c: F.try_divide(c["n_dup_lines"], c["n_lines"]),
    "repeated_words": lambda c: F.try_divide(c["n_repeat_words"], c["n_words"]),
    "long_words": lambda c: F.try_divide(c["word_chars"], c["n_words"]),
    "short_words": lambda c: -F.try_divide(c["word_chars"], c["n_words"]),
}


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents as a struct `row` beside their counts as a struct `counts`.

    For words in repeated three-word windows, windows are hashed and each hash's low bits are
    replaced by its place. Sorting these numbers puts equal windows side by side and still
    tells where they are. A null text has no words.
    """

    def high(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("bits"))

    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    step = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.array_remove(F.split(text, BLANKS), "").alias("w"), text.alias("t"))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = step.select(
        "row",
        F.size("w").alias("n"),
        F.length(F.array_join("w", "")).alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        lines.alias("lines"),
        F.transform(F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2))).alias("h"),
    )
    bits = F.length(F.bin(F.col("n").cast("long")))
    step = step.withColumn("bits", bits).withColumn("twice", F.size(F.array_distinct("h")) < F.size("h"))
    placed = F.transform("h", lambda x, i: F.call_function("shiftleft", high(x), F.col("bits")).bitwiseOR(i.cast("long")))
    step = step.withColumn("s", F.when(F.col("twice"), F.sort_array(placed)))
    equal = F.filter("s", lambda x, i: (high(x) == high(F.get("s", i + 1))) | ((i > 0) & (high(x) == high(F.get("s", i - 1)))))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    step = step.withColumn("p", F.sort_array(F.transform(equal, lambda x: x.bitwiseAND(place))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    covered = F.aggregate("p", start, lambda a, x: F.struct((a["n"] + F.least(x - a["last"], F.lit(3).cast("long"))).alias("n"), x.alias("last")))
    counts = {
        "n_words": F.col("n"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered["n"], F.lit(0)),
        "n_lines": F.size("lines"),
    }
    return step.select("row", F.struct(*[value.cast("long").alias(name) for name, value in counts.items()]).alias("counts"))


def base_failed(counts: Column) -> Column:
    """Under 50 words, or over half of them in repeated three-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The exact probability of k or fewer hits in n trials that each hit with probability p; k <= n * p."""
    k, odds = k.cast("long"), (1 - p) / p
    ways = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>")), F.lit(0.0), lambda total, i: total + F.log((n - k + i) / i))
    most = F.exp(ways + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def fewer(a: Column, i: Column) -> Column:
        term = a["term"] * (k - i + 1) / (n - k + i) * odds
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return most * F.aggregate(steps, start, fewer)["sum"]


def learn_cutoffs(scored: DataFrame, risk: float = 0.05, error: float = 0.05, worth: float = 10.0) -> DataFrame:
    """(stratum, cutoffs): for each stratum the cutoff of each score that has one, as a map.

    `scored` has a row for each labelled document that the base rules keep: stratum, good
    (boolean) and counts. Of the cutoffs that pass, the one is taken that rejects the most bad
    documents, a good one counting as `worth` bad ones; none where that doesn't pay.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("score"), F.round(score(F.col("counts")), 2).alias("value")) for name, score in SCORES.items()]))
    rows = scored.select("stratum", "good", each.alias("s")).select("stratum", "good", "s.*")
    counts = rows.groupBy("stratum", "score", "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    walk = Window.partitionBy("stratum", "score").orderBy(F.desc("value"))
    above = walk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum", "score")
    strata = scored.agg(F.count_distinct("stratum")).first()[0]
    share = risk / len(SCORES)
    level = error / max(1, strata * len(SCORES))
    steps = counts.select(
        "stratum", "score", "value",
        F.sum("good").over(whole).alias("n"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("k"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("hits"),
    )
    passes = F.when(F.col("k") <= F.col("n") * share, binomial_tail(F.col("n"), F.col("k"), share) <= level).otherwise(False)
    steps = steps.withColumn("passes", passes).withColumn("passes", F.min("passes").over(walk.rowsBetween(Window.unboundedPreceding, 0)))
    gain = F.col("hits") - worth * F.col("k")
    best = steps.where(F.col("passes") & (gain > 0)).groupBy("stratum", "score").agg(F.max_by("value", F.struct(gain, "value")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("score", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", stratum_column: str = "lang", **how: float) -> DataFrame:
    """Measured documents with base_failed and kept.

    labels has doc_id and quality (1 good, 0 bad; others are ignored). A null stratum is one of
    its own. Without labels, only the base rules reject.
    """
    stratum = F.coalesce(F.col(f"row.{stratum_column}").cast("string"), F.lit(""))
    rows = measured.withColumn("stratum", stratum).withColumn("base_failed", base_failed(F.col("counts")))
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    scored = rows.where(~F.col("base_failed")).select(F.col(f"row.{id_column}").alias("id"), "stratum", "counts").join(known, F.col("id") == F.col("labelled"))
    # A stratum takes hundreds of labelled documents to get a cutoff, so these are few rows.
    cutoffs = keep(learn_cutoffs(keep(scored.select("stratum", "good", "counts")), **how)).withColumnRenamed("stratum", "of")
    joined = rows.join(F.broadcast(cutoffs), F.col("stratum") == F.col("of"), "left")
    over = F.lit(False)
    for name, score in SCORES.items():
        over = over | F.coalesce(F.round(score(F.col("counts")), 2) > F.col("cutoffs")[name], F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~over).drop("of", "cutoffs")


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = keep(measure(docs.select("doc_id", "text", "lang")).select(F.struct("row.doc_id", "row.lang").alias("row"), "counts"))
    judged = judge(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.select("row.doc_id", *[f"counts.{name}" for name in COUNTS], "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    return judge(keep(measure(docs)), labels).where("kept").select("row.*")
