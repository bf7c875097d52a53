"""Find secrets in texts: three known forms, and other strings that look random.

A long run of letters and digits may be a key, or just a long word. Its encoding (hexadecimal,
base32 or base64) is inferred, and three tests compare its symbols with random ones: a
chi-squared test of how evenly the alphabet is used, a runs test and a test of the correlation
of neighbours. What counts is the worst of the three.

How often ordinary text passes depends on the length, so false discoveries are controlled by
length: beside every run, the text that follows it is run together to a string of the same
length and tested as well. In each class of lengths, the limit is the highest at which such
strings are at most a given share of the runs found.

Only DataFrame functions are used; positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtlens.llm.components import keep

#: Kind, pattern, its group whose length counts, and the least length.
KNOWN = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RUN = r"[A-Za-z0-9+/_=-]{20,}"
#: Encodings from the narrowest on: which strings they may be, and their symbols in order.
ALPHABETS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Standard deviations from what random symbols give, beyond which no string is taken for random.
MOST = 3.3


def _running_sums(values: Column) -> Column:
    """The sum of each value and all before it, by doubling the span of the sums."""
    rounds = F.sequence(F.lit(0), F.length(F.bin(F.size(values).cast("long"))))
    return F.aggregate(rounds, values, lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches from left to right: start, end, the group's text, and the text up to the next match."""
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    pairs = F.zip_with(F.arrays_zip(hits.alias("hit"), groups.alias("part")), F.slice(between, 2, F.size(hits)), lambda x, after: F.struct(x["hit"].alias("hit"), x["part"].alias("part"), after.alias("after")))
    ends = _running_sums(F.zip_with(hits, F.slice(between, 1, F.size(hits)), lambda hit, before: F.length(hit) + F.length(before)))
    spans = F.zip_with(pairs, ends, lambda x, end: F.struct((end - F.length(x["hit"])).alias("start"), end.alias("end"), x["part"].alias("part"), x["after"].alias("after")))
    return F.when(text.rlike(pattern), spans)


def randomness(strings: Column) -> Column:
    """Structs of an array with `part` replaced by `score`: how far it is from random, in deviations."""
    plain = F.transform(strings, lambda x: x.withField("part", F.translate(F.rtrim(x["part"], F.lit("=")), "-_", "+/")))

    def alphabet(part: Column) -> Column:
        narrow = [F.when(part.rlike(pattern), F.lit(symbols)) for pattern, symbols in ALPHABETS[:-1]]
        return F.coalesce(*narrow, F.lit(ALPHABETS[-1][1]))

    known = F.transform(plain, lambda x: x.withField("alphabet", alphabet(x["part"])))
    coded = F.transform(known, lambda x: x.withField("codes", F.transform(F.slice(F.split(x["part"], ""), F.lit(1), F.length(x["part"])), lambda c: F.call_function("instr", x["alphabet"], c).cast("double") - 1)))

    def sums(x: Column) -> Column:
        codes, size = x["codes"], F.length(x["alphabet"])
        middle = (size - 1) / 2
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, c: total + F.pow(F.size(F.filter(codes, lambda y: y == c)).cast("double"), F.lit(2)))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.struct(((a - middle) * (b - middle)).alias("product"), ((a > middle) != (b > middle)).cast("double").alias("turn")))
        return x.withField("n", F.size(codes).cast("double")).withField("k", size.cast("double")).withField("squares", squares).withField("pairs", pairs)

    def total(x: Column, name: str) -> Column:
        return F.aggregate(x["pairs"], F.lit(0.0), lambda run, pair: run + pair[name])

    def score(x: Column) -> Column:
        n, k = x["n"], x["k"]
        uneven = (k * x["squares"] / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        turns = (total(x, "turn") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = total(x, "product") / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.when(n > 2, F.greatest(uneven, F.abs(turns), F.abs(serial))).otherwise(F.lit(float("inf")))

    scored = F.transform(F.transform(coded, sums), lambda x: x.withField("score", F.round(score(x), 2)))
    return F.transform(scored, lambda x: x.dropFields("part", "alphabet", "codes", "n", "k", "squares", "pairs"))


def _length_class(size: Column) -> Column:
    """Lengths up to twice the least, up to four times and so on; 31 classes at most."""
    return F.floor(F.log2(size / 20.0) * 2).cast("int")


def _long(least: int) -> Callable[[Column], Column]:
    return lambda x: F.length(x["part"]) >= least


def _spans(found: Column, rank: int, kind: str) -> Column:
    """(start, rank, end, kind) of each match; none where there is no array."""
    spans = F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def _candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id, known (the spans of known kinds) and runs (those that overlap none) of each document."""
    text = docs[text_column].cast("string")
    known = [_spans(F.filter(_found(text, pattern, group), _long(least)), rank, kind) for rank, (kind, pattern, group, least) in enumerate(KNOWN)]
    rows = docs.select(docs[id_column].alias("doc_id"), F.concat(*known).alias("known"), _found(text, RUN).alias("runs"))
    apart = F.filter("runs", lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return rows.select("doc_id", "known", apart.alias("runs"))


def learn_limits(candidates: DataFrame, false_share: float = 0.05) -> dict[int, float]:
    """For each length class, the score up to which runs are taken for random."""
    runs = candidates.select(F.explode("runs").alias("x")).select("x.*")
    size = F.length("part")
    beside = F.left(F.regexp_replace(F.left("after", 4 * size + 64), "[^A-Za-z0-9]", ""), size)
    both = F.array(F.struct(F.col("part"), F.lit(True).alias("run")), F.struct(beside.alias("part"), F.lit(False).alias("run")))
    tested = runs.select(size.alias("size"), F.explode(randomness(F.filter(both, lambda x: F.length(x["part"]) == size))).alias("x"))
    counts = tested.where(F.col("x.score") <= MOST).groupBy(_length_class(F.col("size")).alias("class"), F.col("x.score").alias("score"))
    counts = counts.agg(F.count_if("x.run").alias("runs"), F.count_if(~F.col("x.run")).alias("texts"))
    upto = "over (partition by class order by score)"
    steps = counts.selectExpr("class", "score", f"sum(runs) {upto} as runs", f"sum(texts) {upto} as texts")
    limits = steps.where(F.col("texts") + 1 <= false_share * F.col("runs")).groupBy("class").agg(F.max("score").alias("limit"))
    return {row["class"]: row["limit"] for row in limits.collect()}  # one row for each length class


def _is_random(limits: dict[int, float], x: Column) -> Column:
    size = x["end"] - x["start"]
    cases = [(_length_class(size) == c) & (x["score"] <= limit) for c, limit in sorted(limits.items())]
    return reduce(lambda a, b: a | b, cases, F.lit(False))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", false_share: float = 0.05) -> DataFrame:
    """doc_id and spans, an array of (start, rank, end, kind) in order, for every document.

    Known kinds are as in KNOWN; `random` marks runs that look random and overlap no other
    span. A null text has no spans; repeated or null ids do no harm, as each row is scanned by
    itself; an empty table gives no rows.
    """
    found = _candidates(docs, id_column, text_column)
    limits = learn_limits(found, false_share)
    random = _spans(F.filter(randomness(F.col("runs")), lambda x: _is_random(limits, x)), len(KNOWN), "random")
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def without_secrets(docs: DataFrame, text_column: str = "text", false_share: float = 0.05, mark: str = "[removed]") -> DataFrame:
    """The documents with each secret in the text replaced by `mark`; other columns stay as they are."""
    limits = learn_limits(_candidates(docs, text_column, text_column), false_share)
    out = docs.withColumn(text_column, docs[text_column].cast("string"))

    def replaced(pattern: str, secret: Callable[[Column], Column], group: int = 0) -> Column:
        text = F.col(f"`{text_column}`")
        found = _found(text, pattern, group)
        hits = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), secret(found), lambda hit, gone: F.when(gone, F.lit(mark)).otherwise(hit))
        pieces = F.zip_with(F.split(text, pattern, -1), hits, lambda before, hit: F.concat(before, F.coalesce(hit, F.lit(""))))
        return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)

    for _, pattern, group, least in KNOWN:
        out = out.withColumn(text_column, replaced(pattern, lambda found, long=_long(least): F.transform(found, long), group))
    if limits:
        out = out.withColumn(text_column, replaced(RUN, lambda found: F.transform(randomness(found), lambda x: _is_random(limits, x))))
    return out


def scanned_documents(spark, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = keep(scan(spark.read.parquet(f"{sf_dir}/documents.parquet")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda x: x["rank"] < len(KNOWN))
    return found.select("doc_id", *[number(kind) for kind, *_ in KNOWN], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
