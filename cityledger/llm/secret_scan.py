"""Find credentials in texts: known forms by pattern, unknown ones by tests of randomness.

Long tokens that mix letters and digits are read in the encoding that their
characters imply.  Three tests measure how far a token is from random symbols of
that encoding.  Tokens that are clearly not random are dismissed; how clear it
must be follows from a false-discovery limit per encoding and length, since
short tokens give weaker evidence.  What remains is reported as a secret.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityledger.session import cut_lineage

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, group that must be long enough, and its least length; spans at one start are listed in this order.
PATTERNS = (("assign", ASSIGNMENT, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
# At least 20 characters with the padding; a '=' that more characters follow ends a name, and its value is a token of its own.
TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_=-]{20})"
         r"(?:[A-Za-z0-9+/_-]{20,}+(?:=++(?![A-Za-z0-9+/_-]))?|[A-Za-z0-9+/_-]++=++(?![A-Za-z0-9+/_-]))")
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest: name, form of a whole token without padding, symbols in order.
ENCODINGS = (
    ("hex", "[0-9a-f]+|[0-9A-F]+", DIGITS + "abcdef"),
    ("base32", "[A-Z2-7]+", UPPER + "234567"),
    ("base64", "[A-Za-z0-9+/_-]+", UPPER + LOWER + DIGITS + "+/"),
)
FALSE_DISMISSALS = 0.01
STEPS_PER_DECADE, MOST_STEPS = 10, 100


def spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern from left to right as (start, end, match), in code points, end exclusive."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), done["spans"])
                        .otherwise(F.array_append(done["spans"], span)).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _of_kind(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one pattern whose decisive group is long enough, as (start, rank, end, kind)."""
    long_enough = F.filter(spans(text, pattern),
                           lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least)
    return F.transform(long_enough, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                       s["end"].alias("end"), F.lit(kind).alias("kind")))


def _surprise(z: Column) -> Column:
    """-log10 of the chance that a normal deviate is at least as far from zero (to within 0.02)."""
    z = F.abs(z)
    return (z * 0.717 + z * z * 0.416) / F.log(F.lit(10.0))


def non_randomness(token: Column, symbols: str) -> Column:
    """-log10 p that the token is a random string of the symbols: the worst of three tests, corrected for their number.

    Chi-squared: are all symbols equally frequent?  Runs: does the token change
    between the lower and upper half of the alphabet every other time?  Serial
    correlation: does a symbol's place in the alphabet tell the next one's?
    """
    k, n = len(symbols), F.length(token).cast("double")
    chars = F.split(token, "")
    places = F.transform(chars, lambda c: F.instr(F.lit(symbols), c) - F.lit(1))
    steps = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places)),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n)
    changes = F.size(F.filter(steps, lambda s: (s["a"] < k / 2) != (s["b"] < k / 2)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle = (k - 1) / 2
    products = F.aggregate(steps, F.lit(0.0), lambda total, s: total + (s["a"] - middle) * (s["b"] - middle))
    serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.greatest(F.lit(0.0), F.greatest(_surprise(F.greatest(uneven, F.lit(0.0))), _surprise(runs),
                                             _surprise(serial)) - F.log10(F.lit(3.0)))


def _candidates(text: Column) -> Column:
    """Tokens that could be encoded secrets: (start, end, band of encoding and length, step on the scale of -log10 p)."""
    mixed = F.filter(spans(text, TOKEN), lambda s: s["match"].rlike("[0-9]") & s["match"].rlike("[A-Za-z]"))

    def measure(span: Column) -> Column:
        bare = F.translate(F.rtrim(span["match"], F.lit("=")), "-_", "+/")
        name = reduce(lambda rest, e: F.when(bare.rlike(f"^({e[1]})$"), e[0]).otherwise(rest), ENCODINGS[::-1], F.lit(None))
        score = reduce(lambda rest, e: F.when(name == e[0], non_randomness(
            F.lower(bare) if e[0] == "hex" else bare, e[2])).otherwise(rest), ENCODINGS, F.lit(None))
        length_class = F.least(F.floor(F.log2(F.length(bare).cast("double"))), F.lit(10))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.concat_ws(":", name, length_class.cast("string")).alias("band"),
                        F.least(F.floor(score * STEPS_PER_DECADE), F.lit(MOST_STEPS)).cast("int").alias("step"))

    return F.filter(F.transform(mixed, measure), lambda c: c["step"].isNotNull())


def dismissal_steps(scanned: DataFrame) -> dict[str, int]:
    """Per band the step from which tokens are dismissed as not random (Benjamini-Hochberg over all documents).

    There are at most three encodings times ten length classes.
    """
    steps = scanned.select(F.inline("candidates")).groupBy("band", "step").count()
    band = Window.partitionBy("band")
    expected = F.sum("count").over(band) * F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE)
    beyond = F.sum("count").over(band.orderBy(F.desc("step")))
    rows = steps.select("band", "step", (expected <= FALSE_DISMISSALS * beyond).alias("clear")).where("clear")
    return dict(rows.groupBy("band").agg(F.min("step")).collect())


def _listed(found: Column) -> Column:
    """kind:start:end of each span, by start, then kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every document, also where there are none.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans
    of these three kinds) and spans (these and the kind `random`, found by the
    randomness tests outside the others).  Offsets are code points, end
    exclusive.  A null text counts as empty; repeated rows are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [_of_kind(text, rank, *form).alias(form[0]) for rank, form in enumerate(PATTERNS)]
    scanned = cut_lineage(documents.select("doc_id", *columns, _candidates(text).alias("candidates")))
    limits = dismissal_steps(scanned)
    limit = F.lit(MOST_STEPS + 1)
    base = F.concat(*(F.col(kind) for kind, *_ in PATTERNS))

    def is_random(c: Column) -> Column:
        bound = reduce(lambda rest, b: F.when(c["band"] == b[0], b[1]).otherwise(rest), limits.items(), limit)
        return (c["step"] < bound) & ~F.exists("base", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    added = F.transform(F.filter("candidates", is_random), lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), c["end"].alias("end"), F.lit("random").alias("kind")))
    return scanned.withColumn("base", base).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", added)).alias("spans"))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents of a tables folder."""
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
