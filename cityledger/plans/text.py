"""Document text: title blocks, headings, tokens, words and vocabulary.

Lines are the pieces of a text between line breaks ('\\n', '\\r\\n' or '\\r').
The body of a document is what remains after its title block is removed
(every line equal to one of its first n lines).  A word is a maximal run of
the letters a-z in the lower-cased body; every other character, accented
letters and digits included, separates words.  Whole texts are processed:
lines and words are array expressions inside each row, and only the
corpus-wide figures shuffle (on the word).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.operators.ranking import top_k
from cityledger.sources.files import read_table

LINE_BREAK = r"\r\n|\r|\n"
WORD = "[a-z]+"
# A chapter heading: a heading word, blanks, then an Arabic or Roman number.
HEADING = r"(?i)(chapter|part|book)\s+[0-9ivxlc]+\b.*"
HEADER_LINES = 6


def lines(text: Column | str) -> Column:
    """Array of the lines of ``text`` (null for null text).

    '\r\n' and lone '\r' are first turned into '\n' (only in texts holding a
    '\r'), so the split is on one plain character, which skips the regex
    engine.  Same pieces as splitting on ``LINE_BREAK``.
    """
    t = F.col(text) if isinstance(text, str) else text
    unified = F.when(t.contains("\r"), F.regexp_replace(t, "\r\n?", "\n")).otherwise(t)
    return F.split(unified, "\n", -1)


def _documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns the text analyses read."""
    return docs.select(*keep, "text")


def with_body_lines(docs: DataFrame, n: int = HEADER_LINES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus ``body``: the lines left after removing every line equal to one of the first ``n``.

    Lines and the title block are projected as columns before the filter, so
    the per-line test looks up a column instead of re-splitting the text for
    every line.
    """
    split = _documents(docs, keep).select(*keep, lines("text").alias("__lines"))
    headed = split.select(*keep, "__lines", F.slice("__lines", 1, n).alias("__header"))
    return headed.select(*keep, F.filter("__lines", lambda line: ~F.array_contains(F.col("__header"), line))
                         .alias("body"))


def strip_header(docs: DataFrame, n: int = HEADER_LINES) -> DataFrame:
    """Remove each document's title block wherever its lines recur."""
    return with_body_lines(docs, n).select("doc_id", F.array_join("body", "\n").alias("text"))


def strip_headings(docs: DataFrame, heading: str = HEADING) -> DataFrame:
    """Remove blank lines and chapter headings, keeping body lines unchanged.

    A line is blank when it has no non-white-space character; it is a heading
    when, past leading white space, it matches ``heading`` to its end (the
    pattern's trailing ``.*`` absorbs trailing white space, so this equals
    matching the trimmed line).
    """
    pattern = rf"^\s*(?:{heading})$"
    split = _documents(docs).select("doc_id", lines("text").alias("__lines"))
    kept = F.filter("__lines", lambda line: line.rlike(r"\S") & ~line.rlike(pattern))
    return split.select("doc_id", F.array_join(kept, "\n").alias("text"))


WORD_CHAR = "[A-Za-z0-9_]"
SEPARATOR = "[^A-Za-z0-9_\n]"


def split_token_count(docs: DataFrame, n: int = HEADER_LINES) -> DataFrame:
    """Tokens per document from splitting each body line on runs of non-word characters.

    Per line: an empty line is one (empty) token; a line of separators only
    has none; otherwise the pieces left after dropping trailing empty ones,
    a leading empty piece included.  That is, per line: 1 if empty, else (1
    if it has a word character) plus one per separator run followed by a word
    character.  Summed over the body with three linear regex counts on the
    joined text, instead of splitting every line.
    """
    body = with_body_lines(docs, n)
    text_ = F.array_join("body", "\n")
    non_empty = F.regexp_count(text_, F.lit("[^\n]+"))
    empty = F.size("body") - non_empty
    with_word = F.regexp_count(text_, F.lit("(?md)^" + SEPARATOR + "*+" + WORD_CHAR))
    inner_runs = F.regexp_count(text_, F.lit(SEPARATOR + "(?=" + WORD_CHAR + ")"))
    total = (empty + with_word + inner_runs).cast("long")
    return body.select("doc_id", F.coalesce(total, F.lit(0).cast("long")).alias("n_tokens"))


def _lower_body(body: str = "body") -> Column:
    return F.lower(F.array_join(body, "\n"))


def word_count(docs: DataFrame, n: int = HEADER_LINES) -> DataFrame:
    """Words per document: runs of a-z in the lower-cased body (0 for null or empty text)."""
    return with_body_lines(docs, n).select(
        "doc_id", F.coalesce(F.regexp_count(_lower_body(), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))


def _words(docs: DataFrame, n: int) -> DataFrame:
    """One row per word occurrence over all documents."""
    return with_body_lines(docs, n).select(F.explode(F.regexp_extract_all(_lower_body(), F.lit(WORD), 0)).alias("word"))


def vocabulary_size(docs: DataFrame, n: int = HEADER_LINES) -> DataFrame:
    """One row: the number of distinct words over all documents."""
    return _words(docs, n).agg(F.count_distinct("word").alias("n_distinct"))


def top_words(docs: DataFrame, k: int = 10, n: int = HEADER_LINES) -> DataFrame:
    """The k most frequent words (ties by word), counted with map-side partial counts."""
    counts = _words(docs, n).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("word")], k).select("rank", "word", "n")


def term_count(docs: DataFrame, term: str = "whale", n: int = HEADER_LINES) -> DataFrame:
    """Whole-word occurrences of ``term`` (lower-cased) over all documents; 0 when absent.

    Counted with one regex per document: the term not preceded or followed by
    a letter a-z.  A term that is not a run of a-z can never be a word.
    """
    import re
    t = term.lower()
    if re.fullmatch(WORD, t):
        hits = F.regexp_count(_lower_body(), F.lit(f"(?<![a-z]){t}(?![a-z])"))
    else:
        hits = F.lit(0)
    per_doc = with_body_lines(docs, n).select(F.coalesce(hits, F.lit(0)).alias("k"))
    return (per_doc.agg(F.sum("k").cast("long").alias("n"))
            .select(F.lit(t).alias("term"), F.coalesce("n", F.lit(0).cast("long")).alias("n")))


# ---------------------------------------------------------------- runners

def _d(spark, d):
    return read_table(spark, d, "documents")


def run_strip_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove each document's title block wherever its lines recur. Reads documents from ``tables_dir``."""
    return strip_header(_d(spark, tables_dir))


def run_strip_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove blank lines and chapter headings, keeping body lines unchanged. Reads documents from
    ``tables_dir``.
    """
    return strip_headings(_d(spark, tables_dir))


def run_split_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document from splitting each body line on runs of non-word characters. Reads documents from
    ``tables_dir``.
    """
    return split_token_count(_d(spark, tables_dir))


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document: runs of a-z in the lower-cased body (0 for null or empty text). Reads documents
    from ``tables_dir``.
    """
    return word_count(_d(spark, tables_dir))


def run_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of distinct words over all documents. Reads documents from ``tables_dir``."""
    return vocabulary_size(_d(spark, tables_dir))


def run_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words (ties by word). Reads documents from ``tables_dir``."""
    return top_words(_d(spark, tables_dir))


def run_term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word occurrences of 'whale' over all documents. Reads documents from ``tables_dir``."""
    return term_count(_d(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

_LINES = "regexp_split_to_array(text, '\\r\\n|\\r|\\n')"
_BODY = f"list_filter({_LINES}, lambda l: NOT list_contains({_LINES}[1:6], l))"
_WORDS = f"regexp_extract_all(lower(array_to_string({_BODY}, chr(10))), '[a-z]+')"

STRIP_HEADER_SQL = f"SELECT doc_id, array_to_string({_BODY}, chr(10)) AS text FROM documents"

STRIP_HEADINGS_SQL = f"""
SELECT doc_id, array_to_string(list_filter({_LINES}, lambda l:
         regexp_replace(l, '^\\s+|\\s+$', '', 'g') <> ''
         AND NOT regexp_full_match(regexp_replace(l, '^\\s+|\\s+$', '', 'g'),
                                   '(?i)(chapter|part|book)\\s+[0-9ivxlc]+\\b.*')), chr(10)) AS text
FROM documents
"""

SPLIT_TOKEN_COUNT_SQL = f"""
SELECT doc_id, CAST(coalesce(list_sum(list_transform({_BODY}, lambda l:
         CASE WHEN l = '' THEN 1
              WHEN regexp_replace(l, '[^A-Za-z0-9_]+$', '') = '' THEN 0
              ELSE len(regexp_split_to_array(regexp_replace(l, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')) END)), 0)
         AS BIGINT) AS n_tokens
FROM documents
"""

WORD_COUNT_SQL = f"SELECT doc_id, CAST(coalesce(len({_WORDS}), 0) AS BIGINT) AS n_words FROM documents"

VOCABULARY_SIZE_SQL = f"SELECT count(DISTINCT w) AS n_distinct FROM (SELECT unnest({_WORDS}) AS w FROM documents)"

TOP_WORDS_SQL = f"""
WITH c AS (SELECT w AS word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS w FROM documents) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY rank LIMIT 10
"""

TERM_COUNT_SQL = f"""
SELECT 'whale' AS term, CAST(count(*) FILTER (WHERE w = 'whale') AS BIGINT) AS n
FROM (SELECT unnest({_WORDS}) AS w FROM documents)
"""
