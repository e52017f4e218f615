"""Cleaning documents line by line, and rejecting those with too little left.

Every line is judged on its own: it must hold a sentence that ends and not consist of marks
(punctuation), not be a row of menu items (navigation), and not be one of the notices that
web pages repeat (boilerplate). Lines that fail go. A document goes as a whole when its
lines lose too much of the text, when it is too short, or when it mostly repeats itself.

All rules are column expressions over one row, so a document is read once, nothing is
shuffled, and memory follows the longest text: about 100 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.text import WHITESPACE, WORD_PATTERN, read_table

SYMBOLS = r"[#*$%&|<>]"
# Where a sentence ends: its mark, then closing quotes or brackets, then white space or nothing.
SENTENCE_END = "[.!?:;…。！？][\"'”’»)\\]]*(\\s|$)"
# ASCII marks that ordinary prose holds few of.
UNUSUAL_MARK = r"[!#$%&*+/<=>@\\^_`{|}~]"
MENU_SEPARATOR = r"(?<=\s)[|>/»•·](?=\s)"
# Notices that web pages carry around their text.
NOTICES = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "log in to",
    "privacy policy", "read more", "share this", "sign up for", "skip to content", "subscribe to our", "terms of use",
    "alle rechte vorbehalten", "datenschutzerklärung", "tous droits réservés", "mentions légales",
    "todos los derechos reservados", "política de privacidad",
)
# A notice is short; a longer line that mentions one is prose.
NOTICE_WORDS = 25
MARKS_PER_WORD = 0.3
SEPARATORS_PER_WORD = 0.15


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE)) != ""


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hashes. Sorted by hash, equal runs are neighbours; sorted
    by position, each of them adds the words up to the next one.
    """
    runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(0))), lambda word, at: F.struct(
        F.xxhash64(word, *[F.get(words, at + step) for step in range(1, window)]).alias("hash"), at.alias("at")))
    found = _let(F.sort_array(runs), lambda run: F.filter(run, lambda x, i: F.coalesce(
        (x["hash"] == F.get(run, i + 1)["hash"]), F.lit(False)) | F.coalesce(
        (x["hash"] == F.get(run, i - 1)["hash"]), F.lit(False))))
    return _let(F.sort_array(F.transform(found, lambda x: x["at"])), lambda starts: _total(F.transform(
        starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines pass."""
    def fails(n_words: Column) -> Column:
        punctuation = ~line.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(UNUSUAL_MARK)) > MARKS_PER_WORD * n_words)
        navigation = F.regexp_count(line, F.lit(MENU_SEPARATOR)) > SEPARATORS_PER_WORD * n_words
        boilerplate = (n_words <= NOTICE_WORDS) & F.lower(line).rlike("|".join(NOTICES))
        return (n_words > 0) & (punctuation | navigation | boilerplate)

    return _let(F.regexp_count(line, F.lit(WORD_PATTERN)), fails)


def _measures(text: Column) -> Column:
    lines = F.split(text, "\n", -1)

    def measure(words: Column) -> Column:
        told = F.filter(lines, has_word)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(told, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n").alias("clean_text"))

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), measure)


def judge_documents(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                    max_lost: float = 0.5) -> DataFrame:
    """``docs`` with measures of each text, its clean lines and the verdict.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (see :func:`repeated_words`), clean_text (the lines that pass,
    joined by newlines), base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeated) and kept: base rules passed and at most ``max_lost`` of
    the characters in words lost with the failing lines. A NULL text counts as empty and
    fails. Every row is judged on its own; columns already called like an added one are
    replaced, all others are passed on.
    """
    measured = docs.withColumn("__measures", _measures(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text"]
    judged = measured.withColumns({name: F.col("__measures")[name] for name in names}).drop("__measures")
    left = F.char_length(F.translate("clean_text", WHITESPACE, ""))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= (1 - max_lost) * F.col("word_chars"))))


def clean_documents(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents worth keeping, each reduced to its clean lines, with the columns of ``docs``."""
    judged = judge_documents(docs.select(F.struct("*").alias("__row"), F.col(text_col).alias("__text")), "__text", **limits)
    return judged.where("kept").select(F.col("__row").withField(f"`{text_col}`", F.col("clean_text")).alias("row")).select("row.*")


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
