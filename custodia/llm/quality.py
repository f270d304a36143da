"""Quality rules: text statistics and the divergence from language references.

A document fails on plain statistics (too few words, too much repetition), or
because its characters or its common words are distributed unlike those of its
language.  Distributions are compared with the Jensen-Shannon distance, from 0
for equal ones to 1 for disjoint ones.  The reference of a language is the mean
histogram of all its documents that pass the plain rules.

Everything is built from Spark's own expressions over one row at a time; only
histograms of a few numbers are shuffled, never texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.runtime import materialize, new_run_folder

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: Texts shorter than this have too few characters or words for a comparison.
MIN_CHARS_COMPARED = 100
MIN_WORDS_COMPARED = 100
MAX_CHARACTER_DISTANCE = 0.2
#: Chance alone moves the six shares of n characters by about the root of 0.9 / n.  Texts below this length are
#: allowed that much more.
SHORT_CHARS = 500
CHANCE = 0.9
MAX_WORD_DISTANCE = 0.24

#: Characters outside a class, which are cut away to count those inside.
NOT_SYMBOL = r"[^#*$%&|<>]+"
NOT_IN_CLASS = {"upper": r"\P{Lu}+", "digit": r"[^0-9]+", "sentence": r"[^.,;:?'\"()-]+"}
#: Shares compared: upper case, digits, sentence marks, white space, symbols, everything else.
N_CLASSES = len(NOT_IN_CLASS) + 3

#: The most frequent function words of each language, as they stand within a sentence.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "as", "be"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}


def _pairs(values: Column, apart: int, merge) -> Column:
    """``merge`` of every value and the one ``apart`` places on."""
    n = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, apart + 1, n), merge)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by eight-word windows that occur twice or more."""
    for apart in (1, 2, 4):
        df = df.withColumn("windows", _pairs(F.col("hashes" if apart == 1 else "windows"), apart,
                                             lambda x, y: F.xxhash64(x, y)))
    some = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    df = df.withColumn("placed", F.when(some, placed))
    equal = lambda x, y: F.when(x["h"] == y["h"], F.array(x["at"], y["at"])).otherwise(
        F.array().cast("array<int>"))
    starts = F.sort_array(F.array_distinct(F.flatten(_pairs(F.col("placed"), 1, equal))))
    df = df.withColumn("starts", F.when(F.col("placed").isNotNull(), starts))
    steps = _pairs(F.col("starts"), 1, lambda x, y: F.least(y - x, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(WINDOW), lambda n, k: n + k)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def _by_language(value, kind: str) -> Column:
    """``value(common words)`` of the row's language; NULL for other languages."""
    out = F.lit(None).cast(kind)
    for lang, listed in COMMON_WORDS.items():
        out = F.when(F.col("lang") == lang, value(listed)).otherwise(out)
    return out


def _times(words: str, word: str) -> Column:
    """How often ``word`` is among ``words``."""
    return F.size(F.filter(words, lambda w: w == word)).cast("double")


def _statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of every document, without its text."""
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     F.col(lang_col).alias("lang"))
    df = df.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    common = _by_language(lambda listed: F.filter("words", lambda w: w.isin(listed)), "array<string>")
    df = df.withColumn("lines", lines).withColumn("common", common)
    inside = lambda rest: F.length(F.regexp_replace("text", rest, ""))
    df = _with_repeats(df).select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        inside(SPACE).cast("long").alias("word_chars"), inside(NOT_SYMBOL).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.length("text").alias("n_chars"),
        F.array(*[inside(rest).cast("double") for rest in NOT_IN_CLASS.values()]).alias("classes"), "common")
    spaces = F.col("n_chars") - F.col("word_chars")
    classes = F.concat("classes", F.array(spaces.cast("double"), F.col("n_symbols").cast("double")))
    df = df.withColumn("classes", classes)
    total = F.aggregate("classes", F.lit(0.0), lambda n, k: n + k)
    counts = _by_language(lambda listed: F.array(*[_times("common", x) for x in listed]), "array<double>")
    others = F.array((F.col("n_words") - F.size("common")).cast("double"))
    return df.select("id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars",
                     F.concat("classes", F.array(F.col("n_chars") - total)).alias("characters"),
                     F.concat(counts, others).alias("common_words"))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; NULL where there are none."""
    total = F.aggregate(counts, F.lit(0.0), lambda n, k: n + k)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (root of the divergence to base 2) of two arrays of shares."""
    def term(x: Column, y: Column) -> Column:
        half = (x + y) / 2
        return (F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
                + F.when(y > 0, y * F.log2(y / half)).otherwise(0.0)) / 2

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, term), F.lit(0.0), lambda n, k: n + k)))


def _references(stats: DataFrame) -> DataFrame:
    """The mean histograms of each language."""
    good = stats.where("not base_failed")
    means = []
    for name, size in (("characters", N_CLASSES),
                       ("common_words", len(next(iter(COMMON_WORDS.values()))) + 1)):
        means.append(F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])
                     .alias(f"usual_{name}"))
    return good.groupBy(F.col("lang").alias("usual_lang")).agg(*means)


def judge_quality(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: id, statistics, ``base_failed``, both distances and ``kept``.

    A NULL text has no words and fails, like any text of fewer than 20 words.
    Short texts, and languages without a list of common words, are not compared
    on what they lack; their distance is NULL and counts for nothing.  Rows
    without a language are compared with one another.  Repeated rows give
    repeated results.  Other columns are ignored.
    """
    folder = new_run_folder(spark, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = materialize(
        spark, _statistics(docs, id_col, text_col, lang_col).withColumn("base_failed", failed)
        .withColumn("characters", _shares(F.col("characters")))
        .withColumn("common_words", _shares(F.col("common_words"))), os.path.join(folder, "statistics"))
    usual = materialize(spark, _references(stats), os.path.join(folder, "references"))
    compared = stats.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    by_character = F.when(F.col("n_chars") >= MIN_CHARS_COMPARED,
                          jensen_shannon(F.col("characters"), F.col("usual_characters")))
    by_word = F.when(F.col("n_words") >= MIN_WORDS_COMPARED,
                     jensen_shannon(F.col("common_words"), F.col("usual_common_words")))
    chance = F.when(F.col("n_chars") < SHORT_CHARS,
                    F.sqrt(F.lit(CHANCE) / F.greatest(F.col("n_chars"), F.lit(1)))).otherwise(0.0)
    near = (F.coalesce(F.col("character_distance"), F.lit(0.0)) <= F.lit(MAX_CHARACTER_DISTANCE) + chance) & (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return (compared.withColumn("character_distance", by_character).withColumn("word_distance", by_word)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"),
                    "character_distance", "word_distance"))
