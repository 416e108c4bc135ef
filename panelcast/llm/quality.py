"""Line-first text cleaning and quality rules, in DataFrame functions only.

Every line is judged by itself: its punctuation, whether it is navigation, and
whether it is boilerplate.  Lines that fail go; a document that loses too much
of its text that way, that is too short, or that repeats itself, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.values import let
from panelcast.llm.columns import BLANK_RUN, BLANKS, split_words
from panelcast.llm.tables import read_documents

SYMBOLS = "#*$%&|<>"
#: Phrases of web pages around the text itself.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "forgot your password", "javascript is disabled", "log in", "lorem ipsum",
    "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content",
    "subscribe to our newsletter", "terms of service", "terms of use", "uses cookies",
)
_PHRASE = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}'’]*"
_NOISE = r"#*$%&<>{}\\^~"
_LINKS = "|»›→•"
#: Words in a repeated window.
REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "kept_chars", "base_failed", "kept")


def _count(text: Column, characters: str) -> Column:
    """How many characters of a text are in a character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _mostly_boilerplate(line: Column) -> Column:
    """True if known phrases make up more than half of the words."""
    def outweighs(low: Column) -> Column:
        rest = F.regexp_replace(low, _PHRASE, " ")
        return 2 * F.regexp_count(rest, F.lit(_WORD)) < F.regexp_count(low, F.lit(_WORD))

    # most lines hold no phrase and need no counts
    return let(F.lower(line), lambda low: F.when(low.rlike(_PHRASE), outweighs(low)).otherwise(False))


def line_fails(line: Column) -> Column:
    """True for a line that isn't running text.

    Punctuation: a symbol or a doubled exclamation mark for every fourth word or
    more.  Navigation: bars or arrows between most words.  Boilerplate: known
    phrases make up most words of a line of at most 100 characters.
    """
    noise = F.regexp_count(line, F.lit(rf"[{_NOISE}]+|!!+|\?\?+"))
    links = F.regexp_count(line, F.lit(f"[{_LINKS}]"))
    marked = let(F.size(split_words(line)), lambda n_words: (
        (4 * noise >= n_words) & (noise > 0) | (3 * links >= n_words) & (links > 0)))
    # most lines hold no such sign and need no counts
    return (F.when(line.rlike(rf"[{_NOISE}{_LINKS}]|!!|\?\?"), marked).otherwise(False)
            | F.when(F.length(line) <= 100, _mostly_boilerplate(line)).otherwise(False))


def repeated_words(words: Column) -> Column:
    """The number of words that lie in a 5-word window found twice or more."""
    size = REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        # windows: (hash, place), sorted, so equal ones are neighbours
        def equals(w: Column, k: Column) -> Column:
            return F.coalesce(F.get(windows, k)["hash"] == w["hash"], F.lit(False))

        same = F.filter(windows, lambda w, k: equals(w, k - 1) | equals(w, k + 1))
        return let(F.sort_array(F.transform(same, lambda w: w["place"])), lambda places: F.aggregate(
            F.transform(places, lambda p, k: F.least(
                F.lit(size), F.coalesce(F.get(places, k + 1) - p, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    def in_windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - size)
        windows = F.transform(places, lambda i: F.xxhash64(*(F.get(hashes, i + j)
                                                             for j in range(size))))
        return let(windows, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(
                F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"),
                                                                      i.alias("place")))),
                covered)))

    return F.when(F.size(words) <= size, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), in_windows))


def clean_lines(docs: DataFrame, min_kept: float = 0.5, min_words: int = 10,
                max_repeat_percent: int = 20) -> DataFrame:
    """``docs`` with ``clean_text``, the text without failing lines, and the
    statistics that the verdict ``kept`` rests on.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated 5-word windows.  ``kept``
    is false for those and for a document whose remaining lines hold less than
    ``min_kept`` of its characters.  A null text counts as empty and is
    rejected; repeated rows get the same verdict; input columns with the names
    of results are replaced; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    good = F.filter(F.split(text, "\n"), lambda line: ~line_fails(line))
    words = split_words(text)
    counted = docs.drop("clean_text", *STATISTICS).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
        "clean_text": F.array_join(good, "\n"),
    })
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    kept_chars = F.length(F.regexp_replace("clean_text", BLANK_RUN, "")).cast("long")
    return (counted.withColumns({"kept_chars": kept_chars, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("kept_chars") >= min_kept * F.col("word_chars"))))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return clean_lines(read_documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "kept_chars")
