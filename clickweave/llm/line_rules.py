"""Quality rules for texts, applied line by line first.

Lines that are no prose go: those without a sentence or full of symbols, rows of
links, and set phrases such as licence and cookie notices.  A document is then
rejected if it lost too much of its text with them, if it is short, or if it
repeats itself.  Everything is computed within the row by built-in functions, so
the texts are never shuffled and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, a word, and what counts as a symbol.
BLANK, WORD, SYMBOL = r"[ \t-\r]", r"[^ \t-\r]+", r"[#*$%&|<>]"

#: Fewest words of a document, and the share of words that may stand in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5

#: Share of a document's words that its removed lines may hold.
MAX_LOST = 0.3

#: A sentence ends somewhere in the line.
SENTENCE = r"""[.!?…:;。！？]["'”’»)\]]*([ \t\x0b\f\r]|$)"""

#: Marks that prose rarely has, and how many words a line needs for each.
NOISE, WORDS_PER_NOISE = r"[#*$%&|<>{}\\^~]|[!?]{2}", 5

#: Signs between links when they stand alone, and how many words a line needs for each.
SEPARATOR, WORDS_PER_SEPARATOR = r"(^|[ \t-\r])[|>/»›·•–—-]+([ \t-\r]|$)", 5

#: Phrases of notices.  Longer lines than NOTICE_WORDS are prose that mentions them.
NOTICE_WORDS = 30
NOTICE = (
    r"(?i)\b(all rights reserved|copyright (©|\(c\)|\d{4})|licen[sc]ed under|released under the|"
    r"terms (of (use|service)|and conditions)|privacy policy|cookie(s| policy)|(enable|requires?) javascript|"
    r"click here|sign (in|up)|log ?in|subscribe|share this|read more|skip to content|lorem ipsum)\b"
)


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once a row, however many expressions read it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def is_noise(line: Column, words: Column) -> Column:
    """Whether a line of so many words fails the rules for punctuation, navigation or notices; blank lines pass."""
    punctuation = ~line.rlike(SENTENCE) | (F.regexp_count(line, F.lit(NOISE)) * WORDS_PER_NOISE > words)
    navigation = F.regexp_count(line, F.lit(SEPARATOR)) * WORDS_PER_SEPARATOR > words
    return (words > 0) & (punctuation | navigation | ((words <= NOTICE_WORDS) & line.rlike(NOTICE)))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words in windows of three that ``words`` holds twice or more."""
    words, last = F.col("words"), F.size("words") - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3))))
    df = _once(df, F.when(last > 0, hashes), "hashes")
    # Few texts repeat a window, and only those have to sort theirs.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    df = _once(df, F.when(repeats, F.sort_array(placed)), "windows").drop("hashes")
    windows = F.col("windows")

    def repeated(x: Column, k: Column) -> Column:
        return (x["hash"] == F.get(windows, k - 1)["hash"]) | (x["hash"] == F.get(windows, k + 1)["hash"])

    starts = F.sort_array(F.transform(F.filter(windows, repeated), lambda x: x["at"]))
    none = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("before"))
    covered = F.aggregate(
        starts, none,
        lambda sums, at: F.struct((sums["covered"] + F.least(F.lit(3), at - sums["before"])).alias("covered"), at.alias("before")),
        lambda sums: sums["covered"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def apply_rules(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Measure every whole text, remove its bad lines and judge the document.

    Adds to each row

    - ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines``
      (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
      three-word windows that occur twice or more),
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
      ``MAX_REPEATED`` of them repeated,
    - ``clean_text``: the text without the lines that :func:`is_noise` finds,
    - ``kept``: not ``base_failed``, and at most ``max_lost`` of the words stood in
      removed lines.

    A null text counts as one without words: its counts are 0, it fails, and its
    clean text is null.  Columns of ``docs`` with these names are replaced; repeated
    rows are judged each on their own.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    docs = docs.drop(*added)
    df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    df = _once(df, F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{BLANK}+"), ""), "words")
    df = df.withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.char_length(F.array_join("words", "")).cast("long")})
    df = _repeated_words(df).drop("words")

    lines = F.transform(
        F.split("text", "\n"), lambda line: F.struct(line.alias("text"), F.regexp_count(line, F.lit(WORD)).alias("words"))
    )
    df = _once(df, lines, "lines")
    own = F.transform(F.filter("lines", lambda line: line["words"] > 0), lambda line: line["text"])
    good = F.filter("lines", lambda line: ~is_noise(line["text"], line["words"]))
    df = df.withColumn("n_dup_lines", F.coalesce(F.size(own) - F.size(F.array_distinct(own)), F.lit(0)).cast("long"))
    df = _once(df, good, "good").drop("lines")

    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.aggregate("good", F.lit(0), lambda total, line: total + line["words"])
    return df.select(
        "row.*", "n_words", "word_chars",
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0)).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.array_join(F.transform("good", lambda line: line["text"]), "\n").alias("clean_text"),
        F.when(failed, False).otherwise(left >= (1 - max_lost) * F.col("n_words")).alias("kept"),
    )
