"""Joining texts to names that they resemble, without comparing all pairs.

A text's words are cut into three-character pieces.  The likeness of two sets
of pieces is the number in both over the number in either.  Sets that are at
least half alike share one of their first pieces, whatever order all pieces
are put in, as long as about half of each set comes first.  So only texts and
names that meet in a first piece are compared (prefix filtering).  Rare pieces
are put first, which keeps such meetings rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
# The most common pieces of the names come last: first this many of them, then the even more common ones.
COMMON, VERY_COMMON = 1024, 64


def words(text: Column | str) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def pieces(run: Column) -> Column:
    """The distinct three-character pieces of words, with a space before and after each word."""
    def of_word(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(padded, i, F.lit(3)))

    return F.array_distinct(F.flatten(F.transform(run, of_word)))


def word_runs(text_words: Column, count: int) -> Column:
    """(n_words, run): all runs of ``count`` consecutive words, or all words if there are fewer."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(text_words) - count + 1, F.lit(1))),
                       lambda i: F.slice(text_words, i, F.lit(count)))
    return F.transform(F.array_distinct(runs), lambda run: F.struct(F.lit(count).alias("n_words"), run.alias("run")))


def common_pieces(names: DataFrame) -> list[str]:
    """The most common pieces of ``names`` (``pieces``), most common first."""
    counts = names.select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    return [r.piece for r in counts.orderBy(F.desc("count"), "piece").limit(COMMON).collect()]


def with_first_pieces(df: DataFrame, common: list[str]) -> DataFrame:
    """Add ``first``: the pieces of which two sets that are half alike share at least one."""
    def place(piece: Column) -> Column:
        level = piece.isin(common).cast("int") + piece.isin(common[:VERY_COMMON]).cast("int")
        return F.struct(level.alias("level"), piece.alias("piece"))

    ordered = F.transform(F.array_sort(F.transform("pieces", place)), lambda p: p["piece"])
    return df.withColumn("first", F.slice(ordered, 1, F.floor(F.size("pieces") / 2).cast("int") + 1))


def resembling_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, name, likeness): the names that each text resembles most, if at least by half.

    ``texts`` has a column ``text`` and ``names`` a column ``name``, without
    repeated values.  The run of a text's consecutive words that is most like
    the name counts; it has as many words as the name, or all if the text has
    fewer.  Names that tie all stay.  NULLs and texts without words resemble nothing.
    """
    named = names.select("name", words("name").alias("words")).where(F.size("words") > 0)
    named = named.select("name", F.size("words").alias("n_words"), pieces(F.col("words")).alias("pieces"))
    common = common_pieces(named)
    sizes = sorted(r.n_words for r in named.select("n_words").distinct().collect())
    split = texts.select("text", words("text").alias("words")).where(F.size("words") > 0)
    runs = F.concat(*[word_runs(F.col("words"), n) for n in sizes or [1]])
    windows = split.select("text", F.explode(runs).alias("window")).select(
        "text", "window.n_words", pieces(F.col("window.run")).alias("pieces"))

    left = with_first_pieces(windows, common).withColumn("piece", F.explode("first"))
    right = with_first_pieces(named, common).withColumn("piece", F.explode("first")).withColumnsRenamed(
        {"pieces": "name_pieces", "first": "name_first"})
    shared = F.size(F.array_intersect("pieces", "name_pieces"))
    both = F.size("pieces") + F.size("name_pieces")
    found = (left.join(right, ["n_words", "piece"])
             .where(F.col("piece") == F.array_intersect("first", "name_first")[0])  # pairs with several are met once
             .select("text", "name", shared.alias("shared"), both.alias("both")).where(F.col("shared") * 3 >= F.col("both"))
             .select("text", "name", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("likeness")))
    best = found.groupBy("text").agg(F.max("likeness").alias("likeness"), F.collect_set(F.struct("likeness", "name")).alias("all"))
    return best.select("text", "likeness", F.explode("all").alias("one")).where(
        "one.likeness = likeness").select("text", "one.name", "likeness")
