"""Spelling variants: words one edit apart, and the frequent form that a rare one stands for.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The longer word is cut into two disjoint chunks; one edit leaves one
of them whole, and the other word holds it at the same place or one further to
the left.  The chunk with the edit is again a string with one edit, so it is cut
the same way.  Words therefore meet only where they share about three quarters
of their characters, and only those that meet are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.storage import stored

#: Letters of words: A to Z and the letters, with two signs among them, of the Latin-1 supplement.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(documents: DataFrame, least: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row (id, ``word``) for every run of ``least`` letters or more in the whole texts; A to Z in lower case.

    Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    word = F.col("word")
    plain = F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))
    return documents.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", plain)


def _chunks(word: Column, size: Column, length: Column) -> Column:
    """Four keys of a word of ``size`` characters: what one edit leaves of a word of ``length`` characters.

    ``length`` is ``size`` or one more.  Equal keys at the same place of two
    such arrays mean that the words agree outside of one quarter.
    """
    shift = length - size
    half = F.floor(length / 2).cast("int")
    first, last = F.floor(half / 2).cast("int"), F.floor((length - half) / 2).cast("int")
    part = lambda start, end: F.substring(word, start + 1, end - start)
    none = F.lit(0)
    return F.array(
        F.concat(part(none, half), part(half, half + last)),
        F.concat(part(none, half), part(half + last - shift, size)),
        F.concat(part(none, first), part(half - shift, size)),
        F.concat(part(first - shift, half - shift), part(half - shift, size)))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once, as (word, n, near, near_n), from distinct rows (word, n).

    In each pair ``word`` is the longer one, or the lesser one of equal length.
    """
    rows = words.withColumn("size", F.length("word"))
    longer = rows.select("*", F.posexplode(_chunks(F.col("word"), F.col("size"), F.col("size"))).alias("place", "key"))
    other = rows.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"),
                        F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("size"))
    other = other.select("*", F.posexplode(_chunks(F.col("near"), F.col("near_size"), F.col("size"))).alias("place", "key"))
    # Spark takes a table with eight keys a word for no larger than the compressed words, and would broadcast it.
    met = longer.hint("merge").join(other, ["size", "place", "key"])
    distinct = (F.col("near_size") < F.col("size")) | (F.col("word") < F.col("near"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    # Words that agree in several keys count where they first meet.
    same = F.zip_with(_chunks(F.col("word"), F.col("size"), F.col("size")),
                      _chunks(F.col("near"), F.col("near_size"), F.col("size")), lambda a, b: a == b)
    return met.where(distinct & one_edit).where(F.array_position(same, True) == F.col("place") + 1) \
        .select("word", "n", "near", "near_n")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form), following forms to the last one."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.hint("merge").join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        if ahead.where("next is not null").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least: int = 7, least_count: int = 2, ratio: int = 10,
                      word_col: str = "word") -> DataFrame:
    """The near words and the frequent form of every word.

    ``words`` has a row for every occurrence of a word.  Words of fewer than
    ``least`` characters or ``least_count`` occurrences take no part, nor do
    nulls.  Columns: ``word``; ``form``, its near word with most occurrences
    (ties: the lesser by code points) if that has at least ``ratio`` times as
    many, else null; ``root``, the last form reached from the word, or itself;
    ``n``, its occurrences; ``n_near``, the number of its near words; ``form_n``.
    """
    counted = words.where(F.length(word_col) >= least).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counted)
    both = near.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("best")),
    )).alias("x")).select("x.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(counted.hint("merge").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "spelling-forms")
    roots = _with_roots(found.where("form is not null"))
    return found.hint("merge").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
