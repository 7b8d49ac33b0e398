"""Group rare spelling variants under common spellings using a sorted permuterm index.

Each word gets a terminator and is rotated to every position: ``cart`` gives ``cart$``, ``art$c``,
``rt$ca``, ``t$car`` and ``$cart``. Dropping a rotation's last character leaves a *stem*, such as
``rt$c`` for the ``a``. In sorted order, a stem's prefix range contains the words that differ only
in that character (``cart``, ``curt``), preceded by the word that omits it (``crt``).

A range has at most one word per letter of the alphabet, so no word or corpus can cause skew. Each
range is scanned once without enumerating pairs, computing each word's neighbour count and most
frequent neighbour within that range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from tillpoints.functions.money import coalesce_zero
from tillpoints.llm.rows import map_rows
from tillpoints.operators.components import find_component_roots
from tillpoints.operators.joins import lookup
from tillpoints.session import materialize, get_shuffle_partitions

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3

# Minimum ratio of a preferred spelling's frequency to its variant's frequency.
DOMINANCE = 2

# This byte never occurs in valid UTF-8.
_TERMINATOR = b"\xff"

# Longer stems are hashed, since the total size of a word's rotations is quadratic in its length.
_MAX_UNHASHED_LENGTH = 48


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    Words are lowercased (A-Z only). Null or empty text produces no words, and duplicate rows are
    each processed. Other columns are ignored. All matches for a text are held in memory at once,
    using up to 10 times its size.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    word = col("word")
    # Both branches are equivalent for ASCII, where the first is many times faster.
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    # A plain explode would run the regex twice more per text, for its null and empty checks.
    words_df = docs.select("doc_id", explode_outer(matches).alias("word")).dropna(
        subset="word"
    )
    return words_df.withColumn("word", lowercased)


def build_vocabulary(
    words_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets the length and count thresholds, with its count ``n``."""
    counts_df = words_df.groupBy("word").agg(F.count("*").alias("n"))
    # A combined predicate prevents pushdown of the length filter, which would run per occurrence.
    return counts_df.filter(
        least(col("n") - min_count, length("word") - min_length) >= 0
    )


def _prefix_digests(text: str) -> list[bytes]:
    """Return a digest of every prefix of the text, from the empty prefix to the full string."""
    hasher = hashlib.blake2b(digest_size=16)
    digests = [hasher.digest()]
    for character in text:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def stems(word: str, skip: int) -> Iterator[bytes]:
    """Yield each position's stem: the suffix after ``skip`` characters, followed by the prefix."""
    positions = range(len(word) + 1 - skip)
    if len(word) - skip <= _MAX_UNHASHED_LENGTH:
        return (
            word[i + skip :].encode() + _TERMINATOR + word[:i].encode()
            for i in positions
        )
    prefix_hashes = _prefix_digests(word)
    suffix_hashes = _prefix_digests(word[::-1])[::-1]
    return (
        suffix_hashes[i + skip] + 2 * _TERMINATOR + prefix_hashes[i] for i in positions
    )


def _rotations(words_df: DataFrame) -> DataFrame:
    """Return each word's rotations keyed by ``stem``, with and without the last character.

    ``repeats`` flags a dropped character that equals the preceding one. Deleting either gives the
    same shorter word, which must be counted as a neighbour only once.
    """

    def generate_rotations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for word, rank in rows:
            yield from ((stem, rank, True, False) for stem in stems(word, 0))
            for i, stem in enumerate(stems(word, 1)):
                yield stem, rank, False, i > 0 and word[i] == word[i - 1]

    repartitioned_df = words_df.select("word", "rank").repartition(
        get_shuffle_partitions(words_df.sparkSession), "rank"
    )
    return map_rows(
        repartitioned_df,
        generate_rotations,
        "stem binary, rank long, is_whole boolean, repeats boolean",
    )


def _find_neighbours(words_df: DataFrame) -> DataFrame:
    """Return each ``rank`` that has neighbours, with their count ``n_near`` and ``best`` rank."""
    rank, is_whole = col("rank"), col("is_whole")
    stem_window = Window.partitionBy("stem")

    def over_stem(aggregate: Column) -> Column:
        return aggregate.over(stem_window)

    # Range partitioning samples the stems, so materialize them to avoid recomputing the rotations.
    index_df = materialize(_rotations(words_df)).repartitionByRange("stem")
    stats_df = index_df.withColumns(
        {
            "shorter": over_stem(F.min(when(is_whole, rank))),
            "first": over_stem(F.min(when(~is_whole, rank))),
            "longer": over_stem(count_if(~is_whole)),
            "insertions": over_stem(count_if(~is_whole & ~col("repeats"))),
        }
    ).withColumn(
        "second", over_stem(F.min(when(~is_whole & (rank > col("first")), rank)))
    )

    deletions = (isnotnull("shorter") & ~col("repeats")).cast("long")
    count = when(is_whole, col("insertions")).otherwise(col("longer") - 1 + deletions)
    substitution_rank = when(rank == col("first"), col("second")).otherwise(
        col("first")
    )
    best_rank = when(is_whole, col("first")).otherwise(
        least(substitution_rank, col("shorter"))
    )
    neighbours_df = stats_df.select(
        "rank", count.alias("count"), best_rank.alias("best")
    ).dropna(subset="best")
    return neighbours_df.groupBy("rank").agg(
        F.sum("count").alias("n_near"), F.min("best").alias("best")
    )


def group_variants(words_df: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Map each word from `build_vocabulary` to its preferred spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours
    if they differ by one code point insertion, deletion or substitution. ``form`` is the word's
    most frequent neighbour (ties broken by code point order) if that neighbour is at least
    ``dominance`` times as frequent, and null otherwise. ``root`` is the end of the chain of forms.

    Null words are dropped, and counts of duplicate words are summed. Empty input produces empty
    output, and other columns are ignored. Words are never truncated, and a very long word needs
    about 130 bytes of memory per character.
    """
    if dominance <= 1:
        raise ValueError("a form must be more common than its variants")
    counts_df = (
        words_df.dropna(subset="word")
        .groupBy("word")
        .agg(coalesce_zero(F.sum("n")).alias("n"))
    )
    sorted_df = materialize(counts_df).orderBy(desc("n"), "word")
    ranked_df = materialize(sorted_df.withColumn("rank", monotonically_increasing_id()))

    neighbours_df = lookup(ranked_df, _find_neighbours(ranked_df), ["rank"])
    candidates_df = lookup(
        neighbours_df, ranked_df.toDF("form", "form_n", "best"), ["best"]
    )
    is_dominant = col("form_n") >= dominance * col("n")
    form_columns = {
        name: when(is_dominant, col(name)) for name in ("form", "form_n", "best")
    }
    forms_df = materialize(candidates_df.withColumns(form_columns))

    # A form ranks before its variants, so each chain ends at the smallest rank in its component.
    root_ranks_df = find_component_roots(forms_df.select("rank", "best").dropna()).toDF(
        "rank", "end"
    )
    root_words_df = ranked_df.select(
        col("rank").alias("end"), col("word").alias("root")
    )
    return lookup(
        forms_df, lookup(root_ranks_df, root_words_df, ["end"], "inner"), ["rank"]
    ).select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        "form_n",
    )
