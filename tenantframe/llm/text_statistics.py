"""Statistics for detecting symbol-heavy and repetitive texts. All are computed per row, in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenantframe.functions import ColumnOrName

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def text_statistics(text: ColumnOrName, ngram_size: int = 8) -> Column:
    """Return a struct of ``STATISTICS``, all zero for a null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by an n-gram of
    ``ngram_size`` words that occurs more than once, including its first occurrence. N-grams are compared by
    64-bit hash.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_statistics(words: Column) -> Column:
        values = [
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL)),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        ]
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), compute_statistics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(1), size(word_hashes) - ngram_size + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, ngram_size))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(ngram_size), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("hash"), start.alias("start")),
        )
        repeated_word_count = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        # Most texts have no duplicate n-grams, so skip the sort for them.
        return when(size(array_distinct(ngrams)) == size(ngrams), 0).otherwise(
            repeated_word_count
        )

    return let(
        let(transform(words, lambda word: xxhash64(word)), hash_ngrams), count_repeats
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]
