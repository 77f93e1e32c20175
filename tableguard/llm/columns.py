"""Text column expressions shared by several operators. All of them run in the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    replace,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tableguard.functions import let

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def spaced(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    # Literal replacements operate on bytes, so five of them are cheaper than one regex.
    for character in ASCII_WHITESPACE.replace(" ", ""):
        text = replace(text, lit(character), lit(" "))
    return text


def split_on_spaces(text: Column) -> Column:
    """Split text that was already normalized by ``spaced`` into words."""
    return array_remove(split(text, " "), "")


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return split_on_spaces(spaced(text))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return size(words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram, or an empty array if there are fewer than ``n`` items."""

    def hash_ngrams(tokens: Column) -> Column:
        def hash_ngram(first: Column, start: Column) -> Column:
            return xxhash64(first, *(tokens[start + offset] for offset in range(1, n)))

        n_ngrams = greatest(size(tokens) - (n - 1), lit(0))
        return transform(F.slice(tokens, 1, n_ngrams), hash_ngram)

    return let(items, hash_ngrams)
