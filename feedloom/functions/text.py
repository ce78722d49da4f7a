"""Text normalization: accents, whitespace, and the normalized and display forms of names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.basic import lookup
from feedloom.rules import DEFAULT_RULES, NameRules


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def strip_accents(text: Column | str, compatibility: bool = True) -> Column:
    """Decompose text and remove combining marks.

    Uses NFKD, which also normalizes "ﬁ" and full-width letters, or NFD if ``compatibility`` is false.
    Spark has no Unicode normalization function, but it bundles ICU for collations, and ``reflect`` calls it
    without leaving the JVM.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(normalizer, F.lit("decompose"), text, F.lit(compatibility))
    return F.regexp_replace(F.when(F.isnotnull(text), decomposed), r"\p{M}+", "")


def slug(text: Column | str) -> Column:
    """Convert text to lowercase, unaccented runs of letters separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(strip_accents(text)), r"\P{L}+", " "))


def reduce_name(name: Column | str, rules: NameRules = DEFAULT_RULES.names) -> Column:
    """Normalize a place name so that spelling variants match: "Avenue de Saint-Rémy 2" becomes "av st remy".

    Digits, one-letter words and stopwords are removed, and common words are abbreviated. If no words remain,
    the original name is used as a fallback so that such names do not all match each other.
    """
    normalized = slug(name)
    for letter, replacement in rules.spellings.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(replacement))
    stopwords = F.split(F.lit(" ".join(rules.stopwords)), " ")
    words = F.regexp_extract_all(normalized, F.lit(r"\S{2,}"), 0)
    words = F.filter(words, lambda word: ~F.array_contains(stopwords, word))
    words = F.transform(
        words, lambda word: F.coalesce(lookup(rules.abbreviations, word), word)
    )
    # Convert the empty string to null. nullif would evaluate the whole expression above twice.
    reduced = F.get(F.regexp_extract_all(F.array_join(words, " "), F.lit(".+"), 0), 0)
    return F.coalesce(reduced, F.lower(name) if rules.lower_fallback else name)


def display_name(name: Column | str, rules: NameRules = DEFAULT_RULES.names) -> Column:
    """Title case in which a word starts after anything but a letter or digit: "Saint-Denis L'Église"."""
    tokens = F.regexp_extract_all(
        F.lower(name), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]"), 0
    )
    tokens = F.transform(
        tokens, lambda token: F.overlay(token, F.upper(F.substring(token, 1, 1)), 1, 1)
    )
    title_cased = strip(F.array_join(tokens, ""))
    return (
        F.regexp_replace(title_cased, r"(?U)\s+", " ")
        if rules.collapse_spaces
        else title_cased
    )
