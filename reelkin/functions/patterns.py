"""Search patterns and the character n-grams used as join keys to find candidate matches.

A pattern is indexed by a set of n-grams, at least one of which must occur in any match. A title is
indexed by all of its n-grams. Every title includes the empty n-gram, which is the fallback join key
for patterns with no required literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAM_SIZES = (4, 2, 1)

# Flags, lookarounds, quoting, optional groups and nested alternatives can make any part optional.
_UNSUPPORTED_SYNTAX = r"(?s)\(\?|\\Q|\)[*?{]|\A(?=.*\|)(?=.*[(\[\\])"
_NOT_LITERAL = r"(?s)[\[\\].*|.?\{.*|.[*?]|[.^$+()*?]"


def is_valid_regex(pattern: Column) -> Column:
    """Return whether a search pattern compiles as a Java regular expression."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def is_ascii_literal(pattern: Column) -> Column:
    """Return whether a pattern is ASCII-only and contains no regex metacharacters."""
    return ~pattern.rlike(r"[^\x00-\x7F]|[\\.^$|?*+()\[{]")


def fold_case(text: Column) -> Column:
    """Case-fold text so that strings equal under case-insensitive regex matching compare equal."""
    return F.replace(
        F.lower(F.upper(F.translate(text, "İẞ", "iß"))), F.lit("ς"), F.lit("σ")
    )


def distinct_ngrams(text: Column) -> Column:
    """Return the distinct n-grams of ``text``, including the empty n-gram."""
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in _GRAM_SIZES
    ]
    return F.array_distinct(F.concat(F.array(F.lit("")), *ngrams))


def literal_index_ngram(text: Column) -> Column:
    """Return a literal's index key: its longest suffix with a supported n-gram size."""
    ngram_size = F.greatest(
        F.lit(0), *(F.when(F.length(text) >= n, n) for n in _GRAM_SIZES)
    )
    return F.right(text, ngram_size)


def required_ngrams(pattern: Column) -> Column:
    """Return case-folded n-grams, at least one of which occurs in every match of ``pattern``."""

    def select_branch_ngram(branch: Column) -> Column:
        literals = F.split(branch, _NOT_LITERAL)
        with_lengths = F.transform(
            literals, lambda literal: F.struct(F.length(literal), literal.alias("run"))
        )
        return literal_index_ngram(fold_case(F.array_max(with_lengths)["run"]))

    branch_ngrams = F.array_distinct(
        F.transform(F.split(pattern, r"\|"), select_branch_ngram)
    )
    return F.when(pattern.rlike(_UNSUPPORTED_SYNTAX), F.array(F.lit(""))).otherwise(
        branch_ngrams
    )
