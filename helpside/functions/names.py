"""Normalization and fuzzy-matching signatures for player names."""

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    flatten,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sequence,
    substr,
    transform,
    trim,
    xxhash64,
)


def _strip_accents(name: Column) -> Column:
    """Remove accents with a pandas UDF, since Spark has no Unicode decomposition."""

    @pandas_udf("string")
    def strip_marks(names: pd.Series) -> pd.Series:
        def strip(text: str) -> str:
            if text.isascii():
                return text
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                char for char in decomposed if unicodedata.category(char) != "Mn"
            )

        return names.map(strip, na_action="ignore")

    return strip_marks(name)


def fold_name(name: Column) -> Column:
    """Normalize ``name`` by stripping accents, lowercasing and removing extra spaces."""
    return trim(regexp_replace(lower(_strip_accents(name)), " +", " "))


def _signatures_per_split(
    text: Column, build_signatures: Callable[[Column, Column], list[Column]]
) -> Column:
    """Return the distinct signatures over every prefix/suffix split of ``text``."""

    def hash_split(position: Column) -> Column:
        return array(
            *build_signatures(left(text, position), substr(text, position + 1))
        )

    return array_distinct(
        flatten(transform(sequence(lit(0), length(text)), hash_split))
    )


def _drop_first_char(text: Column) -> Column:
    return substr(text, lit(2))


def index_signatures(name: Column) -> Column:
    """Hash the full ``name`` and each variant with one character treated as a wildcard.

    Names share a signature only if they match outside the wildcard, so there are no hot keys.
    """
    return _signatures_per_split(
        name, lambda prefix, suffix: [xxhash64(prefix, _drop_first_char(suffix))]
    )


def search_signatures(name: Column) -> Column:
    """Return hashes that include an index signature of every name within edit distance 1."""

    def build_signatures(prefix: Column, suffix: Column) -> list[Column]:
        substitution = xxhash64(prefix, _drop_first_char(suffix))
        insertion = xxhash64(prefix, suffix)
        return [
            substitution,
            insertion,
            xxhash64(concat(prefix, _drop_first_char(suffix)), lit("")),
        ]

    return _signatures_per_split(name, build_signatures)
