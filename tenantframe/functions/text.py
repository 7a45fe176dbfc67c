"""String column expressions."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    rlike,
    translate,
    when,
)

from tenantframe.functions import ColumnOrName, as_column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that accented letters stay distinct."""
    # translate() is slow, so skip it for the majority of names, which have no uppercase letters.
    text = as_column(text)
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with ``values[name]``, falling back to the column of that name.

    Nulls render as empty strings, and values are not escaped.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += [lit(literal), values.get(name, name)] if name else [lit(literal)]
    return concat_ws("", *parts)


def default_if_empty(text: ColumnOrName, fallback: Column) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return coalesce(nullif(text, lit("")), fallback)


def quote_identifier(name: ColumnOrName) -> Column:
    """Quote an identifier in square brackets, escaping closing brackets by doubling them. Null stays null."""
    return concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))


def deterministic_id_sql(namespace: str, key: str) -> str:
    """Return a SQL expression for a 36-character UUID-formatted identifier, for use as a column default.

    The identifier is a hash of the row's key rather than a random value, so task retries write the same ids.
    """
    return f"regexp_replace(md5('{namespace}:' || {key}), '(.{{8}})(....)(....)(....)(.+)', '$1-$2-$3-$4-$5')"


def matches_wildcard(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` fully matches a pattern with ``*`` (any sequence) and ``?`` (one character) wildcards.

    All other characters match literally, except that ASCII letters are case-insensitive.
    """
    regex = "".join(
        {"*": ".*", "?": "."}.get(char) or re.escape(char) for char in pattern
    )
    return rlike(text, lit(rf"(?is)\A{regex}\z"))
