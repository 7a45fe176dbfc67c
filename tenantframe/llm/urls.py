"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
)

from tenantframe.functions import ColumnOrName
from tenantframe.functions.text import ascii_lower

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if missing."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return _extract_url_part(url, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Tokenize a URL into distinct lowercase letter sequences, each prefixed with its part, e.g. ``host:casino``."""

    def tokenize(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(
        array_distinct(
            concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
        )
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))
