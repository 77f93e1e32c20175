"""Column expressions for parsing URLs. They accept any string, including malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

# Skips the scheme and user info; the capture groups are host, port, path and query.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)([^#]*)"
)


def url_host(url: Column) -> Column:
    """Return the lowercased host without a leading ``www.``."""
    return regexp_replace(lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\d*\.", "")


def url_path(url: Column) -> Column:
    """Return the path without trailing slashes, or ``/`` for the site root."""
    return concat(lit("/"), btrim(regexp_extract(url, _URL_PATTERN, 3), lit("/")))


def url_query(url: Column) -> Column:
    """Return the query string including the leading ``?``, or an empty string if there is none."""
    return regexp_extract(url, _URL_PATTERN, 4)


def url_key(url: Column) -> Column:
    """Return the SURT key web archives use to sort pages by site, e.g. ``org,example)/a?b=1``.

    The key is lowercased, omits the scheme, default port and fragment, and sorts query parameters.
    """
    host = array_join(reverse(split(url_host(url), r"\.")), ",")
    port = regexp_replace(regexp_extract(url, _URL_PATTERN, 2), "^:(80|443)?$", "")
    query_params = array_remove(
        split(lower(regexp_extract(url, _URL_PATTERN, 4)), r"^\?|&"), ""
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat_ws("?", concat(host, port, lit(")"), lower(url_path(url))), query)
