"""URL parsing functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.names import ColumnOrName, as_column

# scheme://host[:port][/path][?query][#fragment], with a capture group for each component except the fragment.
_URL_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*)://([^/?#:]+)(?::([0-9]+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
_WHITESPACE_OR_INVALID_ESCAPE = r"(?U)\s|%(?![0-9A-Fa-f]{2})"


def split_url(address: ColumnOrName) -> Column:
    """Parse a URL into a struct of lowercase ``scheme`` and ``host``, ``port``, and undecoded ``path`` and ``query``.

    Return null unless the URL is absolute, contains no whitespace, and has two hexadecimal digits after every ``%``.
    """
    address = as_column(address)
    scheme, host, port, path, query = (
        F.regexp_extract(address, _URL_PATTERN, group) for group in range(1, 6)
    )
    components = F.struct(
        F.lower(scheme).alias("scheme"),
        F.lower(host).alias("host"),
        F.nullif(port, F.lit("")).try_cast("int").alias("port"),
        path.alias("path"),
        query.alias("query"),
    )
    return F.when(
        address.rlike(_URL_PATTERN) & ~address.rlike(_WHITESPACE_OR_INVALID_ESCAPE),
        components,
    )


def query_parameter(query: ColumnOrName, name: str) -> Column:
    """Return the URL-decoded value of the first query parameter that matches ``name`` exactly, or null if absent."""
    values = F.regexp_extract_all(query, F.lit(rf"(?:\A|&)\Q{name}\E=([^&]*)"), 1)
    return F.try_url_decode(F.get(values, 0))
