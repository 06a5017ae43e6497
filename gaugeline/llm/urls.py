"""Column expressions for parsing URLs. Every part is empty for a null URL or one without ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from gaugeline.llm.corpus import ascii_lower

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to the path, query or fragment, lowercasing ASCII letters."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to the query or fragment."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, excluding the leading ``?`` and any fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)
