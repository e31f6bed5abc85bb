"""Column expressions for extracting URL components."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index


def extract_page(webpage: Column | str) -> Column:
    """Return the URL without its query string or fragment."""
    return substring_index(substring_index(webpage, "?", 1), "#", 1)


def extract_path(webpage: Column | str) -> Column:
    """Return the path from the first slash up to any query string or fragment, or an empty string if there is none."""
    return regexp_extract(webpage, r"\A[^/?#]*+(/[^?#]*)", 1)
