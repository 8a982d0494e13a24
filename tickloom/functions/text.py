"""String expressions for ticker symbols, request URLs and CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    url_encode,
    when,
)

# Unquoted CSV values that represent null.
CSV_NULLS = ("", "\\N")


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes from ``text``."""
    return replace(text, lit('"'))


def strip_index_suffix(symbol: Column | str) -> Column:
    """Remove one trailing ``[0]`` from ``symbol``. Older daily loads stored this suffix by mistake."""
    return regexp_replace(symbol, r"\[0\]\z", "")


def fill_url(template: str, symbol: Column | str) -> Column:
    """Replace ``{symbol}`` in ``template`` with the form-encoded symbol."""
    if "{symbol}" not in template:
        raise ValueError("The URL template needs a {symbol} placeholder.")
    return replace(lit(template), lit("{symbol}"), url_encode(symbol))


def csv_encode(text: Column) -> Column:
    """Encode a string as a CSV field. Null becomes an empty field; values that would be misparsed are quoted."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = text.isin(*CSV_NULLS) | text.rlike(r'[",\x00-\x1f]|\A | \z')
    return when(text.isNull(), "").when(needs_quotes, quoted).otherwise(text)


def csv_decode(field: Column) -> Column:
    """Decode a well-formed CSV field. This is the inverse of :func:`csv_encode`."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(~field.isin(*CSV_NULLS), field)
