"""Column expressions for JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON value, else null.

    Parsers stop at the end of the first value. Inside brackets, anything that
    follows it makes the text invalid or a longer list. Within ``transform`` the
    list is a variable, so the text is parsed once however often it is used.
    """
    values = F.variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)))), F.lit(0))
