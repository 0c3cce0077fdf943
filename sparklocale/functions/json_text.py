"""JSON text from outside, read strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of text"


def parse_json(text: Column) -> Column:
    """``text`` as a variant, or null unless the whole text is one JSON value.

    Spark's own parser stops after the first value and ignores what follows.  So the text is
    read as the first of two array elements: anything after its value would displace the second.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def whole_text(text: Column) -> Column:
    """JSON text as one string for a translator: a JSON string's own text, other values as
    JSON, and text that isn't JSON unchanged."""
    v = parse_json(text)
    return (
        F.when(v.isNull(), text)
        .when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def whole_value(text: Column) -> Column:
    """The JSON that a translated ``whole_text`` stands for: what it parses to, else a JSON string."""
    quoted = F.to_json(F.array(text))
    return F.coalesce(F.to_json(parse_json(text)), quoted.substr(F.lit(2), F.length(quoted) - 2))
