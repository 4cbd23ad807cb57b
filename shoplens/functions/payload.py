"""Column expressions over the event payload (``metadata_json``).

The payload is stored as text and parsed only where a query needs a field,
after the event-type filter, with built-in JSON functions that stay inside
whole-stage code generation. Malformed text gives NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys that may carry a search term, in the order they are tried.
TERM_KEYS = ("query", "term", "q")


def payload_object(payload: str | Column = "metadata_json") -> Column:
    """The top-level fields of a payload that is one JSON object, else NULL.

    The text is parsed as the only element of an array: the parser stops after
    a complete value, and would otherwise accept an object with text behind it.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,string>>")
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def payload_field(name: str, payload: str | Column = "metadata_json") -> Column:
    """Text of a top-level payload field; NULL when absent, JSON null or malformed."""
    return F.try_element_at(payload_object(payload), F.lit(name))


def cart_qty(payload: str | Column = "metadata_json") -> Column:
    """Quantity of a cart add: the payload's ``qty`` when it is a whole number
    (a string of digits counts as its number, a negative one too), else 1."""
    raw = payload_field("qty", payload)
    number = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))
    return F.coalesce(number, F.lit(1).cast("bigint"))


def search_term(payload: str | Column = "metadata_json") -> Column:
    """The search term as the relational queries read it: key ``term`` only."""
    return payload_field("term", payload)


def any_search_term(payload: str | Column = "metadata_json") -> Column:
    """The search term as the graph reads it: first non-null of query, term, q."""
    return F.coalesce(*[payload_field(k, payload) for k in TERM_KEYS])


def payload_map(payload: str | Column = "metadata_json") -> Column:
    """The payload as ``map<string,string>``.

    A JSON object gives its top-level keys, strings as written and other
    values as compact JSON; a NULL payload gives an empty map; any other text
    (malformed, or JSON that is not an object) gives ``{raw: text}``.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    parsed = payload_object(col)
    empty = F.create_map().cast("map<string,string>")
    return (F.when(col.isNull(), empty)
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.create_map(F.lit("raw"), col)))
