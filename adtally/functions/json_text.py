"""Strict reading of JSON texts and of numbers in texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def framed_json(text: Column, schema: T.DataType) -> Column:
    """The text parsed as a value ``v`` followed by a mark ``end``, which is reached only if nothing or more fields follow."""
    framed = T.StructType([T.StructField("v", schema), T.StructField("end", T.BooleanType())])
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":true}')), framed, {"allowSingleQuotes": "false"})


def is_whole(text: Column, framed: Column) -> Column:
    """Whether the text is one JSON value that nothing follows, given its framed parse.

    Inside a list, more fields are no JSON.  An object whose first closing brace
    ends the text is not followed by anything, so it needs no list.
    """
    alone = ((text.startswith("{") & (F.instr(text, "}") == F.length(text)))
             | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))
    return framed["end"] & alone


def whole_json(text: Column, schema: T.DataType) -> Column:
    """The text parsed as one JSON value; NULL when it is not JSON or when anything follows the value.

    A parser stops at the end of a value and ignores the rest, so the value is
    framed.  The one-element array makes Spark parse the fields once.
    """
    return F.get(F.filter(F.array(framed_json(text, schema)), lambda d: is_whole(text, d)), F.lit(0))["v"]


def number(text: Column, as_type: str) -> Column:
    """The number that a text states, else NULL; names such as NaN and suffixes such as 1.5f are no numbers."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"), text.try_cast(as_type))
