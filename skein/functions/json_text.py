"""Strict reading of JSON objects whose fields are not declared beforehand.

Spark's own JSON functions accept text after the value and print numbers anew
(``1.50`` becomes ``1.5``). These columns accept a text only if all of it is one
object, and keep numbers as they were written. They run on Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\v\f"


class Number(str):
    """A number as it was written."""


def _not_json(name: str):
    raise ValueError(f"{name} is no JSON number")


_decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_not_json)
#: The JSON name of each type that the decoder returns.
TYPES = {str: "string", Number: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def parse_object(text: str | None) -> dict | None:
    """The members of a text that is one JSON object, but for surrounding white space; else None.

    Of members that share a name, the last counts.
    """
    try:
        value = _decoder.decode(text.strip(WHITE_SPACE) if isinstance(text, str) else "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def compact(value) -> str:
    """JSON text without white space between tokens."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """Half of a surrogate pair, which JSON can write and UTF-8 cannot, becomes a question mark."""
    return text.encode("utf-8", "replace").decode()


def field_texts(text: Column, fields: list[str]) -> Column:
    """An array with the text of each of ``fields``: strings as they are, other values as compact JSON.

    A missing or null field gives a null element; a text that is not one object gives null.
    """
    @F.pandas_udf("array<string>")
    def texts(lines: pd.Series) -> pd.Series:
        def of(line):
            found = parse_object(line)
            if found is None:
                return None
            values = [found.get(name) for name in fields]
            return [None if v is None else _storable(v if isinstance(v, str) else compact(v)) for v in values]

        return lines.map(of)

    return texts(text)


def member_types(text: Column) -> Column:
    """A map from each top-level field name to the type of its value; null unless the text is one object."""
    @F.pandas_udf("map<string,string>")
    def types(texts: pd.Series) -> pd.Series:
        def of(text):
            found = parse_object(text)
            return None if found is None else {_storable(name): TYPES[type(v)] for name, v in found.items()}

        return texts.map(of)

    return types(text)
