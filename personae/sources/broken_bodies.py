"""Responses that break off: bodies closed after the last person that arrived whole."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from personae.sources.payloads import payload_reason

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]+|\\.)*+"?|[{}\[\]]', re.DOTALL)
_CLOSING = {"{": "}", "[": "]"}
# What may complete the value or name in which a text breaks off: nothing, a value, a name,
# the rest of a word, or the rest of a string, of an escape in it too.
_IN_STRING = ['"', 'n"', '0000"', '000"', '00"', '0"']
_ENDINGS = ["", "0", ":0", '"":0', "rue", "ue", "e", "alse", "lse", "se", "ull", "ll", "l",
            *_IN_STRING, *[f"{end}:0" for end in _IN_STRING]]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=_no_constant)
        return True
    except (ValueError, RecursionError):
        return False


def closed_body(text: str | None) -> str | None:
    """``text``, the beginning of a JSON object, closed so that it can be read; None for any other text.

    If the text breaks off within the top-level ``results`` array, the array ends with its
    last whole object or array.
    """
    opened, name, whole, in_results = [], None, 0, False
    for token in _STRING_OR_BRACKET.finditer(text or ""):
        mark = token[0]
        if mark[0] == '"':
            name = mark
            continue
        if mark in _CLOSING:
            opened.append(mark)
            if len(opened) == 2:
                in_results = opened[1] == "[" and name == '"results"'
        elif opened:
            opened.pop()
        if len(opened) == 2:
            whole = token.end()
    if not opened or opened[0] != "{":
        return None
    closing = "".join(_CLOSING[mark] for mark in reversed(opened))
    closed = next((text + end + closing for end in _ENDINGS if _is_json(text + end + closing)), None)
    return f"{text[:whole]}]}}" if closed and in_results and len(opened) > 1 else closed


@F.pandas_udf(T.StringType())
def _closed_bodies(bodies: pd.Series) -> pd.Series:
    return bodies.map(closed_body)


def mended_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with bodies that break off closed; ``broken`` marks those.

    Only bodies that can't be read go through Python.
    """
    judged = payloads.withColumn("unreadable", F.coalesce(payload_reason() == "unreadable", F.lit(False)))
    readable = judged.where("NOT unreadable").select(*payloads.columns, F.lit(False).alias("broken"))
    closed = judged.where("unreadable").withColumn("closed", _closed_bodies("body"))
    columns = [F.coalesce("closed", "body").alias("body") if c == "body" else c for c in payloads.columns]
    return readable.unionByName(closed.select(*columns, F.col("closed").isNotNull().alias("broken")))
