"""Fields of a JSON device document as (name, text value) pairs.

Device documents are flat JSON objects in the normal case, but the raw feed
also holds repeated names, nested objects, arrays, numbers in exponent form,
JSON nulls, truncated text and HTML error pages.  Spark's JSON readers either
refuse repeated names or depend on session settings, and none of them gives
numbers back in their exact decimal form, so the per-document parsing is a
small Python helper run as an Arrow-batched pandas UDF.  Everything around it
(selecting documents, exploding fields, joining to classes) stays in Spark.

Rules:

* the document (level 1) and objects directly inside it (level 2) are opened
  in place, their fields appearing under their own names; an array, or an
  object at level 3, is one field whose value is its compact JSON text;
* if a name repeats, its last occurrence wins;
* strings are unquoted with escapes decoded and spaces and tabs trimmed;
  numbers are written in plain decimal notation without exponent, trailing
  fractional zeros or bare point; ``true``/``false`` as text; ``null`` as null;
* data that is not a JSON object has kind ``array``, ``scalar`` or ``invalid``
  and no fields.
"""

from __future__ import annotations

import json
import re
import sys
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Obj(list):
    """A JSON object as its (name, value) pairs in document order."""


class _Num(str):
    """A JSON number kept as its original text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A decoder keeping object pairs (repeats included) and number text, and
    refusing NaN and Infinity, which are not JSON."""
    return json.JSONDecoder(
        object_pairs_hook=_Obj,
        parse_float=_Num,
        parse_int=_Num,
        parse_constant=_reject_constant,
    )

_SURROGATE = re.compile("[\ud800-\udfff]")


def _clean_text(s: str) -> str:
    """Replace unpaired surrogates (from ``\\ud800``-style escapes) so the
    text is valid UTF-8."""
    if _SURROGATE.search(s):
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return s


# A few characters such as 1e999999999 would fill the memory when written out;
# numbers with more digits than this stay as they are.
MAX_DIGITS = 1_000_000


def number_text(raw: str) -> str:
    """JSON number text in plain decimal notation: 7.055e+01 -> 70.55,
    70.50 -> 70.5, 0.0 -> 0, 85 -> 85."""
    try:
        d = Decimal(raw)
    except InvalidOperation:
        return raw
    if abs(d.adjusted()) > MAX_DIGITS:
        return raw
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    if text in ("-0", ""):
        text = "0"
    return text


def compact(v) -> str:
    """Compact JSON text of a parsed value (no white space outside strings,
    numbers as written).  Keeps its own stack, so depth doesn't matter."""
    out, todo = [], [(v, "")]
    while todo:
        value, before = todo.pop()
        out.append(before)
        if isinstance(value, (_Obj, list)):
            named = isinstance(value, _Obj)
            out.append("{" if named else "[")
            todo.append((_Num("}" if named else "]"), ""))
            items = [(x, json.dumps(_clean_text(k), ensure_ascii=False) + ":") for k, x in value] if named else [(x, "") for x in value]
            todo += [(x, ("," if i else "") + name) for i, (x, name) in reversed(list(enumerate(items)))]
        elif isinstance(value, _Num):
            out.append(str(value))
        elif value is None or isinstance(value, bool):
            out.append({None: "null", True: "true", False: "false"}[value])
        else:
            out.append(json.dumps(_clean_text(value), ensure_ascii=False))
    return "".join(out)


def scalar_text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Num):
        return number_text(v)
    if isinstance(v, (list, _Obj)):
        return compact(v)
    return _clean_text(v).strip(" \t")


def flatten_document(data, decoder: json.JSONDecoder | None = None):
    """Return (kind, fields) for one document's raw text.

    kind is ``object``, ``array``, ``scalar`` or ``invalid``; fields is a list
    of (name, value) pairs, empty unless kind is ``object``.
    """
    if data is None:
        return "invalid", []
    try:
        parsed = (decoder or make_decoder()).decode(data)
    except (ValueError, RecursionError):
        return "invalid", []
    if not isinstance(parsed, _Obj):
        return ("array" if isinstance(parsed, list) else "scalar"), []
    out: dict = {}

    def put(name, value):
        name = _clean_text(name)
        out.pop(name, None)
        out[name] = value

    for name, value in parsed:
        if isinstance(value, _Obj):
            for inner_name, inner in value:
                put(inner_name, scalar_text(inner))
        else:
            put(name, scalar_text(value))
    return "object", list(out.items())


PARSED_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("vals", T.ArrayType(T.StringType())),
    ]
)


def _parse_batch(data: pd.Series) -> pd.DataFrame:
    kinds, keys, vals = [], [], []
    decoder = make_decoder()
    for text in data:
        kind, fields = flatten_document(text, decoder)
        kinds.append(kind)
        keys.append([k for k, _ in fields])
        vals.append([v for _, v in fields])
    return pd.DataFrame({"kind": kinds, "keys": keys, "vals": vals})


# Ship this module's code with the UDF, so Python workers need not have the
# package installed (it is small and has no dependencies beyond pandas).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_parse_udf = F.pandas_udf(_parse_batch, PARSED_TYPE)


def parse_document(data) -> Column:
    """struct<kind, keys, vals> of a document's raw text (Arrow-batched)."""
    return _parse_udf(F.col(data) if isinstance(data, str) else data)
