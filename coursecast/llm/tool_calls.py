"""Linking of tool calls to their results in chat transcripts.

Calls and results meet in a hash join by conversation and identifier.  A call may
name the call whose result it uses; calls are ordered so that each follows the one
it needs.  Arguments are checked against the tool's JSON schema, and every linked
call becomes one line of canonical JSON: sorted keys, no white space.

No step gathers a conversation, so one that holds a third of all calls spreads like
any other.  Defined results for odd input:

* repeated calls or results of one identifier count once (the smallest row);
* a call without result, or a result without call, is kept and says so in ``status``;
* calls that need each other in a circle, or need one that does, get ``cyclic`` and
  no depth; a needed call that does not exist is ignored;
* arguments whose schema has a keyword that is not supported get a status of their own;
* arguments that are no JSON, hold NaN, a number beyond a double or half a surrogate
  pair, or are nested too deeply, are invalid and stay in the line as plain text;
* null arguments count as ``{}``, null contents as JSON null;
* rows without an identifier or conversation link to nothing and are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.written import written

KEY = ["conv_id", "call_id"]
_TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}


_NUMBERS = {"minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength",
            "minItems", "maxItems"}
_NOTES = {"title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment"}


def unsupported(schema: object) -> str | None:
    """The first keyword of a schema that ``violation`` cannot check, or None."""
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return "schema"
    below: list[object] = []
    for word, rule in schema.items():
        if word == "type":
            kinds = rule if isinstance(rule, list) else [rule]
            fine = all(isinstance(k, str) and k in {*_TYPES, "number", "integer"} for k in kinds)
        elif word in _NUMBERS:
            fine = isinstance(rule, int | float) and not isinstance(rule, bool)
        elif word == "pattern":
            try:
                fine = bool(_pattern(rule))
            except (re.error, TypeError):
                fine = False
        elif word in ("enum", "required", "anyOf"):
            fine = isinstance(rule, list)
            below += rule if fine and word == "anyOf" else []
        elif word == "properties":
            fine = isinstance(rule, dict)
            below += rule.values() if fine else []
        elif word in ("items", "additionalProperties"):
            fine = isinstance(rule, dict | bool)
            below.append(rule)
        else:
            fine = word in _NOTES
        if not fine:
            return word
    return next((word for part in below if (word := unsupported(part))), None)


@lru_cache(maxsize=1000)
def _pattern(text: str) -> re.Pattern:
    """A JSON schema pattern, in which ``$`` is the very end, also after a line break."""
    ends = re.sub(r"(\\.|\[(?:\\.|[^\]\\])*\])|\$", lambda m: m[1] or r"\Z", text, flags=re.DOTALL)
    return re.compile(ends, re.ASCII)


def _fits(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        whole = isinstance(value, int) or (isinstance(value, float) and value.is_integer())
        return isinstance(value, int | float) and not isinstance(value, bool) and (whole or kind == "number")
    return isinstance(value, _TYPES[kind])


def _out_of_bounds(value: object, schema: dict) -> str | None:
    """The keyword for a number, length or pattern that a value breaks, or None."""
    low, high, size = "minimum", "maximum", value
    if isinstance(value, str | list):
        low, high = ("minLength", "maxLength") if isinstance(value, str) else ("minItems", "maxItems")
        size = len(value)
    elif isinstance(value, bool) or not isinstance(value, int | float):
        return None
    elif "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]:
        return "exclusiveMinimum"
    elif "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]:
        return "exclusiveMaximum"
    if low in schema and size < schema[low]:
        return low
    if high in schema and size > schema[high]:
        return high
    broken = isinstance(value, str) and "pattern" in schema and not _pattern(schema["pattern"]).search(value)
    return "pattern" if broken else None


def violation(value: object, schema: dict | bool, path: str = "") -> str | None:
    """The first place where a JSON value breaks a schema, or None.  Only for
    schemas in which nothing is ``unsupported``."""
    if isinstance(schema, bool):
        return None if schema else f"{path or '/'}: not allowed"
    kind = schema.get("type")
    kinds = kind if isinstance(kind, list) else [kind]
    if kind is not None and not any(_fits(value, k) for k in kinds):
        return f"{path or '/'}: not {' or '.join(kinds)}"
    if word := _out_of_bounds(value, schema):
        return f"{path or '/'}: breaks {word}"
    if "anyOf" in schema and all(violation(value, s, path) for s in schema["anyOf"]):
        return f"{path or '/'}: breaks anyOf"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path or '/'}: not in enum"
    parts: list[tuple[str, object, dict | bool]] = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}/{name}: missing"
        others = schema.get("additionalProperties", True)
        if others is False and (more := sorted(value.keys() - known.keys())):
            return f"{path}/{more[0]}: unknown"
        parts = [(name, value[name], known.get(name, others)) for name in sorted(value)]
    elif isinstance(value, list) and "items" in schema:
        parts = [(str(i), item, schema["items"]) for i, item in enumerate(value)]
    return next((v for name, item, own in parts if (v := violation(item, own, f"{path}/{name}"))), None)


@lru_cache(maxsize=1000)
def _schema(text: str) -> tuple[dict | bool, str | None]:
    """A schema and its first unsupported keyword."""
    try:
        schema = json.loads(text)
        return schema, unsupported(schema)
    except (ValueError, RecursionError):
        return True, "an error"


def _refused(constant: str) -> None:
    raise ValueError(constant)


def _parsed(text: str) -> tuple[object, str | None]:
    """A JSON value, or the text itself and why it can't be one of a JSON line."""
    try:
        value = json.loads(text, parse_constant=_refused)
        _line({"arguments": value}).encode()
    except RecursionError:
        return text, "nested too deeply"
    except UnicodeEncodeError:
        return text, "half a surrogate pair"
    except ValueError:
        return text, "not JSON"
    return value, None


def _line(value: dict) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _formatted(row: dict) -> tuple[str, str]:
    """Status and canonical JSON of one linked call."""
    status = "ok" if row["has_result"] else "no result"
    arguments, wrong = _parsed("{}" if row["arguments"] is None else row["arguments"])
    schema, word = (True, None) if row["schema"] is None else _schema(row["schema"])
    if not (wrong or word):
        wrong = violation(arguments, schema)
    if wrong:
        status = f"invalid arguments: {wrong}"
    elif word:
        status = f"unchecked arguments: {word} in schema"
    if row["schema"] is None:
        status = "unknown tool"
    if row["cyclic"]:
        status = "cyclic"
    if not row["has_call"]:
        status = "no call"
    line = {"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]}
    return status, _line(line)


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls have to come before each call in its chain; null in circles.

    Each round doubles the distance that every call has looked back, so a chain of
    n calls takes log2(n) rounds.
    """
    ids = calls.select(*KEY)
    needed = ids.withColumnRenamed("call_id", "after").withColumn("known", F.lit(1))
    state = written(calls.join(needed, ["conv_id", "after"], "left").select(
        *KEY, F.when(F.col("known") == 1, F.col("after")).alias("up"),
        F.coalesce("known", F.lit(0)).cast("long").alias("depth")), "call-order")
    for _ in range(state.count().bit_length() + 1):
        open_ = state.where("up is not null")
        if not open_.take(1):
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"))
        state = written(open_.join(above, ["conv_id", "up"]).select(
            *KEY, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
            .unionByName(state.where("up is null")), "call-order")
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def linked(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unlinked result: ``conv_id``, ``depth``, ``call_id``,
    ``status`` and the JSON ``line``, ordered so that needed calls come first.

    ``calls`` has ``conv_id``, ``call_id``, ``after`` (the needed call or null),
    ``name`` and ``arguments`` (JSON text); ``results`` has ``conv_id``, ``call_id``
    and ``content``; ``tools`` has ``name`` and ``schema`` (JSON schema text).
    """
    def once(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
        keyed = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
        one = rows.where(keyed).groupBy(*KEY).agg(F.min(F.struct(*columns)).alias("row"))
        return one.select(*KEY, "row.*"), rows.where(~keyed).select(*KEY, *columns)

    named, nameless = once(calls, ["after", "name", "arguments"])
    answers, stray = once(results, ["content"])
    named = written(named, "calls")
    ordered = named.join(_depths(named), KEY).withColumn("cyclic", F.col("depth").isNull())
    nameless = nameless.withColumn("depth", F.lit(0).cast("long")).withColumn("cyclic", F.lit(False))
    both = (
        ordered.withColumn("has_call", F.lit(True))
        .join(answers.withColumn("has_result", F.lit(True)), KEY, "full")
        .unionByName(nameless.withColumn("has_call", F.lit(True)), allowMissingColumns=True)
        .unionByName(stray.withColumn("has_result", F.lit(True)), allowMissingColumns=True)
        .fillna(False, ["has_call", "has_result", "cyclic"]))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    fields = ["conv_id", "depth", "call_id", "name", "arguments", "content", "schema", "cyclic",
              "has_call", "has_result"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_formatted(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([s for s, _ in lines], pa.string()),
                 pa.array([x for _, x in lines], pa.string())],
                ["conv_id", "depth", "call_id", "status", "line"])

    kind = both.schema["conv_id"].dataType.simpleString()
    rows = both.join(schemas, "name", "left").select(*fields)
    return rows.mapInArrow(write, f"conv_id {kind}, depth bigint, call_id string, status string, line string"
                           ).orderBy("conv_id", F.asc_nulls_last("depth"), "call_id")
