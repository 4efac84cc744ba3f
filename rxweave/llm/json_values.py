"""Strict parsing, canonical serialisation and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

# Deeper nesting is rejected so that recursing over a parsed value cannot overflow the stack.
MAX_DEPTH = 64

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema keyword that validates a single value to (applicable type, validator).
_KEYWORD_VALIDATORS: dict[str, tuple[str | None, Callable[[Any, Any], bool]]] = {
    "type": (
        None,
        lambda value, names: any(type(value) in _TYPES[n] for n in _as_list(names)),
    ),
    "enum": (None, lambda value, options: canonical(value) in map(canonical, options)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_APPLICATOR_KEYWORDS = {"properties", "additionalProperties", "items", "anyOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping[str, Any] | bool


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ``ValueError`` for malformed JSON and for input with no canonical form: duplicate keys,
    non-finite numbers, lone surrogates and nesting beyond :data:`MAX_DEPTH`.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_object,
            parse_float=_number,
            parse_constant=_number,
        )
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for child in children(parent)]):
            canonical(value).encode()
            return value
    raise ValueError("JSON is nested too deeply")


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def children(value: Any) -> list:
    """Return the direct child values of an object or array."""
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if a schema has a keyword or type :func:`iter_violations` can't enforce."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _APPLICATOR_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    unsupported |= set(_as_list(schema.get("type", []))) - _TYPES.keys()
    if unsupported:
        raise ValueError(f"Unsupported in a schema: {', '.join(sorted(unsupported))}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Schema, is_exempt: Callable[[Any], bool], path: str = "$"
) -> Iterator[str]:
    """Yield ``"path keyword"`` for each schema violation.

    Values that satisfy ``is_exempt`` skip validation, unless their schema is ``False``.
    """
    if schema is False:
        yield f"{path} forbidden"
    if isinstance(schema, bool) or is_exempt(value):
        return
    for keyword, (json_type, validator) in _KEYWORD_VALIDATORS.items():
        applies = keyword in schema and (
            json_type is None or type(value) in _TYPES[json_type]
        )
        if applies and not validator(value, schema[keyword]):
            yield f"{path} {keyword}"
    options = schema.get("anyOf", [True])
    if all(any(iter_violations(value, option, is_exempt)) for option in options):
        yield f"{path} anyOf"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_exempt, f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[key], subschema, is_exempt, f"{path}.{key}"
            )


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a key")
    return members


def _number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
