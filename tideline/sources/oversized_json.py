"""Fallback parser for valid JSON that exceeds the JVM parser's length or nesting limits."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<word>true|false|null)
      | (?P<mark>[\[\]{}:,]|\Z))""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = {"string", "number", "word", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

# Maximum length of a 64-bit integer in characters, including the sign.
_MAX_INTEGER_LENGTH = 20


def extract_json_fields(payload: str, field_names: Collection[str]) -> str | None:
    """Return the top-level ``field_names`` as JSON, or None if ``payload`` is not a valid object.

    Strings and numbers are preserved, with overlong numbers as doubles. Other values become null.
    """
    fields = {}
    bracket_stack = []
    expected = {"{"}
    pos = 0
    while token := _TOKEN_PATTERN.match(payload, pos):
        text, pos = token[token.lastgroup], token.end()
        token_type = text if token.lastgroup == "mark" else token.lastgroup
        if token_type == "string" and "name" in expected:
            name, expected = json.loads(text), {":"}
            continue
        if token_type not in expected:
            break
        if (
            token_type in _VALUE_START_TOKENS
            and len(bracket_stack) == 1
            and name in field_names
        ):
            fields[name] = _parse_scalar(token_type, text)
        if token_type == "":
            return json.dumps(fields)
        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
            expected = (
                {"name", "}"} if token_type == "{" else _VALUE_START_TOKENS | {"]"}
            )
        elif token_type in (":", ","):
            expected = (
                {"name"}
                if (token_type, bracket_stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else {""}
    return None


def _parse_scalar(token_type: str, text: str) -> str | float | None:
    if token_type == "string":
        return json.loads(text)
    if token_type == "number" and math.isfinite(float(text)):
        return json.loads(text) if len(text) <= _MAX_INTEGER_LENGTH else float(text)
    return None
