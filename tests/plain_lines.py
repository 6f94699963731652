"""Pure Python line protocol reference implementation, used to verify the Spark version."""

import math
import re
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def writable_fields(point: dict) -> dict:
    """Return the point's writable fields by key, or an empty dict if the point is skipped."""
    fields = {}
    if point["measurement"] is not None and point["point_time"] is not None:
        for column in ("long_fields", "double_fields", "string_fields", "bool_fields"):
            for key, value in (point[column] or {}).items():
                if (
                    key
                    and value is not None
                    and (type(value) is not float or math.isfinite(value))
                ):
                    fields.setdefault(key, value)
    return fields


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def escape(text: str, special_chars: str) -> str:
    return "".join("\\" + c if c in special_chars else c for c in text).replace(
        "\n", "\\n"
    )


def series_key(point: dict) -> str:
    tags = sorted(
        (key, value) for key, value in (point["tags"] or {}).items() if key and value
    )
    pairs = [f"{escape(key, ', =')}={escape(value, ', =')}" for key, value in tags]
    return ",".join([escape(point["measurement"], ", "), *pairs])


def assert_line_encodes_point(line: str, point: dict) -> None:
    """Assert that ``line`` encodes ``point``, accepting any double format that round-trips."""
    patterns, doubles = [], []
    for key, value in sorted(writable_fields(point).items()):
        if type(value) is float:
            doubles.append(value)
            value_pattern = "([-+.0-9eE]+)"
        elif type(value) is str:
            value_pattern = re.escape(f'"{escape(value, '"\\')}"')
        else:
            value_pattern = str(value).lower() if type(value) is bool else f"{value}i"
        patterns.append(f"{re.escape(escape(key, ', ='))}={value_pattern}")
    millis = epoch_millis(point["point_time"])
    line_pattern = f"{re.escape(series_key(point))} {','.join(patterns)} {millis}"
    match = re.fullmatch(line_pattern, line)
    assert match, (line, point)
    assert list(map(float, match.groups())) == doubles


def parse_line(line: str) -> tuple[str, dict, dict, int] | None:
    """Parse a line into (measurement, tags, fields, epoch millis), or return None if malformed."""
    remaining = list(reversed(line))

    def consume(expected: str) -> bool:
        return bool(remaining) and remaining[-1] == expected and bool(remaining.pop())

    def read_until(delimiters: str, escapes: dict[str, str]) -> str:
        characters = []
        while remaining and remaining[-1] not in delimiters:
            character = remaining.pop()
            is_escape = character == "\\" and remaining and remaining[-1] in escapes
            characters.append(escapes[remaining.pop()] if is_escape else character)
        return "".join(characters)

    def require(result):
        if not result:
            raise ValueError
        return result

    def parse_name(delimiters: str = ", =") -> str:
        return require(read_until(delimiters, {c: c for c in ", ="}))

    def parse_field_value():
        if consume('"'):
            content = read_until('"', {'"': '"', "\\": "\\", "n": "\n"})
            require(consume('"'))
            return content
        token = read_until(", ", {})
        if re.fullmatch("-?[0-9]+i", token):
            require(-(2**63) <= int(token[:-1]) < 2**63)
            return int(token[:-1])
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", token):
            require(math.isfinite(float(token)))
            return float(token)
        require(token in ("true", "false"))
        return token == "true"

    def parse_pair(parse_value) -> tuple:
        key = parse_name()
        require(consume("="))
        return key, parse_value()

    try:
        measurement, tags = parse_name(", "), []
        while consume(","):
            tags.append(parse_pair(parse_name))
        require(consume(" "))
        fields = [parse_pair(parse_field_value)]
        while consume(","):
            fields.append(parse_pair(parse_field_value))
        millis = require(re.fullmatch(" ([0-9]{1,13})", "".join(reversed(remaining))))[
            1
        ]
    except ValueError:
        return None
    return measurement, dict(tags), dict(fields), int(millis)
