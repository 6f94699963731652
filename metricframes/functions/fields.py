"""Column expressions over the four typed field maps of a point."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricframes.functions.values import finite, is_finite, value_columns
from metricframes.model import FIELD_MAPS, FIELD_TYPES


def empty_field_map(field_type: str) -> Column:
    """Return an empty field map of the given type."""
    return F.expr(f"cast(map() as map<string, {FIELD_TYPES[field_type]}>)")


def field_map(field_type: str) -> Column:
    """Return a point's field map of the given type, or an empty map if it is null."""
    return F.coalesce(f"{field_type}_fields", empty_field_map(field_type))


def non_null_fields(field_type: str) -> Column:
    """Filter a field map to the entries with a non-empty key and a non-null value."""
    return F.map_filter(
        field_map(field_type), lambda key, value: (key != "") & value.isNotNull()
    )


def writable_fields() -> dict[str, Column]:
    """Return the four maps, keyed by column name, filtered to fields a time-series store accepts.

    A field needs a non-empty key and a finite, non-null value. A key that is writable in several
    maps is deduplicated by type precedence: long, double, string, then bool.
    """
    types = list(FIELD_TYPES)
    return {
        f"{field_type}_fields": _filter_writable_fields(field_type, types[:position])
        for position, field_type in enumerate(types)
    }


def _filter_writable_fields(
    field_type: str, higher_priority_types: list[str]
) -> Column:
    def is_writable(key: Column, value: Column) -> Column:
        no_conflicts = [
            _sanitise_value(t, F.col(f"{t}_fields")[key]).isNull()
            for t in higher_priority_types
        ]
        return all_of(
            [key != "", _sanitise_value(field_type, value).isNotNull(), *no_conflicts]
        )

    return F.map_filter(field_map(field_type), is_writable)


def _sanitise_value(field_type: str, value: Column) -> Column:
    return finite(value) if field_type == "double" else value


def has_writable_field() -> Column:
    """Check whether ``writable_fields`` would keep at least one of a point's fields."""

    def has_writable_entry(field_type: str) -> Column:
        return F.exists(
            F.map_entries(f"{field_type}_fields"),
            lambda entry: (entry["key"] != "")
            & _sanitise_value(field_type, entry["value"]).isNotNull(),
        )

    return any_of(map(has_writable_entry, FIELD_TYPES))


def has_non_finite_field() -> Column:
    """Check whether any double field with a non-empty key is NaN or infinite."""
    return F.exists(
        F.map_entries("double_fields"),
        lambda entry: (entry["key"] != "") & ~is_finite(entry["value"]),
    )


def sorted_tags() -> Column:
    """Return the tag entries with a non-empty key and value, sorted in code point order."""
    return F.expr(
        "sort_array(filter(map_entries(tags), tag -> tag.key != '' and tag.value != ''))"
    )


def field_count() -> Column:
    """Count the entries across the four field maps. All four must be non-null."""
    return F.expr(" + ".join(f"size({name})" for name in FIELD_MAPS))


def has_fields() -> Column:
    """Check whether any of the four field maps has an entry."""
    return F.expr(" or ".join(f"size({name}) > 0" for name in FIELD_MAPS))


def field_entries() -> Column:
    """Return all fields as an array of structs with ``field_key`` and the four value columns."""

    def build_entries(field_type: str) -> Column:
        return F.transform(
            F.map_entries(field_map(field_type)),
            lambda entry: F.struct(
                entry["key"].alias("field_key"),
                *value_columns(field_type, entry["value"]),
            ),
        )

    return F.concat(*map(build_entries, FIELD_TYPES))


def field_maps(entries_col: str) -> list[Column]:
    """Build the four field maps from an array column with the ``field_entries`` schema."""
    return [
        F.expr(
            f"map_from_entries(transform(filter({entries_col}, e -> e.value_{field_type} is not null),"
            f" e -> struct(e.field_key, e.value_{field_type}))) as {field_type}_fields"
        )
        for field_type in FIELD_TYPES
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)
