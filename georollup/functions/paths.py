"""Navigation paths such as ``/7/1204/5531/``: place ids from the root down to the place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    size,
    sort_array,
    split,
    try_element_at,
    when,
)

SEPARATOR = "/"

# Slash-separated integers, each with an optional sign and surrounding spaces. The quantifiers are
# possessive so that a path of any length is matched without backtracking.
_VALID_PATH_PATTERN = r"\A/*+(?: *+[+-]?[0-9]++ *+(?:/++|\z))*+\z"


def try_path_ids(path: Column) -> Column:
    """Parse a path into ids, or return null if it is null or a segment is not a 64-bit integer."""
    ids = array_remove(split(path, SEPARATOR), "").try_cast("array<bigint>")
    # A segment that overflows is cast to null, and nulls sort first.
    all_ids_valid = (size(ids) == 0) | get(sort_array(ids), 0).isNotNull()
    return when(all_ids_valid & path.rlike(_VALID_PATH_PATTERN), ids)


def parse_path_ids(path: Column) -> Column:
    """Parse a path into ids. Fail on a null or malformed path to avoid silently dropping hotels."""
    message = concat(lit("unreadable navigation path: "), coalesce(path, lit("null")))
    return coalesce(try_path_ids(path), raise_error(message))


def ancestor_chain(ids: Column, place_id: Column) -> Column:
    """Truncate ``ids`` after the first ``place_id``. Return null if that id is null or absent."""
    position = array_position(ids, place_id).cast("int")
    return when(position > 0, F.slice(ids, 1, position))


def ancestor_chain_with_fallback(ids: Column, place_id: Column) -> Column:
    """Return the ancestor chain, treating a path without ``place_id`` as the parent's path."""
    return coalesce(ancestor_chain(ids, place_id), array_append(ids, place_id))


def get_root_id(chain: Column | str) -> Column:
    return get(chain, 0)


def get_parent_id(chain: Column | str) -> Column:
    """Return the second-to-last id in the chain, or null for a root."""
    return try_element_at(chain, lit(-2))


def format_path(ids: Column) -> Column:
    """Format ids as a canonical path: a leading slash, then each id followed by a slash."""
    padding = array(lit(""))
    return array_join(concat(padding, ids.cast("array<string>"), padding), SEPARATOR)
