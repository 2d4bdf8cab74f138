"""Tag paths, wildcard patterns and file names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_BACKSLASH = "\\"
_NAME_BYTES = 64
_STEM_BYTES = 176
_MAX_CHARACTER_BYTES = 4


def lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry]), key
    )


def qualified_path(server: Column | str, tag: Column | str) -> Column:
    r"""Build the path ``\\server\tag``, replacing forward slashes with backslashes."""
    return normalize_slashes(
        F.concat(F.lit(2 * _BACKSLASH), server_prefixed(server, tag))
    )


def normalize_slashes(path: Column | str) -> Column:
    """Replace every forward slash in a path with a backslash."""
    return F.translate(path, "/", _BACKSLASH)


def server_prefixed(server: Column | str, tag: Column | str) -> Column:
    r"""Build ``server\tag``, the display name used when tags come from multiple servers."""
    return F.concat(server, F.lit(_BACKSLASH), tag)


def leaf_name(path: Column | str) -> Column:
    """Return the part of a path after its last backslash."""
    return F.substring_index(path, _BACKSLASH, -1)


def split_qualified_path(path: Column | str) -> tuple[Column, Column]:
    r"""Split ``\\server\tag`` into server and tag; both are empty strings if the path does not match."""
    pattern = r"(?s)\A\\\\([^\\]+)\\(.+)\z"
    return F.regexp_extract(path, pattern, 1), F.regexp_extract(path, pattern, 2)


def wildcard_to_like(pattern: Column | str) -> Column:
    """Convert a pattern whose only wildcard is ``*`` to an escaped SQL LIKE pattern."""
    return F.translate(F.regexp_replace(pattern, r"([\\%_])", r"\\$1"), "*", "%")


def short_name(name: Column) -> Column:
    """Truncate a user-entered name so that two names, a number and a timestamp fit in a file name."""
    prefix = F.left(name, F.lit(_NAME_BYTES))
    safe_prefix = F.left(name, F.lit(_NAME_BYTES // _MAX_CHARACTER_BYTES))
    return F.when(F.octet_length(prefix) <= _NAME_BYTES, prefix).otherwise(safe_prefix)


def safe_file_name(stem: Column | str, key: Column) -> Column:
    """Build a portable, deterministic file name that is unique per ``key`` struct.

    Stems come from user-entered plant names, so they can contain slashes and can collide. The stem is
    only for readability; a hash of the key provides uniqueness. Long stems are truncated in the
    middle to preserve the trailing number and timestamp.
    """
    sanitized = F.regexp_replace(stem, r"\A[._ ]|[^\p{L}\p{N} _.()&,+-]", "-")
    chars_per_side = F.lit(_STEM_BYTES // _MAX_CHARACTER_BYTES // 2)
    truncated = F.concat(
        F.left(sanitized, chars_per_side),
        F.lit("-"),
        F.right(sanitized, chars_per_side),
    )
    safe_stem = F.when(F.octet_length(sanitized) <= _STEM_BYTES, sanitized).otherwise(
        truncated
    )
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyyMMddHHmmssSSSSSS"}
    digest = F.substring(F.sha2(F.to_json(key, json_options), 256), 1, 16)
    return F.concat(safe_stem, F.lit("_"), digest)
