"""App names: encoded tags from file names, and display names for reports.

An app is named after its export file: the last path segment as a file URI writes it (space as
``%20``, ``%`` as ``%25``, other characters kept), with every ``.csv`` removed anywhere in the
name. The encoded tag is the key used by every job; reports decode it for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file extension removed from tags; the match is unanchored, so every occurrence goes.
CSV_SUFFIX = r"\.csv"
# The Unicode replacement character a lenient decoder substitutes for invalid UTF-8.
REPLACEMENT_CHAR = "�"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_from_path(path) -> Column:
    """Tag from a file path or URI that is already encoded (as ``_metadata.file_path`` is)."""
    last = F.element_at(F.split(_col(path), "/"), -1)
    return F.regexp_replace(last, CSV_SUFFIX, "")


def tag_from_file_name(name) -> Column:
    """Tag from a raw file name, encoding ``%`` and space the way a file URI does."""
    encoded = F.replace(F.replace(_col(name), F.lit("%"), F.lit("%25")), F.lit(" "), F.lit("%20"))
    return tag_from_path(encoded)


def decode_name(tag) -> Column:
    """Percent-decode a tag; ``+`` stays ``+``. Malformed escapes or bytes leave it unchanged."""
    t = _col(tag)
    plus_kept = F.replace(t, F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(plus_kept)
    # The replacement character marks bytes that are not UTF-8, unless the tag itself holds it.
    others = F.regexp_replace(plus_kept, f"(?i)%EF%BF%BD|{REPLACEMENT_CHAR}", "")
    bad_bytes = F.try_url_decode(others).contains(REPLACEMENT_CHAR)
    return F.when(decoded.isNull() | bad_bytes, t).otherwise(decoded)
