"""Hash keys and hashdiffs, computed as the lowercase hex MD5 of UTF-8 strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, md5


def hash_key(*business_keys: str) -> Column:
    """Hash a single business key or, for a link, the concatenated hashes of several keys."""
    hashes = [md5(col(key).cast("string")) for key in business_keys]
    return hashes[0] if len(hashes) == 1 else md5(concat(*hashes))


def hash_diff(
    columns: Sequence[str], *, null_as_empty: bool, separator: str = ""
) -> Column:
    """Hash the concatenated string values of the tracked columns for change detection.

    Unless `null_as_empty` is set, any null makes the hash null. Without a separator, ("ab", "c") and
    ("a", "bc") collide. The existing satellites are defined that way; new ones should pass a separator.
    """
    parts = []
    for name in columns:
        if parts and separator:
            parts.append(lit(separator))
        text = col(name).cast("string")
        parts.append(coalesce(text, lit("")) if null_as_empty else text)
    return md5(concat(*parts))
