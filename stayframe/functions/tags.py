"""Functions for tag arrays. A null array means unknown, and every function propagates it."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, exists, lower, sort_array, transform


def normalize_tags(tags: Column | str) -> Column:
    """Lowercase, deduplicate and sort the tags so that equal sets compare equal."""
    return sort_array(array_distinct(transform(tags, lower)))


def has_tag(tags: Column | str, tag: str) -> Column:
    """Check whether any element of ``tags`` equals ``tag``, ignoring case."""
    return exists(tags, lambda item: lower(item) == tag.lower())
