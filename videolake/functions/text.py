"""Column expressions for normalizing languages and tags, tokenizing titles and extracting links."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

# Warehouse language codes. The fallback is the string "None", not null.
LANGUAGE_CODES = {"en": "EN"}
OTHER_LANGUAGE = "None"

WATCH_URL = "https://video.example/watch/"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching the behavior of a CSV round trip."""
    return when(text != "", text)


def recode_language(
    language: Column,
    codes: Mapping[str, str] = LANGUAGE_CODES,
    other: str = OTHER_LANGUAGE,
) -> Column:
    """Map languages through `codes` by exact match. Unmatched values, including null, become `other`."""
    return coalesce(
        *(when(language == source, target) for source, target in codes.items()),
        lit(other)
    )


def base_language(language: Column) -> Column:
    """Return the trimmed, lowercase language code without its region, e.g. ` en_GB` becomes `en`."""
    return split(lower(trim(language)), "[-_]")[0]


def title_terms(title: Column) -> Column:
    """Tokenize a title into distinct lowercase terms (runs of Unicode letters, marks and digits)."""
    return array_distinct(
        regexp_extract_all(lower(title), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )


def video_terms(title: Column, tags: Column) -> Column:
    """Return the distinct terms in a video's title and tags, or an empty array if it has neither."""
    return title_terms(concat_ws(" ", title, tags))


def clean_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty values."""
    cleaned = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def linked_ids(description: Column, watch_url: str = WATCH_URL) -> Column:
    """Extract the distinct video IDs linked from a description."""
    # The lookahead does not consume the ID, so consecutive links with no separator still match.
    link_pattern = re.escape(watch_url) + "(?=([A-Za-z0-9_-]+))"
    return array_distinct(regexp_extract_all(description, lit(link_pattern), 1))
