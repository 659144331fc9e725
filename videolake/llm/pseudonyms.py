"""Replace PII with keyed, format-preserving pseudonyms.

For a given key, the mapping is one-to-one and deterministic across documents and runs. It needs no lookup table,
so nothing is shuffled or persisted.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from videolake.llm.feistel import FeistelCipher
from videolake.llm.personal_data import PII_KINDS
from videolake.llm.rows import pack_row_struct
from videolake.llm.tasks import apply_text_udf

# PII values never span lines, and every line that contains one matches this pattern.
_PII_PREFILTER = re.compile(r"[0-9@=:_-]|AKIA|ASIA")

_RESULT_SCHEMA = (
    "struct<text: binary, spans: array<struct<start: int, end: int, kind: string>>>"
)


def pseudonymize(docs: DataFrame, key: bytes, with_spans: bool = True) -> DataFrame:
    """Replace PII in each `text` and optionally add `pii_spans`, overwriting any column with that name.

    Valid card numbers, IBANs, social security numbers, IPv4 addresses, dates from 1900 to 2099 and phone numbers
    are replaced with valid pseudonyms, as are email addresses and access keys. Each span has `start` and `end`
    character offsets and a `kind`. Texts are scanned in full and their length is preserved. Null text stays null
    with no spans. All rows and other columns are preserved.
    """
    return _apply_cipher(docs, FeistelCipher(key), with_spans)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _apply_cipher(docs, FeistelCipher(key, backwards=True), with_spans=False)


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the text with valid PII values replaced, and their (start, end, kind) spans sorted by position."""
    parts, spans, cursor = [], [], 0
    for line_offset, line in _iter_candidate_lines(text):
        for start, kind, replacement in sorted(_iter_replacements(line, cipher)):
            parts += [text[cursor : line_offset + start], replacement]
            cursor = line_offset + start + len(replacement)
            spans.append((line_offset + start, cursor, kind))
    return "".join([*parts, text[cursor:]]), spans


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    line_offset = 0
    for line in text.split("\n"):
        if _PII_PREFILTER.search(line):
            yield line_offset, line
        line_offset += len(line) + 1


def _iter_replacements(
    line: str, cipher: FeistelCipher
) -> Iterator[tuple[int, str, str]]:
    replaced_mask = bytearray(len(line))
    for kind in PII_KINDS:
        pos = 0
        while match := kind.pattern.search(line, pos):
            start, end = match.span(1)
            replacement = (
                None
                if any(replaced_mask[start:end])
                else kind.replace(match[1], cipher)
            )
            # A valid value may begin inside an invalid match.
            pos = match.end() if replacement else match.start() + 1
            if replacement:
                replaced_mask[start:end] = b"\1" * len(replacement)
                yield start, kind.name, replacement


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, with_spans: bool
) -> DataFrame:
    def transform_text(data: bytes) -> tuple[bytes | None, list]:
        text, spans = replace_pii(data.decode(errors="surrogateescape"), cipher)
        return text.encode(errors="surrogateescape") if spans else None, spans

    span_columns = ("pii_spans",) if with_spans else ()
    transformed = pack_row_struct(
        docs, {"changes": apply_text_udf(transform_text, _RESULT_SCHEMA)}, span_columns
    )
    updated_row = col("row").withField(
        "text", coalesce(col("changes.text").cast("string"), "row.text")
    )
    return transformed.withColumn("row", updated_row).select(
        "row.*", *map(col("changes.spans").alias, span_columns)
    )
