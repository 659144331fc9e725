"""Test data generators that build synthetic words and documents from syllables."""

from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly",
    "de": "sch ei ung ch ge ver keit lich au ü ä tz",
    "es": "ci ón as os que ado ll ñ ra mi ez rr",
    "fr": "é è eau oi ai ment eux ou tre ç elle ê",
}


def words(count: int, seed: object, lang: str = "en") -> list[str]:
    """Generate random words of one to three syllables."""
    rng = Random(f"{seed}")
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(count: int, seed: object, lang: str = "en") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(count, seed, lang))


def junk(count: int, seed: int) -> str:
    """Generate deliberately low-quality text: symbol-heavy, all caps, pipe-delimited or repetitive."""
    clean_words = words(count, seed)
    return [
        " ".join(word + "#$%"[i % 3] * 3 for i, word in enumerate(clean_words)),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(clean_words),
        " ".join(word for word in clean_words[: count // 5] for _ in range(5)),
    ][seed % 4]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blanks, special characters, very long text, duplicate rows and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, random_text(120, "no id")),
        (None, None),
        (4, "One"),
        (5, "İ\x00 ß\u00a0音\u2028🎻 \x1c É"),
        (6, random_text(30_000, "long")),
        *[(7, random_text(120, "repeated"))] * 3,
        (7, random_text(120, "same id")),
    ]
