"""Expressions for extracting words and health themes from page text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that assign a page to each of the programme's content themes.
THEME_WORDS = {
    "nutrition": ("nutrition", "diet"),
    "movement": ("exercise", "cardio"),
    "sleep": ("sleep",),
    "stress": ("stress", "mindfulness", "meditation"),
    "diabetes": ("diabetes", "glucose", "insulin"),
    "heart": ("heart", "hypertension", "cholesterol"),
}


def page_text() -> Column:
    """Concatenate a visit's title and description, skipping nulls."""
    return F.concat_ws(" ", "title", "description")


def extract_words(text: Column | str) -> Column:
    """Extract the distinct alphanumeric words from text, lowercasing ASCII letters only."""
    return F.array_distinct(
        F.regexp_extract_all(_ascii_lower(text), F.lit(r"([\p{L}\p{N}]+)"))
    )


def extract_themes(text: Column) -> Column:
    """Extract the distinct themes whose keywords match whole ASCII words, ignoring case."""
    themes = {word: theme for theme, words in THEME_WORDS.items() for word in words}
    pattern = f"(?i)(?<![a-z])({'|'.join(themes)})(?![a-z])"
    theme_map = F.map_from_arrays(F.lit(list(themes)), F.lit(list(themes.values())))
    matches = F.regexp_extract_all(text, F.lit(pattern))
    return F.array_distinct(
        F.transform(matches, lambda word: theme_map[_ascii_lower(word)])
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
