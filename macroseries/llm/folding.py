"""Text normalization that reverses common word obfuscation techniques."""

import re
import unicodedata

# Maps lowercase Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
HOMOGLYPHS = {
    **dict(zip("авеіјкмнорсѕтух", "abeijkmhopcstyx", strict=True)),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmnoptux", strict=True)),
}
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_LEETSPEAK_PATTERN = re.compile(r"[0134578@$!]+")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            replacement = None
        elif category[0] in "LMN" or code_point in LEETSPEAK_TABLE:
            replacement = HOMOGLYPHS.get(character, character)
        else:
            replacement = " "
        self[code_point] = replacement
        return replacement


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Split a text into normalized lowercase words.

    Compatibility forms and homoglyphs are normalized and invisible characters removed. Leetspeak
    digits are only decoded next to a letter, and symbols before one, so numbers and trailing
    punctuation are not read as letters. Accents are preserved because they distinguish words.
    """
    normalized = (
        unicodedata.normalize("NFKC", text).lower().translate(_TRANSLATION_TABLE)
    )
    return _LEETSPEAK_PATTERN.sub(_replace_leetspeak, normalized).split()


def _replace_leetspeak(match: re.Match) -> str:
    matched, text = match[0], match.string
    start, end = match.span()
    if text[end : end + 1].isalpha():
        return matched.translate(LEETSPEAK_TABLE)
    digits = matched.rstrip("@$!")
    return (
        digits.translate(LEETSPEAK_TABLE)
        if text[start - 1 : start].isalpha()
        else digits
    )
