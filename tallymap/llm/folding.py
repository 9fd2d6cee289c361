"""Normalise obfuscated spellings used to evade word filters."""

from __future__ import annotations

import re
import unicodedata

# Latin letters mapped to their Cyrillic, Greek and phonetic homoglyphs (in upper or lower case).
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Letters mapped to the digits and symbols that replace them in leetspeak.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# Soft hyphen, strike-through marks, zero-width spaces and joiners, and the byte order mark.
INVISIBLE_CHARS = "\u00ad\u0335\u0336\u0337\u0338\u200b\u200c\u200d\u2060\ufeff"

_HOMOGLYPH_TO_ASCII = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TO_ASCII |= dict.fromkeys(INVISIBLE_CHARS, "")
_LEET_TO_ASCII = {
    ord(symbol): letter
    for letter, symbols in LEET_SUBSTITUTIONS.items()
    for symbol in symbols
}
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_ASCII)}]")
_LEET_PATTERN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS.values())}]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def folded_words(text: str) -> list[str]:
    """Split text into case-folded words, normalising homoglyphs and leetspeak.

    Accents are preserved because they distinguish real words. Digits and symbols are decoded only
    when adjacent to a letter, so numbers and punctuation are not mistaken for leetspeak.
    """
    text = unicodedata.normalize("NFKC", text).casefold()
    text = _HOMOGLYPH_PATTERN.sub(lambda found: _HOMOGLYPH_TO_ASCII[found[0]], text)
    return _WORD_PATTERN.findall(_LEET_PATTERN.sub(_decode_leet, text))


def folded_phrase(phrase: str) -> str:
    """Return the phrase's normalised words joined by single spaces."""
    return " ".join(folded_words(phrase))


def _decode_leet(found: re.Match) -> str:
    symbols, text, (start, end) = found[0], found.string, found.span()
    if text[end : end + 1].isalpha():
        leet_chars = symbols
    elif text[start - 1 : start].isalpha():
        leet_chars = symbols.rstrip("!")
    else:
        return symbols
    is_repetition = (
        len(leet_chars) > 2 and len(set(leet_chars)) == 1 or "!!" in leet_chars
    )
    return (
        symbols
        if is_repetition
        else leet_chars.translate(_LEET_TO_ASCII) + symbols[len(leet_chars) :]
    )
