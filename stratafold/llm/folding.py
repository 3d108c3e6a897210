"""Normalisation of obfuscated text: homoglyphs, accents, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic, Greek and small capital homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "авеѕіјкмнорстухһԁԛԝ" "αβεζηικμνορτυχω" "ᴀʙᴄᴅᴇɢʜɪᴊᴋʟᴍɴᴏᴘʀᴛᴜᴠᴡʏᴢ" "ıɡłøđ",
        "abesijkmhopctyxhdqw" "abeznikmvoptuxw" "abcdeghijklmnoprtuvwyz" "iglod",
        strict=True,
    )
)

# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_UPPERCASE_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y"}

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("013456789@$!|", "oieasgtbgasii")

_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        self[code] = "".join(map(self._plain, unicodedata.normalize("NFKD", chr(code))))
        return self[code]

    @staticmethod
    def _plain(char: str) -> str:
        if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        if not char.isalnum():
            return char if _LEETSPEAK_PATTERN.match(char) else " "
        lower = _UPPERCASE_HOMOGLYPHS.get(char) or char.casefold()
        return "".join(_HOMOGLYPHS.get(letter, letter) for letter in lower)


_FOLDING_TABLE = _LazyFoldingTable()


def folded_words(text: str | None) -> list[str]:
    """Split text into normalised lowercase words: ``1d10t`` and ``ÍDІОT`` become ``idiot``."""
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, (text or "").translate(_FOLDING_TABLE)
    ).split()


def get_spelling_variants(term: str) -> set[str]:
    """Return the spellings of a folded term, given that a "1" used for "l" folds to "i"."""
    return {term, term.replace("l", "i")}


def _decode_leetspeak(signs: re.Match[str]) -> str:
    """Decode digits and symbols within words; elsewhere keep digits and blank out symbols."""
    follows_letter = signs.string[signs.start() - 1 : signs.start()].isalpha()
    precedes_letter = signs.string[signs.end() : signs.end() + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return re.sub(r"\D", " ", signs[0])
    leet_chars = signs[0] if follows_letter else signs[0].lstrip("!|")
    if not precedes_letter:
        leet_chars = leet_chars.partition("$$$")[0].rstrip("!|")
    return leet_chars.translate(_LEETSPEAK_TABLE)
