"""Normalization of names and birth dates into match keys that tolerate common data entry errors."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName, as_column
from lapledger.functions.parsing import present

# ASCII transliterations of the Russian alphabet and of Latin letters with no NFD decomposition.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_ROMANIZED = (
    "a,b,v,g,d,e,e,zh,z,i,i,k,l,m,n,o,p,r,s,t,u,f,h,c,ch,sh,shch,,y,,e,yu,ya".split(",")
)
_SPECIAL_LATIN = {
    "ß": "ss",
    "æ": "ae",
    "ð": "d",
    "ø": "o",
    "þ": "th",
    "ł": "l",
    "œ": "oe",
}

_NICKNAME_PATTERN = r'"[^"]*"|\([^)]*\)'
_PARTICLES_PATTERN = r"\A\s*(?:(?:da|de|del|der|di|du|la|le|van|von)\s+)+"
_SUFFIX_PATTERN = r"(?<=\p{L}|\p{M})[,\s]+(?:[js]r|ii|iii)\.?\s*\z"
_SECOND_SURNAME_PATTERN = r"(?<=\p{L}|\p{M})[,-].*"
_PATRONYMIC_SUFFIX_PATTERN = r"(?<=..)s?s[eo]n\z"


def _build_transliteration_map() -> dict[str, str]:
    accented = (chr(code_point) for code_point in range(0xE0, 0x250))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in accented
    }
    unaccented = {
        letter: base for letter, base in base_letters.items() if "a" <= base <= "z"
    }
    return {
        **unaccented,
        **_SPECIAL_LATIN,
        **dict(zip(_CYRILLIC, _ROMANIZED, strict=True)),
    }


def normalize_letters(text: Column) -> Column:
    """Strip accents, transliterate Cyrillic and remove non-letters. Expects lowercase input."""
    char_map = {}
    for letter, replacement in _build_transliteration_map().items():
        if len(replacement) == 1:
            char_map[letter] = replacement
        else:
            text = F.replace(text, F.lit(letter), F.lit(replacement))
    text = F.translate(text, "".join(char_map), "".join(char_map.values()))
    return F.regexp_replace(text, r"\P{L}+", "")


def normalize_name(forename: ColumnOrName, surname: ColumnOrName) -> Column:
    """Normalize a name, removing nicknames, particles, and generational or patronymic suffixes.

    Returns null if either the forename or the surname is missing.
    """
    given_name = normalize_letters(
        F.regexp_replace(F.lower(present(forename)), _NICKNAME_PATTERN, "")
    )
    family_name = F.lower(present(surname))
    family_name = normalize_letters(
        F.regexp_replace(family_name, f"{_PARTICLES_PATTERN}|{_SUFFIX_PATTERN}", "")
    )
    full_name = F.concat(
        given_name,
        F.lit(" "),
        F.regexp_replace(family_name, _PATRONYMIC_SUFFIX_PATTERN, ""),
    )
    return F.regexp_substr(full_name, F.lit("^.+ .+"))


def extract_first_surname(surname: ColumnOrName) -> Column:
    """Return the first part of a hyphenated or comma-separated surname."""
    return F.regexp_replace(surname, _SECOND_SURNAME_PATTERN, "")


def normalize_birth_date(dob: ColumnOrName) -> Column:
    """Encode a yyyy-MM-dd or dd/MM/yyyy date as an integer key that tolerates common errors.

    The key is the year within its century, then min(day, month) and max(day, month), two digits
    each. Invalid dates such as 30 February still get a key; placeholders return null.
    """
    iso = F.regexp_replace(F.trim(dob), r"\A(\d\d)[./](\d\d)[./](\d{4})\z", "$3-$2-$1")
    year, month, day = (
        F.regexp_extract(iso, r"\A\d\d(\d\d)-(\d\d)-(\d\d)\z", group).try_cast("int")
        for group in (1, 2, 3)
    )
    smaller = F.least(month, day)
    larger = F.greatest(month, day)
    return F.when(smaller > 0, year * 10_000 + smaller * 100 + larger)


def birth_year(birth_key: ColumnOrName) -> Column:
    """Extract the two-digit year from a ``normalize_birth_date`` key."""
    return F.floor(as_column(birth_key) / 10_000)


def is_valid_birth_key(birth_key: ColumnOrName) -> Column:
    """Return true where a ``normalize_birth_date`` key represents a valid calendar date."""
    key = as_column(birth_key)
    date_str = F.concat_ws(
        "-", 2000 + birth_year(key), F.floor(key / 100) % 100, key % 100
    )
    return date_str.try_cast("date").isNotNull()
