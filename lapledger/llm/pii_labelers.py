"""PII kind definitions and the labeling functions that vote on candidate spans.

Patterns use possessive quantifiers and only match from the start of a run of their characters.
This keeps matching linear in time and avoids stack overflows, even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.llm.expressions import total

# Common given names and surnames in several languages.
_GIVEN_NAMES = """
ahmed aisha alejandro alex alexander ali alice amanda ana andrea andreas andrew anna anne antonio
barbara ben brian camille carlos carmen catherine charles chloe christian christine christopher
claire claudia daniel david diego elena elizabeth emily emma eric fatima francisco françois george
giulia hannah hans helen hiroshi isabel isabelle ivan jacques james jan jane javier jean jennifer
jessica joao john jorge jose joseph josé juan julia julie jürgen karen katrin kevin klaus laura
linda lisa louis lucas lucía luis manuel marco margaret maria marie mark marta martin mary maría
matthew mehmet michael michel miguel mohammed monika nathalie nicolas olga olivia omar pablo
patricia paul pedro peter petra philippe pierre priya rahul richard robert sabine sandra sarah sofia
sophie stefan steven susan thomas ursula wei william wolfgang yuki
"""
_SURNAMES = """
anderson becker bernard brown chen clark davis doe dubois durand fernandez fernández fischer garcia
garcía gonzalez gonzález harris hernandez hoffmann ivanov jackson johnson jones khan kim kowalski
kumar laurent lee lefebvre leroy lewis li lopez lópez martin martinez martínez meyer miller moore
moreau müller nguyen patel perez petit pérez robinson rodriguez rodríguez rossi sanchez santos sato
schmidt schneider schulz silva singh smith suzuki sánchez taylor thompson wagner walker wang weber
williams wilson yilmaz zhang
"""

# Words that mark a capitalised phrase as an institution, place or title, plus placeholder values.
_NON_PERSON_WORDS = """
agency airport association bank changeme church city college commons company corporation council
department dummy foundation general hospital hotel institute international library licence license
museum national noreply null park placeholder public redacted republic school software university
"""

# Context words indicating that the following value identifies an object rather than a person.
_NON_PII_CUES = """
version build release section chapter isbn issn doi order invoice serial sku tracking
"""

_SECRET_NAME_PATTERN = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive"


def _regex_alternation(words: str) -> str:
    return "|".join(words.split())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _is_ipv4_address(value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.try_cast("int"))
    return F.forall(octets, lambda octet: octet.isNotNull() & (octet <= 255))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    return (
        total(F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit))
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the matches of ``pattern`` that pass ``plausible``. The pattern only runs if the
    ``gate`` prefilter matches the text stripped down to ``PREFILTER_CHARS``. If the kind is
    ``certain``, a candidate that passes the optional ``check`` is PII regardless of the votes. The
    labelers use the ``usual_form`` regex, the ``gazetteers`` and the left-context ``cues``.
    """

    name: str
    pattern: str
    gate: str = ""
    certain: bool = False
    plausible: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None
    usual_form: str = ""
    gazetteers: tuple[str, str] = ("", "")
    cues: str = ""


PREFILTER_CHARS = "0123456789@+=:_I-"
"""Characters retained from the text for matching the ``PiiKind.gate`` prefilters."""

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="@",
        certain=True,
        usual_form=r"[A-Za-z0-9].*\.[A-Za-z]{2,}",
        gazetteers=("gmail gmx hotmail icloud mail outlook proton yahoo", ""),
        cues="email mail contact write reach courriel correo kontakt",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        gate="[0-9]{4}",
        certain=True,
        check=_is_ipv4_address,
        usual_form=r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        cues="ip host server client login",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        gate="(?:[0-9]-?){14}",
        certain=True,
        plausible=_has_digit_count(14, 19),
        check=_passes_luhn,
        usual_form=r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        cues="card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        gate=r"\+[0-9]",
        certain=True,
        plausible=_has_digit_count(10, 15),
        usual_form=r"\+[1-9][0-9]*+(?:[ .-]?\([0-9]++\))?(?:[ .-]?[0-9]++){0,6}",
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        gate="(?:[0-9]-?){9}",
        usual_form=r"\([0-9]+\).*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}|0[1-9].*",
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        gate="(?:[0-9]-?){9}",
        usual_form=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues="ssn social security taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        gate="[0-9]{2}",
        check=_passes_mod_97,
        cues="iban account bank konto compte cuenta",
    ),
    PiiKind(
        "access_key",
        r"(?<![\w-])(?:A[KS]IA[A-Z0-9]{12,}+|(?:gh[pos]_|xox[bp]-|[sr]k_live_|AIza)[\w-]{16,}+)",
        gate="[I_-]",
        check=lambda value: ~value.rlike(r"(.)\1{7}|EXAMPLE"),
        usual_form=r"A[KS]IA.{16}|gh._.{36}|xox.*[0-9].*|.k_live_.{24,}|AIza.{35}",
        cues="key token secret credential credentials",
    ),
    PiiKind(
        "secret",
        rf"""(?<=[=: "'])(?=[^\s"',;]{{6}})(?<={_SECRET_NAME_PATTERN}["']? ?[=:] ?["']?)[^\s"',;]++""",
        gate="[=:]",
        check=lambda value: F.when(value.rlike(r"^(.)\1++$"), False),
        usual_form=r"(?=.*[0-9])(?=.*[A-Za-z])[^(){}<>]++",
        cues="password passwd pwd",
    ),
    PiiKind(
        "street_address",
        rf"(?<![\w.])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_regex_alternation(_STREET_TYPES)})\b",
        gate="[0-9]",
        gazetteers=(_STREET_TYPES.lower(), ""),
        cues="address lives live resides ship deliver",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Mr|Mrs|Ms|Dr|Dear|Contact|Call|The|Herr|Frau))"
        r"(?:[ -]\p{Lu}\p{Ll}++){1,3}(?!\p{L})",
        gazetteers=(_GIVEN_NAMES, _SURNAMES),
        cues="mr mrs ms dr prof dear name named signed patient contact herr frau madame señor",
    ),
)
"""Supported PII kinds. Spans with the same start offset are sorted in this order."""


def dispatch_by_kind(
    candidate: Column, value: Callable[[PiiKind], Column | None]
) -> Column:
    """Return ``value(kind)`` for the candidate's kind, or null where that is None."""
    branches = ((index, value(kind)) for index, kind in enumerate(KINDS))
    return F.coalesce(
        *(
            F.when(candidate["kind"] == i, expr)
            for i, expr in branches
            if expr is not None
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _contains_any_word(text: Column, words: str) -> Column | None:
    if not words:
        return None
    return F.arrays_overlap(
        _tokenize(text), F.split(F.lit(" ".join(words.split())), " ")
    )


def _vote_for_or_against(condition: Column) -> Column:
    return F.coalesce(2 * condition.cast("int") - 1, F.lit(0))


def _vote_or_abstain(condition: Column) -> Column:
    return F.coalesce(condition.cast("int"), F.lit(0))


def _vote_on_format(candidate: Column) -> Column:
    def matches_format(kind: PiiKind) -> Column | None:
        return (
            candidate["value"].rlike(f"^(?:{kind.usual_form})$")
            if kind.usual_form
            else None
        )

    # Abstain on digit-only values, which have no formatting to use as evidence.
    return _vote_for_or_against(
        F.when(
            candidate["value"].rlike("[^0-9]"),
            dispatch_by_kind(candidate, matches_format),
        )
    )


def _vote_on_checksum(candidate: Column) -> Column:
    return _vote_for_or_against(candidate["checks"])


def _vote_on_placeholder(candidate: Column) -> Column:
    return -_vote_or_abstain(
        candidate["value"].rlike(r"(?i)xxxx|\*{4}|^[0 ().+-]++$|^(\p{L}++) \1\b")
    )


def _is_in_gazetteer(candidate: Column, gazetteer_index: int) -> Column:
    value = candidate["value"]
    return dispatch_by_kind(
        candidate,
        lambda kind: _contains_any_word(value, kind.gazetteers[gazetteer_index]),
    )


def _vote_on_gazetteer_miss(candidate: Column) -> Column:
    return -_vote_or_abstain(
        ~_is_in_gazetteer(candidate, 0) & ~_is_in_gazetteer(candidate, 1)
    )


def _vote_on_context_cue(candidate: Column) -> Column:
    return _vote_or_abstain(
        dispatch_by_kind(
            candidate, lambda kind: _contains_any_word(candidate["before"], kind.cues)
        )
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_usual_form": _vote_on_format,
    "regex_checksum": _vote_on_checksum,
    "regex_filler": _vote_on_placeholder,
    "gazetteer_first": lambda candidate: _vote_or_abstain(
        _is_in_gazetteer(candidate, 0)
    ),
    "gazetteer_second": lambda candidate: _vote_or_abstain(
        _is_in_gazetteer(candidate, 1)
    ),
    "gazetteer_neither": _vote_on_gazetteer_miss,
    "gazetteer_impersonal": lambda candidate: -_vote_or_abstain(
        _contains_any_word(candidate["value"], _NON_PERSON_WORDS)
    ),
    "context_cue": _vote_on_context_cue,
    "context_thing": lambda candidate: -_vote_or_abstain(
        _contains_any_word(candidate["before"], _NON_PII_CUES)
    ),
}
"""Labeling functions. Each returns +1 (PII), -1 (not PII) or 0 (abstain)."""

TRAITS: dict[str, Callable[[Column], Column]] = {
    "has_digit": lambda candidate: candidate["value"].rlike("[0-9]"),
    "has_space": lambda candidate: candidate["value"].contains(" "),
    "is_long": lambda candidate: F.length(candidate["value"]) >= 20,
    "follows_label": lambda candidate: candidate["before"].rlike(r"""[=:][ "']*\z"""),
    "opens_sentence": lambda candidate: candidate["before"].rlike(r"(?:^|\n|[.!?] )\z"),
}
"""Binary features the classifier uses in addition to a candidate's kind and votes."""
