"""Candidate span generation and feature extraction for PII detection within a single line.

Strict patterns with validation checks find the spans that are always redacted. High-recall generators propose
additional, possibly overlapping candidates. Every pattern runs in time linear in the line length.
"""

import re
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

from facetwise.llm.boosting import HISTOGRAM_BINS

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
PASSWORD_WORDS = "password passwd pwd passphrase passcode passwort kennwort secret"
_PASSWORD_KEYWORD_PATTERN = f"(?:{'|'.join(PASSWORD_WORDS.split())})"
_PASSWORD_PREFIX_PATTERN = rf"""(?:{_PASSWORD_KEYWORD_PATTERN}["']?(?: ?[:=] ?| is )|--{_PASSWORD_KEYWORD_PATTERN} )"""
# Any match of the patterns below contains one of these, so lines that fail the prefilter can be skipped.
PREFILTER_PATTERN = "(?i)" + "|".join(
    [
        r"[0-9@]",
        r"[\[({](?:at|dot)[\])}]| dot | at [^ .]+\.[^ ][^ ]",
        r":[a-f]{0,4}:",
        r"[a-z_+/.-]{20}",
        _PASSWORD_PREFIX_PATTERN,
        f"{_PASSWORD_KEYWORD_PATTERN}>",
    ]
)


class Span(NamedTuple):
    """A text span. ``kind`` indexes ``PII_KINDS``; ``start`` and the exclusive ``end`` are code point offsets."""

    kind: int
    start: int
    end: int


EMAIL, IP, CARD, PHONE, NATIONAL_ID, IBAN, SECRET = range(len(PII_KINDS))

# The domain is optional so that a run of local-part characters without one is scanned only once.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[({]at[\])}] ?| ?@ ?| at )"
_DOT = r"(?: ?[\[({]dot[\])}] ?|\.| dot )"
_MAILBOX_PATTERN = rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_DOT}[\w+-]{{1,63}}+){{0,3}}"
# If a pattern has capture groups, the last group defines the span.
_LOOSE_PATTERNS = (
    (
        EMAIL,
        re.compile(
            rf"{_MAILBOX_PATTERN}{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}",
            re.I,
        ),
    ),
    (IP, re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")),
    (
        IBAN,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (SECRET, re.compile(r"(?<![\w-])[\w-]{20,}+", re.A)),
    (SECRET, re.compile(r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", re.A)),
    (SECRET, re.compile(r"(?<![\w-])[\w-]{8,}+(?:\.[\w-]{8,}+){2}", re.A)),
    (
        SECRET,
        re.compile(
            rf"""{_PASSWORD_PREFIX_PATTERN}["']?([^\s"']{{3,}}[^\s"'.,;])""",
            re.A | re.I,
        ),
    ),
    (
        SECRET,
        re.compile(
            rf"""{_PASSWORD_PREFIX_PATTERN}(["'])((?:(?!\1).){{4,}}+)\1""", re.A | re.I
        ),
    ),
    (
        SECRET,
        re.compile(
            rf"""{_PASSWORD_KEYWORD_PATTERN} (?=[^\s"']*[0-9])([^\s"']{{3,}}[^\s"'.,;])""",
            re.A | re.I,
        ),
    ),
    (SECRET, re.compile(rf"{_PASSWORD_KEYWORD_PATTERN}>([^<>]{{4,}}+)</", re.A | re.I)),
    (SECRET, re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")),
)
_DIGIT_GROUP_PATTERN = re.compile(r"\([0-9]+\)|\+?[0-9]+")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/")
_DIGIT_COUNTS = {CARD: range(13, 20), PHONE: range(7, 16), NATIONAL_ID: range(9, 10)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))

# Context keywords that indicate each PII kind, followed by keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    EMAIL: "email mail contact write courriel correo",
    IP: "ip host server client address",
    CARD: "card visa mastercard amex credit karte carte tarjeta",
    PHONE: "phone tel telephone call mobile cell fax telefon téléphone teléfono handy rufen appelez llame llámenos",
    NATIONAL_ID: "ssn social passport taxpayer",
    IBAN: "iban account bank konto compte cuenta",
    SECRET: f"token key bearer authorization auth credential clave {PASSWORD_WORDS}",
}
NON_PII_KEYWORDS = "order invoice isbn version build commit checksum sha md serial ref sku tracking total price date page"

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_ANY_CUE = frozenset().union(*_CONTEXT_KEYWORD_SETS.values())
_HARMLESS = frozenset(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS = 40
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_LOWER_RUN = re.compile("[a-z]+")
_VOWEL = re.compile("[aeiouAEIOU]")
_ASSIGNMENT = re.compile("""[:=] ?["']?$""")
_OPTION = re.compile(r"--[\w-]+ $")
_URL_USER = re.compile(r"://[^\s:/@]*:$")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[-./]\d\d?[-./]\d\d?\b|\d\d?[-./]\d\d?[-./](?:19|20)\d\d\b|(?:(?:19|20)\d\d\b.?){2}"
)
_THOUSANDS_PATTERN = re.compile(r"\+?[1-9]\d{0,2}(?:[ .]\d{3})+")


def find_strict_spans(line: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation for their kind."""
    rules = [
        (
            EMAIL,
            _EMAIL_PATTERN.finditer(line) if "@" in line else (),
            lambda value: "@" in value,
        ),
        (IP, _IP_PATTERN.finditer(line), _is_ipv4),
        (
            CARD,
            _CARD_PATTERN.finditer(line),
            lambda value: 16 <= len(_extract_digits(value)) <= 19
            and passes_luhn(_extract_digits(value)),
        ),
        (
            PHONE,
            _PHONE_PATTERN.finditer(line),
            lambda value: 8 <= len(_extract_digits(value)) <= 15,
        ),
    ]
    return [
        Span(kind, *match.span())
        for kind, matches, is_valid in rules
        for match in matches
        if is_valid(match[0])
    ]


def find_candidate_spans(line: str) -> Iterator[Span]:
    """Yield all loose pattern matches and every run of digit groups whose digit count fits a PII kind."""
    yield from dict.fromkeys(
        Span(kind, *match.span(pattern.groups))
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(line)
    )

    active_runs: list[tuple[int, int]] = []
    previous_end = 0
    for group in _DIGIT_GROUP_PATTERN.finditer(line):
        if line[previous_end : group.start()] not in _GROUP_SEPARATORS or group[
            0
        ].startswith("+"):
            active_runs = []
        group_length, previous_end = len(group[0].strip("+()")), group.end()
        extended_runs = (
            (start, num_digits + group_length)
            for start, num_digits in [*active_runs, (group.start(), 0)]
        )
        active_runs = [
            (start, num_digits)
            for start, num_digits in extended_runs
            if num_digits <= _MAX_DIGITS
        ]
        for start, num_digits in active_runs:
            yield from (
                Span(kind, start, group.end())
                for kind, counts in _DIGIT_COUNTS.items()
                if num_digits in counts
            )


def features(line: str, span: Span) -> list[int]:
    """Return integer features for a candidate's format and context, clipped to ``HISTOGRAM_BINS - 1``."""
    kind, start, end = span
    value = line[start:end]
    left_context = line[max(0, start - _CONTEXT_CHARS) : start]
    group_lengths = [len(number) for number in _NUMBER.findall(value)] or [0]
    shape = [
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
    ]
    char_counts = [
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        *map(value.count, " -./:+([@_"),
    ]
    # Unlike words, names and paths, random strings change case often and contain few vowels.
    lower_runs = [len(run) for run in _LOWER_RUN.findall(value)] or [0]
    randomness = [
        max(lower_runs),
        *(
            HISTOGRAM_BINS * n // len(value)
            for n in (len(lower_runs), len(_VOWEL.findall(value)))
        ),
    ]
    format_checks = [
        _is_well_formed(kind, value),
        bool(_DATE_PATTERN.match(value)),
        bool(_THOUSANDS_PATTERN.fullmatch(value)),
    ]
    leading_digit = "0123456789".find(value[0]) + 1

    boundary_classes = [
        _char_class(line[pos : pos + 1]) if pos >= 0 else 0 for pos in (start - 1, end)
    ]
    # A number is probably truncated if more digits adjoin it across the same separator or any non-space separator.
    truncation_flags = [
        outer.isdigit() and (inner in "-./()" or inner in value)
        for outer, inner in (
            left_context[-2:].rjust(2),
            line[end : end + 2].ljust(2)[::-1],
        )
    ]
    preceding_words = _WORD.findall(left_context.lower())[::-1]
    keyword_distances = [
        next(
            (
                distance
                for distance, word in enumerate(preceding_words)
                if word in keywords
            ),
            HISTOGRAM_BINS,
        )
        for keywords in (_CONTEXT_KEYWORD_SETS[kind], _ANY_CUE, _HARMLESS)
    ]
    kind_one_hot = [kind == i for i in range(len(PII_KINDS))]
    prefix_flags = [
        bool(pattern.search(left_context))
        for pattern in (_ASSIGNMENT, _OPTION, _URL_USER)
    ]
    is_enclosed = left_context[-1:] + line[end : end + 1] in ('""', "''", ":@", "><")
    context = [
        *boundary_classes,
        *truncation_flags,
        *keyword_distances,
        *prefix_flags,
        is_enclosed,
    ]
    raw_features = (
        *kind_one_hot,
        *shape,
        *char_counts,
        *randomness,
        *format_checks,
        leading_digit,
        *context,
    )
    return [min(feature, HISTOGRAM_BINS - 1) for feature in raw_features]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    return True


def _is_well_formed(kind: int, value: str) -> bool:
    """Return whether a value passes validation for its kind. Kinds without a validator return False."""
    if kind == CARD:
        return passes_luhn(_extract_digits(value))
    if kind == IBAN:
        return iban_remainder(value) == 1
    if kind == EMAIL:
        return " at " not in value.lower() or "dot" in value.lower()
    return kind == IP and _is_ipv6(value)


def _char_class(char: str) -> int:
    """Classify a character on a scale from 0 (whitespace or end of line) to 4 (alphanumeric)."""
    if not char.strip():
        return 0
    return 4 if char.isalnum() else 3 if char in "-/_+" else 2 if char in ".:" else 1
