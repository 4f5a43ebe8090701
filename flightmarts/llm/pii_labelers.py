"""Candidate PII span extraction and the noisy labeling functions that vote on the candidates.

High-recall regexes generate candidate spans. Each labeler votes ``YES`` or ``NO`` on a span, or
abstains. No labeler is treated as ground truth: their reliabilities are estimated in ``pii``.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

YES, ABSTAIN, NO = 1, 0, -1

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "secret",
    "iban",
    "national_id",
    "local_phone",
    "ipv6",
    "address",
    "person",
)

CONTEXT_CHARS = 32

# Gazetteers: common given names, street suffixes, top-level domains, and the prefixes of
# well-known access keys and major card networks.
GIVEN_NAMES = frozenset("""
    ahmed alice ana andrea anna anne antonio barbara bob carlos carmen charles claire daniel david
    elena elizabeth emily emma francisco hans isabel jacques james jane javier jean jennifer john
    jose joseph juan julia karen klaus laura linda lucia luis manuel maria marie mark mary michael
    michel miguel mohammed monika nathalie olivia pablo patricia paul pedro peter petra philippe
    pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane rd road square street".split()
)
TOP_LEVEL_DOMAINS = frozenset("com de edu es eu fr gov info io net org uk".split())
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")

# Stop words that rule out a person name, and placeholder values used in documentation.
COMMON_WORDS = frozenset("""
    a all and are as at be by das de der des die du el en et for from general in is it la las le
    les license los new of on para public que rights that the this to un und was with
    """.split())
PLACEHOLDERS = (
    "0.0.0.0",
    "127.0.0.1",
    "123456789",
    "changeme",
    "placeholder",
    "xxxx",
    "your_",
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "contact e-mail email mail mailto write",
    "ip": "address client host ip server",
    "card": "amex card carte credit karte mastercard payment tarjeta visa",
    "phone": "call fax mobile phone tel telefon telephone",
    "secret": "apikey auth bearer credential key passwd password pwd secret token",
    "iban": "account bank iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "address": "address deliver live lives resides ship",
    "person": "dear dr frau herr madame monsieur mr mrs ms name prof signed sincerely",
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit doi hash invoice isbn md5 order release sha sha256 version".split()
)

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_KEYWORD_SETS |= {
    "local_phone": _CONTEXT_KEYWORD_SETS["phone"],
    "ipv6": _CONTEXT_KEYWORD_SETS["ip"],
}

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_WORD_PATTERN = re.compile(r"[^\W_]+")

# Lookbehinds come after the first character so the regex engine can skip ahead. Patterns never
# restart inside a run that already failed to match, which keeps the search linear.
_PATTERNS_WITH_DIGITS = [
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++")),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
    (
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
        ),
    ),
    ("national_id", re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    (
        "local_phone",
        re.compile(r"[(0-9](?<![\w+.-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b"),
    ),
    (
        "ipv6",
        re.compile(
            r"[2fF](?<![\w:].)[0-9a-fA-F]{3}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"
        ),
    ),
    ("address", re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]++){2,3}\b")),
    (
        "secret",
        re.compile(r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+", re.ASCII),
    ),
]
_OTHER_PATTERNS = [
    (
        "secret",
        re.compile(r"""[=:] ?["']?(?P<span>(?!//)[!#-&*+\-/-9?-Z^_a-z~]{8,}+)"""),
    ),
    (
        "person",
        re.compile(r"[A-Z](?<!\w.)(?!r |rs |s |ear )[^\W\d_]++ [A-Z][^\W\d_]++"),
    ),
]


@dataclass(frozen=True, slots=True)
class Candidate:
    """A candidate PII span with its text, its words and the context words on either side."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @property
    def digits(self) -> str:
        """The span's ASCII digits."""
        return "".join(_DIGIT_PATTERN.findall(self.text))

    @property
    def is_base(self) -> bool:
        """Whether this is a well-formed span of a base kind, which is accepted without voting."""
        return self.kind in BASE_KINDS and well_formed(self) == YES


def find_candidate_spans(text: str) -> Iterator[Candidate]:
    """Yield all candidate spans, with offsets in code points.

    Matches of a single pattern are leftmost and non-overlapping.
    """
    patterns = _OTHER_PATTERNS + (
        _PATTERNS_WITH_DIGITS if _DIGIT_PATTERN.search(text) else []
    )
    matches = {
        (kind, *match.span(match.lastgroup or 0))
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    }
    for kind, start, end in matches.union(_find_emails(text)):
        bounds = (max(start - CONTEXT_CHARS, 0), start, end, end + CONTEXT_CHARS)
        before, words, after = (
            _WORD_PATTERN.findall(text[lo:hi].lower()) for lo, hi in pairwise(bounds)
        )
        yield Candidate(
            kind, start, end, text[start:end], words, before[-3:], after[:1]
        )


def well_formed(span: Candidate) -> int:
    """Regex labeler: validate the span's format and check digits for its kind."""
    match span.kind:
        case "email":
            return YES
        case "ip":
            octets = [octet.lstrip("0") or "0" for octet in span.text.split(".")]
            return _to_vote(
                all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            )
        case "card":
            return _to_vote(12 <= len(span.digits) <= 19 and _passes_luhn(span.digits))
        case "phone" | "local_phone":
            return _to_vote(9 <= len(span.digits) <= 15)
        case "iban":
            iban = span.text.replace(" ", "")
            return _to_vote(
                int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
            )
        case "national_id":
            area, group, serial = map(int, span.text.split("-"))
            return _to_vote(0 < area < 900 and area != 666 and group > 0 and serial > 0)
        case "ipv6":
            return _to_vote(_is_ipv6(span.text))
    return ABSTAIN


def varied(span: Candidate) -> int:
    """Regex labeler: vote NO on repetitive text; score secrets by letter-to-digit transitions."""
    if len(set(span.text)) <= 3 or (len(span.words) > 1 and len(set(span.words)) == 1):
        return NO
    if span.kind == "secret":
        transitions = len(re.findall(r"[A-Za-z][0-9]", span.text))
        return ABSTAIN if transitions == 1 else _to_vote(transitions > 1)
    return ABSTAIN


def listed(span: Candidate) -> int:
    """Gazetteer labeler: check for a known given name, street suffix, domain or prefix."""
    match span.kind:
        case "person":
            return YES if span.words[0] in GIVEN_NAMES else ABSTAIN
        case "address":
            return _to_vote(not STREET_WORDS.isdisjoint(span.words))
        case "email":
            return YES if not TOP_LEVEL_DOMAINS.isdisjoint(span.words[-1:]) else ABSTAIN
        case "secret":
            return YES if span.text.startswith(KEY_PREFIXES) else ABSTAIN
        case "card":
            return ABSTAIN if span.text.startswith(CARD_PREFIXES) else NO
    return ABSTAIN


def harmless(span: Candidate) -> int:
    """Gazetteer labeler: vote NO on names with a stop word and other spans with a placeholder."""
    if span.kind == "person":
        return ABSTAIN if COMMON_WORDS.isdisjoint(span.words) else NO
    lowered = span.text.lower()
    return (
        NO if any(placeholder in lowered for placeholder in PLACEHOLDERS) else ABSTAIN
    )


def announced(span: Candidate) -> int:
    """Context labeler: vote YES if a keyword for the span's kind appears just before it."""
    return ABSTAIN if _CONTEXT_KEYWORD_SETS[span.kind].isdisjoint(span.before) else YES


def explained(span: Candidate) -> int:
    """Context labeler: vote NO if a non-PII keyword appears just before the span."""
    return ABSTAIN if NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.before) else NO


LABELERS = (well_formed, varied, listed, harmless, announced, explained)


def _to_vote(condition: bool) -> int:
    return YES if condition else NO


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by expanding from each @, to avoid trying every word as a local part."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start() + 1


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
