"""Candidate PII span extraction, and the labeling functions that vote on each span.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARACTERS = 32

# Gazetteers: common given names, top-level domains, and card number and API key prefixes.
_GIVEN_NAMES = """James John Robert Michael William David Richard Joseph Thomas Charles Daniel Paul
    Peter Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Olivia Alice
    Jane Hans Klaus Wolfgang Stefan Ursula Monika Jean Pierre Jacques Marie Sophie Camille Juan Jose
    Carlos Miguel Maria Carmen Lucia Mohammed Ahmed Fatima Wei Yuki Priya Raj Ivan Olga"""
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ch|ca|au|in|jp|cn|br"
)
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|65"
_API_KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abps]-|sk[-_]|pk_live_|eyJ"
)
# Common false positives: placeholder values, and words found in place and organisation names.
_NON_PII_PATTERN = re.compile(
    r"^(?:0\.0\.0\.0|127\.0\.0\.1|255\.255\..*|[0 .-]+|[xX*.]+|<.*>|\$\{.*\})$"
    r"|\b(?:License|Public|University|Foundation|Inc|Ltd|Company|City|River|Saint|San|New)\b"
)
# Context words indicating that the number that follows is not PII.
_NEGATIVE_CUES = frozenset(
    "version release build isbn issn doi order invoice serial sku item model commit sha checksum "
    "timestamp page section total".split()
)
_NAME_PREFIX_WORDS = (
    "Dear Hello Hi Thanks Contact Call Ask The Mr Mrs Ms Dr Prof".split()
)
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DIGIT = re.compile("[0-9]")


def _extract_digits(value: str) -> list[int]:
    return list(map(int, _DIGIT.findall(value)))


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` matches candidate spans, using its capture group if it has one, and only runs on
    texts containing a character from ``marks``. ``usual`` matches the most common format, ``known``
    matches gazetteer entries, and ``cues`` lists context words that indicate the type. A ``certain``
    type bypasses voting: spans that pass ``valid`` are always accepted.
    """

    name: str
    marks: str
    pattern: str
    cues: str
    usual: str | None = None
    known: str | None = None
    valid: Callable[[str], bool] | None = None
    certain: bool = False


_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-])?(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
)
_EMAIL_CUES = "email mail contact write from reply"
_PHONE_CUES = "phone telephone tel mobile cell call fax telefon"
_CARD_CUES = "card credit debit visa mastercard amex account iban bank"
_HOST_CUES = "ip ipv host server client address"
_SECRET_CUES = "key token secret password passwd pwd bearer credentials apikey"

PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        _EMAIL_CUES,
        usual=r"\w.{0,63}@.+\.[A-Za-z]{2,}",
        known=rf"\.(?:{_TOP_LEVEL_DOMAINS})$",
        valid=bool,
        certain=True,
    ),
    PiiType(
        "ip",
        string.digits,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HOST_CUES,
        usual=r"\d{2,3}(?:\.\d{1,3}){3}",
        valid=_is_ip,
        certain=True,
    ),
    PiiType(
        "card",
        string.digits,
        r"[0-9](?:[ -]?[0-9])++",
        _CARD_CUES,
        usual=r"\d{4}(?:[ -]?\d{4}){3}",
        known=f"^(?:{_CARD_ISSUER_PREFIXES}).{{12}}",
        valid=_is_card,
        certain=True,
    ),
    PiiType(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        usual=r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}",
        known=r"^\+(?:1|7|3[0-49]|4[13-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])",
        valid=_is_phone,
        certain=True,
    ),
    PiiType(
        "mailbox",
        "[(",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _EMAIL_CUES,
        known=rf"\b(?:{_TOP_LEVEL_DOMAINS})$",
    ),
    PiiType(
        "host",
        ":",
        r"\b(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b",
        f"{_HOST_CUES} mac",
        usual=r"(?:\w+:){7}\w+|.*::.*|(?:\w\w:){5}\w\w",
    ),
    PiiType(
        "iban",
        string.digits,
        r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        _CARD_CUES,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        valid=_is_iban,
    ),
    PiiType(
        "ssn",
        string.digits,
        r"[0-9][0-9]{2}-[0-9]{2}-[0-9]{4}",
        "ssn social security",
        valid=_is_social_security_number,
    ),
    PiiType(
        "account",
        string.digits,
        r"[0-9](?:[0-9]{7,}+|[0-9]{3}(?:[ -][0-9]{4}){3}(?![0-9]))",
        _CARD_CUES,
        usual=r"\d{4}(?:[ -]?\d{4}){3}",
        known=f"^(?:{_CARD_ISSUER_PREFIXES}).{{12,18}}$",
    ),
    PiiType(
        "telephone",
        string.digits,
        f"(?=[+(0-9])(?:{_NORTH_AMERICAN_PHONE}|"
        + r"\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4})",
        _PHONE_CUES,
        usual=_NORTH_AMERICAN_PHONE + r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{6,8}",
    ),
    PiiType(
        "address",
        string.digits,
        r"[0-9][0-9]{0,4} (?:[A-Z][a-z]++ ){1,3}[A-Z][a-z]++",
        "address lives live living ship deliver",
        known=r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Place|Way)$",
    ),
    PiiType(
        "secret",
        string.digits + "_=",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z-]*+[0-9_]|A[KS]IA)"
        r"[A-Za-z0-9_-]++",
        _SECRET_CUES,
        known=f"^(?:{_API_KEY_PREFIXES})",
    ),
    PiiType(
        "password",
        ":=",
        r"""[:=] ?["']?([^\s"']{6,}+)""",
        "password passwd pwd passphrase",
    ),
    PiiType(
        "name",
        " ",
        "[A-Z][a-z]++(?= [A-Z])"
        + "".join(f"(?<!{word})" for word in _NAME_PREFIX_WORDS)
        + "(?: [A-Z][a-z]++){1,2}",
        "mr mrs ms dr prof dear name signed sincerely herr frau monsieur madame",
        known=rf"^(?:{'|'.join(_GIVEN_NAMES.split())}) ",
    ),
)


class Candidate(NamedTuple):
    """A candidate span with its text and surrounding context. ``number`` indexes ``PII_TYPES``."""

    number: int
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def kind(self) -> PiiType:
        return PII_TYPES[self.number]

    @property
    def last_words(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before.lower())[-3:]


def _find_candidate_spans(pii_type: PiiType, text: str) -> Iterator[tuple[int, int]]:
    spans = (
        match.span(match.lastindex or 0)
        for match in re.finditer(pii_type.pattern, text)
    )
    if pii_type.name != "email":
        yield from spans
        return
    # Emails are matched by domain, then extended left over the local part, stopping at the previous match.
    min_start = 0
    for at_pos, end in spans:
        start = min_start + len(text[min_start:at_pos].rstrip(_EMAIL_LOCAL_CHARS))
        if start < at_pos:
            yield start, end
        min_start = end if start < at_pos else at_pos + 1


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the candidate spans in a text: the leftmost non-overlapping matches of each PII type."""
    for type_index, pii_type in enumerate(PII_TYPES):
        if any(map(text.__contains__, pii_type.marks)):
            for start, end in _find_candidate_spans(pii_type, text):
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                yield Candidate(
                    type_index, start, end, text[start:end], before, text[end : end + 2]
                )


def usual_form(span: Candidate) -> int:
    """Regex labeler: vote FOR if the span matches the most common format of its type."""
    return (
        FOR
        if span.kind.usual and re.fullmatch(span.kind.usual, span.value)
        else ABSTAIN
    )


def validity(span: Candidate) -> int:
    """Regex labeler: vote FOR if the span passes its checksum or range check, AGAINST if it fails."""
    if span.kind.valid is None:
        return ABSTAIN
    return FOR if span.kind.valid(span.value) else AGAINST


def embedding(span: Candidate) -> int:
    """Regex labeler: vote AGAINST if the span is a substring of a longer word or number."""
    is_embedded = re.search(r"(?:\w|\d[.,-])\Z", span.before[-2:]) or re.match(
        r"\w|[.,-]\d", span.after
    )
    return AGAINST if is_embedded else ABSTAIN


def gazetteer(span: Candidate) -> int:
    """Gazetteer labeler: vote FOR a listed name, domain or prefix, and AGAINST known false positives."""
    if _NON_PII_PATTERN.search(span.value):
        return AGAINST
    return (
        FOR if span.kind.known and re.search(span.kind.known, span.value) else ABSTAIN
    )


def cue(span: Candidate) -> int:
    """Context labeler: vote FOR if any of the three preceding words is a cue for this type."""
    return ABSTAIN if set(span.last_words).isdisjoint(span.kind.cues.split()) else FOR


def counter_cue(span: Candidate) -> int:
    """Context labeler: vote AGAINST if any of the three preceding words is a negative cue."""
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(span.last_words) else AGAINST


LABELERS = (usual_form, validity, embedding, gazetteer, cue, counter_cue)
# Features the classifier uses in addition to the labeler votes.
SPAN_FEATURES = (
    lambda span: len(span.value) >= 12,
    lambda span: span.value.isalnum(),
    lambda span: span.before.rstrip(" \"'").endswith((":", "=")),
    lambda span: span.before.rstrip(" ")[-1:] in ".!?\n",
)


def evidence(span: Candidate) -> list[int]:
    """Return the span's PII type index, followed by each labeler's vote and each feature value."""
    return [span.number, *(int(func(span)) for func in LABELERS + SPAN_FEATURES)]
