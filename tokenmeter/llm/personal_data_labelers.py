"""Candidate patterns for personal data (PII), and the labelers that vote on each candidate.

A labeler votes 1 for personal data, -1 against, or 0 to abstain. Patterns use possessive
quantifiers and match only from the start of a character run, so they take linear time and do not
grow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.llm.frames import let

# Prior reliability of each labeler, before it is re-estimated from the corpus.
LABELERS = {
    "format": 0.97,
    "gazetteer": 0.75,
    "cue": 0.85,
    "counter_cue": 0.9,
    "boundary": 0.9,
}

# Gazetteers: common top-level domains, calling codes, card issuer prefixes, key prefixes, given
# names, and words that make a capitalized phrase a place or an organization.
_DOMAINS = "com org net edu gov io me info de fr es it nl uk us ca au in br jp cn ru"
_CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91"
_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 62 65"
_KEY_PREFIXES = "AKIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"
_GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer
    John Jose José Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Lukas Manuel Maria Marie
    María Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre
    Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
_NON_PERSON_WORDS = (
    "Avenue Bank City College Company County Hotel Inc License Ltd Street University"
)

# Capitalized words that come before a name without being part of it.
_NAME_PREFIXES = "Ask Call Contact Dear Dr Email Frau Hello Herr Hi Madame Meet Monsieur Mr Mrs Ms The"

# Context words indicating that the following number or code is a non-personal identifier.
_COUNTER_CUES = (
    "build checksum commit digest hash invoice isbn md5 order part release serial sha sha1 sha256 "
    "sku tracking version"
)


@dataclass(frozen=True)
class CandidateFinder:
    """A pattern that finds candidates of one ``kind``, and the checks used to label them.

    Attributes:
        kind: The type of personal data to detect.
        pattern: A high-recall regex for candidates; the labelers decide which are personal data.
        needs: Only texts containing one of these characters are searched; empty searches all.
        cues: Space-separated context words that typically precede this kind.
        well_formed: Format check returning true if valid, false if invalid, or null to abstain.
        listed: Gazetteer lookup returning true if known, false if ruled out, or null to abstain.
        certain: Whether a well-formed value is reported regardless of the other labelers' votes.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    well_formed: Callable[[Column], Column]
    listed: Callable[[Column], Column]
    certain: bool = False

    def votes(self, match: Column) -> Column:
        """Return the votes on one match from ``spans.find_matches``, in ``LABELERS`` order."""
        value = match["value"]
        left_context = match["before"]
        has_adjacent_word_char = left_context.rlike(r"[\p{L}\p{N}_]\z") | match[
            "after"
        ].rlike(r"\A[\p{L}\p{N}_]")
        votes = {
            "format": _encode_vote(self.well_formed(value)),
            "gazetteer": _encode_vote(self.listed(value)),
            "cue": _ends_with_cue(left_context, self.cues).cast("int"),
            "counter_cue": -_ends_with_cue(left_context, _COUNTER_CUES).cast("int"),
            "boundary": -has_adjacent_word_char.cast("int"),
        }
        return F.array(*(votes[name] for name in LABELERS))


def _encode_vote(label: Column) -> Column:
    return F.coalesce(2 * label.cast("int") - 1, F.lit(0))


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _ends_with_cue(left_context: Column, cues: str) -> Column:
    fillers = _any_of("address at id is me no nr number on to us")
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?:\W+{fillers}){{0,3}}\W*\z"
    )


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


def _make_gazetteer_labeler(
    known: str | None = None, ruled_out: str | None = None
) -> Callable[[Column], Column]:
    """Build a labeler: false if ``ruled_out`` matches, else true if ``known`` does, else null."""
    return lambda value: F.when(
        value.rlike(ruled_out) if ruled_out else F.lit(False), False
    ).when(value.rlike(known) if known else F.lit(False), True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"\A(?:{octet_pattern}\.){{3}}{octet_pattern}\z")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and passes the Luhn check."""

    def validate_digits(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), validate_digits)


def _is_valid_iban(value: Column) -> Column:
    """Check that an international bank account number (IBAN) passes the mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_DIGITS = "0123456789"

# Finders with certain=True come first. Spans are reported by kind in this order.
FINDERS = (
    CandidateFinder(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel e-mail email mail mailto write",
        well_formed=lambda value: F.lit(True),
        listed=_make_gazetteer_labeler(
            rf"(?i)\.{_any_of(_DOMAINS)}\z", r"(?i)\.(?:gif|jpe?g|png|svg|[0-9]+)\z"
        ),
        certain=True,
    ),
    CandidateFinder(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGITS,
        cues="client from host ip server",
        well_formed=_is_ipv4_address,
        listed=_make_gazetteer_labeler(ruled_out=r"\A(?:0|10|127|192\.168|255)\."),
        certain=True,
    ),
    CandidateFinder(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs=_DIGITS,
        cues="amex card carte karte mastercard tarjeta visa",
        well_formed=_is_valid_card_number,
        listed=lambda value: value.rlike(rf"\A{_any_of(_ISSUERS)}"),
        certain=True,
    ),
    CandidateFinder(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        well_formed=lambda value: F.length(_extract_digits(value)).between(8, 15),
        listed=_make_gazetteer_labeler(rf"\A\+{_any_of(_CALLING_CODES)}", r"\A\+0"),
        certain=True,
    ),
    CandidateFinder(
        kind="email",
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="[(",
        cues="contact e-mail email mail write",
        well_formed=lambda value: F.lit(True),
        listed=_make_gazetteer_labeler(rf"(?i)\W{_any_of(_DOMAINS)}\z"),
    ),
    CandidateFinder(
        kind="phone",
        pattern=r"[(0-9](?<![0-9+][ .(-]{0,2}.)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        needs=_DIGITS,
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        well_formed=_make_gazetteer_labeler(
            r"\A(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\z"
        ),
        listed=_make_gazetteer_labeler(ruled_out=r"\A\(?(?:800|866|877|888)\D"),
    ),
    CandidateFinder(
        kind="national_id",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=_DIGITS,
        cues="security ssn taxpayer",
        well_formed=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        listed=_abstain,
    ),
    CandidateFinder(
        kind="bank_account",
        pattern=r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?",
        needs=_DIGITS,
        cues="account compte cuenta iban konto",
        well_formed=_is_valid_iban,
        listed=_make_gazetteer_labeler(r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)"),
    ),
    CandidateFinder(
        kind="secret",
        pattern=r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        needs=_DIGITS,
        cues="apikey bearer credential key passwd password pwd secret token",
        well_formed=_make_gazetteer_labeler(
            ruled_out=r"\A[0-9_-]+\z|(?:[a-z]{3}[_-][a-z]*){3}"
        ),
        listed=_make_gazetteer_labeler(rf"\A{_any_of(_KEY_PREFIXES)}"),
    ),
    CandidateFinder(
        kind="person",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_any_of(_NAME_PREFIXES)})"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        needs="",
        cues="author dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
        well_formed=_make_gazetteer_labeler(ruled_out=r"\A(\p{L}+) \1\b"),
        listed=_make_gazetteer_labeler(
            rf"(?:\A| ){_any_of(_GIVEN_NAMES)} ", rf"\b{_any_of(_NON_PERSON_WORDS)}\b"
        ),
    ),
)

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
CERTAIN_KINDS = tuple(finder.kind for finder in FINDERS if finder.certain)
