"""Patterns for candidate PII spans, and the labeling functions that vote on them.

Labelers are predicates over a candidate's ``kind``, ``value``, ``digits`` and ``certain`` columns
and its ``before`` and ``after`` context. Individual labelers are allowed to be noisy.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    length,
    lit,
    sequence,
    substring,
    when,
)


class Shape(NamedTuple):
    """A candidate ``pattern``, run only on texts that match the cheaper prefilter ``sign``."""

    pattern: str
    sign: str


class Labeler(NamedTuple):
    """A labeling function: emits ``vote`` (1 for PII, -1 otherwise) if ``fires``, else abstains."""

    name: str
    vote: int
    fires: Column


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
SHAPES = {
    "email": Shape(
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Shape(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]"),
    "card": Shape(r"[0-9](?:[ -]?[0-9])++", "[0-9]"),
    "phone": Shape(r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]"),
    "local_phone": Shape(
        r"(?<![\w.+-])\(?0?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)", "[0-9]"
    ),
    "iban": Shape(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", "[0-9]"
    ),
    "secret": Shape(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+", "[0-9]"
    ),
    "address": Shape(
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{1,3}} (?:{_STREET_SUFFIXES})\b",
        "[0-9]",
    ),
    "masked_email": Shape(
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"[\[(]at[\])]",
    ),
    "name": Shape(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: {_CAPITALISED_WORD}){{1,2}}+(?!\p{{L}})",
        " ",
    ),
}
CHECKED_KINDS = ("email", "ip", "card", "phone")

# Gazetteers: common English, German, French and Spanish names, and words that rule out a person.
GIVEN_NAMES = (
    "Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire "
    "Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel James Jane Javier Jean "
    "Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel "
    "Maria María Marie Mark Mary Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter "
    "Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
FAMILY_NAMES = (
    "Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García "
    "González Hoffmann Jackson Johnson Jones Lee Leroy López Martin Martínez Meyer Miller Moore "
    "Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson "
    "Wagner Weber White Williams Wilson"
)
INSTITUTION_WORDS = (
    "Agency Airport Association Bank City College Commons Company Corporation Council County "
    "Department Foundation Group Hotel Inc Institute Kingdom Licence License Ltd Museum Public "
    "Republic School Society Software States University Version"
)
# Issuer prefixes of the major card networks, and prefixes of well-known access keys.
CARD_PREFIXES = "4 51 52 53 54 55 34 35 37 62 65 6011"
KEY_PREFIXES = (
    "AKIA ASIA AIza eyJ ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)

# Context keywords that indicate each type of value.
NUMBER_CUES = (
    "account acct card carte compte cuenta iban karte konto passport ssn tarjeta visa"
)
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
SECRET_CUES = "auth bearer credential credentials key passwd password pwd secret token"
TITLES = "dear doña dr frau herr madame mme monsieur mr mrs ms prof señor señora sr sra"
DIGEST_CUES = "checksum commit hash md5 sha1 sha256"
CATALOGUE_CUES = f"build doi ean invoice isbn order sku version {DIGEST_CUES}"
UNITS = "bytes dollars eur euros gb kg km mb meters miles ms seconds usd years"


def is_certain() -> Column:
    """Return whether a candidate is one of the `CHECKED_KINDS` and passes its validation rule."""
    kind, n_digits = col("kind"), length("digits")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(kind == "ip", col("value").rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when((kind == "card") & n_digits.between(12, 19), _passes_luhn(col("digits")))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(kind == "email")
    )


def build_labelers() -> list[Labeler]:
    """Build all labelers. The last one votes against any span that has no positive vote."""
    labelers = [
        *_build_regex_labelers(),
        *_build_gazetteer_labelers(),
        *_build_context_labelers(),
    ]
    has_positive_vote = greatest(
        *(labeler.fires for labeler in labelers if labeler.vote > 0)
    )
    return [*labelers, Labeler("unsupported", -1, ~has_positive_vote)]


def _build_regex_labelers() -> list[Labeler]:
    card_pattern = "^(?:[0-9]{15,16}(?: [0-9]+)*+|[0-9]{4}(?:[ -][0-9]{4}){3})$"
    mixed_alnum_pattern = "^(?:[A-Za-z_-]*+[0-9]++){4}"
    return [
        Labeler("passes_exact_test", 1, col("certain")),
        Labeler("card_layout", 1, _value_matches("card", card_pattern)),
        Labeler(
            "unbroken_account_digits", 1, _value_matches("card", r"\b[0-9]{14,19}\b")
        ),
        Labeler(
            "social_security_layout",
            1,
            _value_matches("card", "^[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}$"),
        ),
        Labeler(
            "phone_layout",
            1,
            _value_matches("phone local_phone", r"[0-9]{3}[.-][0-9]{4}\b"),
        ),
        Labeler("telling_layout", 1, _is_kind("iban address masked_email")),
        Labeler("random_looking", 1, _value_matches("secret", mixed_alnum_pattern)),
        Labeler(
            "date",
            -1,
            _value_matches("card", "^(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"),
        ),
        Labeler("few_digits", -1, _is_kind("card phone") & (length("digits") < 7)),
        Labeler(
            "placeholder",
            -1,
            _is_kind("card local_phone") & col("digits").rlike(r"^(.)\1*+$"),
        ),
        Labeler(
            "word_slug",
            -1,
            _value_matches("secret", "(?:^|[_-])[a-z]{3,}+[_-][a-z]{3,}+[_-]"),
        ),
        Labeler("stutter", -1, _value_matches("name", r"^(\S+) \1(?: |$)")),
    ]


def _build_gazetteer_labelers() -> list[Labeler]:
    has_card_length = length("digits").between(15, 16)
    return [
        Labeler(
            "given_name", 1, _value_matches("name", f"(?:^| ){_any_of(GIVEN_NAMES)} ")
        ),
        Labeler("family_name", 1, _value_matches("name", f" {_any_of(FAMILY_NAMES)}$")),
        Labeler(
            "card_scheme",
            1,
            _value_matches("card", f"^{_any_of(CARD_PREFIXES)}") & has_card_length,
        ),
        Labeler("key_prefix", 1, _value_matches("secret", f"^{_any_of(KEY_PREFIXES)}")),
        Labeler(
            "institution",
            -1,
            _value_matches("name", rf"\b{_any_of(INSTITUTION_WORDS)}\b"),
        ),
    ]


def _build_context_labelers() -> list[Labeler]:
    has_min_digits = length("digits") >= 7
    followed_by_unit = col("after").rlike(rf"(?i)^ ?{_any_of(UNITS)}\b")
    return [
        Labeler(
            "number_cue",
            1,
            _is_kind("card iban") & has_min_digits & _follows_cue(NUMBER_CUES),
        ),
        Labeler(
            "phone_cue",
            1,
            _is_kind("card phone local_phone")
            & has_min_digits
            & _follows_cue(PHONE_CUES),
        ),
        Labeler("secret_cue", 1, _is_kind("secret") & _follows_cue(SECRET_CUES)),
        Labeler(
            "assigned", 1, _is_kind("secret") & col("before").rlike(r"""[=:] ?["']\z""")
        ),
        Labeler("title", 1, _is_kind("name") & _follows_cue(TITLES, link="")),
        Labeler(
            "catalogue_cue",
            -1,
            _is_kind("card ip secret") & _follows_cue(CATALOGUE_CUES),
        ),
        Labeler(
            "digest",
            -1,
            _value_matches("secret", "^(?:[0-9a-f]{8}){4,8}$")
            & _follows_cue(DIGEST_CUES),
        ),
        Labeler("quantity", -1, _is_kind("card local_phone") & followed_by_unit),
        Labeler("in_path", -1, _is_kind("card secret") & col("before").endswith("/")),
    ]


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _is_kind(kinds: str) -> Column:
    return col("kind").isin(kinds.split())


def _value_matches(kinds: str, pattern: str) -> Column:
    return _is_kind(kinds) & col("value").rlike(pattern)


def _follows_cue(
    cues: str, link: str = "(?: (?:at|is|me|no|number|on|us)){0,3}"
) -> Column:
    return col("before").rlike(
        rf"(?iu)(?<!\p{{L}}){_any_of(cues)}{link}[^\p{{L}}0-9]{{1,5}}\z"
    )


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        digit = F.ascii(substring(digits, -pos_from_right, 1)) - ord("0")
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return acc + when(pos_from_right % 2 == 0, doubled).otherwise(digit)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0
