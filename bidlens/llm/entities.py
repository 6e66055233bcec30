"""PII entity types, with their detection patterns and format-preserving surrogate generators.

Everything here is a column expression. A mention consists of a preserved prefix (``lead``), a body
and a preserved suffix (``tail``). The body's canonical ``value`` identifies the entity, so
differently formatted mentions resolve to the same entity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by script and gender (female, then male).
GIVEN_NAMES = (
    "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah"
    " Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie"
    " Mary Monika Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula".split(),
    "Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James"
    " Javier Jean John José Joseph Juan Jürgen Klaus Luis Marco Matthew Michael Miguel Mohammed"
    " Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
)
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Madame|Monsieur|Sr|Sra|Srta|Señor|Señora"
    "|[Гг]-н|[Гг]-жа|[Гг]осподин|[Гг]оспожа|[Κκ]ύριος|[Κκ]υρία"
)
# Gendered surname suffixes: Slavic (Latin and Cyrillic), then Greek.
_GENDER_ENDINGS = "ski|ska|ová|ova|ов|ова|ев|ева|ин|ина|ский|ская|ος|ου|ης|η|ας|α"

# Street types, and the particles that join them to the street name.
_ENGLISH_STREETS = "Street|Avenue|Road|Lane|Boulevard|St|Ave|Rd|Blvd"
_FRENCH_STREETS = "rue|avenue|boulevard|chemin|impasse|allée"
_SPANISH_STREETS = "calle|avenida|paseo|plaza"
_GERMAN_STREETS = "straße|strasse|gasse|allee"
_STREET_PARTICLES = "de la|de las|de los|del|des|du|de"

# (pattern, alphabet) pairs. The first matching pattern selects a character's replacement alphabet.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδθκλμνπρστφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկհմնպսվտր"),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# Only cased letters and digits are word characters, as other scripts put no spaces around entities.
WORD_START = r"(?<![\p{LC}\p{N}])"
WORD_END = r"(?![\p{LC}\p{N}])"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Za-z]?"
_PLACE_NAME = rf"(?:(?:{_STREET_PARTICLES}) )?{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
_SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
_SECRET_CHARACTER = r"""[^\s"',;]"""


def _case_when(branches: Iterable[tuple[Column, Column | str]]) -> Column:
    (condition, result), *rest = branches
    return reduce(
        lambda acc, branch: acc.when(*branch), rest, F.when(condition, result)
    )


def _seeded_index(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), num_choices).cast("int")


def _randomize_characters(
    template: Column, seed: Column, alphabets=_ALPHABETS, kept: str = "(?!)"
) -> Column:
    """Replace each letter or digit with one of the same class and script, skipping ``kept`` words."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet = _case_when(
            (character.rlike(pattern), F.lit(letters)) for pattern, letters in alphabets
        )
        replacement = F.substring(
            alphabet, _seeded_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )
        return F.coalesce(F.when(F.length(character) == 1, replacement), character)

    characters = F.regexp_extract_all(template, F.lit(f"{kept}|(?s:.)"), 0)
    return F.array_join(F.transform(characters, replace_character), "")


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled).try_cast("int")

    terms = F.transform(F.reverse(F.split(digits, "")), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _generate_card_number(template: Column, seed: Column) -> Column:
    number = F.concat(
        F.substring(template, 1, 2),
        _randomize_characters(F.substr(template, F.lit(4)), seed),
    )
    return F.concat(number, (10 - _luhn_remainder(F.concat(number, F.lit("0")))) % 10)


def _generate_iban(template: Column, seed: Column) -> Column:
    country = F.substring(template, 1, 2)
    account = _randomize_characters(F.substr(template, F.lit(5)), seed)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.format_string("%s%02d%s", country, check_digits, account)


def _generate_number(template: Column, seed: Column) -> Column:
    """Generate digits starting with 2 to 8, as allowed in area codes and social security numbers."""
    return F.concat(
        _seeded_index(seed, -1, 7) + 2,
        _randomize_characters(F.substr(template, F.lit(2)), seed),
    )


def _generate_ip_address(template: Column, seed: Column) -> Column:
    """Generate a unicast IPv4 address, adding a port if the template is longer than any address."""
    octets = [
        _seeded_index(seed, 0, 223) + 1,
        _seeded_index(seed, 1, 256),
        _seeded_index(seed, 2, 256),
    ]
    address = F.concat_ws(".", *octets, _seeded_index(seed, 3, 254) + 1)
    port = F.when(
        F.length(template) > len("255.255.255.255"), _seeded_index(seed, 4, 65535) + 1
    )
    return F.concat_ws(":", address, port)


def _generate_code(template: Column, seed: Column) -> Column:
    hexadecimal = _randomize_characters(
        template, seed, [("[0-9a-f]", "0123456789abcdef")]
    )
    return F.when(template.rlike("^[0-9a-f:]+$"), hexadecimal).otherwise(
        _randomize_characters(template, seed)
    )


def _generate_street_address(template: Column, seed: Column) -> Column:
    """Generate a new house number and street name, preserving the street type."""
    keywords = "|".join(
        [_ENGLISH_STREETS.lower(), _FRENCH_STREETS, _SPANISH_STREETS, _STREET_PARTICLES]
    )
    keep_pattern = rf"(?:{WORD_START}(?:{keywords})|{_GERMAN_STREETS}){WORD_END}"
    return _randomize_characters(
        template, seed, [("[1-9]", "123456789"), *_ALPHABETS], keep_pattern
    )


def _alphanumerics(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9A-Z]", "")


def _restore_separators(
    body: Column, surrogate: Column, replaced: str = "[0-9A-Z]"
) -> Column:
    separators = F.split(body, replaced)
    characters = F.split(surrogate, "")
    return F.array_join(
        F.zip_with(separators, characters, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _restore_zeros(body: Column, surrogate: Column) -> Column:
    cased = F.when(body.rlike("[A-F]"), F.upper(surrogate)).otherwise(surrogate)
    return _restore_separators(body, cased, "[1-9A-Fa-f]")


def _restore_case(body: Column, surrogate: Column) -> Column:
    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(F.split(body, ""), F.split(surrogate, ""), match_case), ""
    )


@dataclass(frozen=True)
class EntityType:
    """Detection and replacement rules for one type of PII.

    ``draw`` generates a surrogate with the same shape as the canonical value, and ``write``
    formats it like the original body.
    """

    name: str
    pattern: str
    draw: Callable[[Column, Column], Column] = _randomize_characters
    value: Callable[[Column], Column] = lambda body: body
    write: Callable[[Column, Column], Column] = lambda body, surrogate: surrogate
    lead: str = ""
    tail: str = ""
    is_valid: Callable[[Column], Column] = lambda mention: F.lit(True)


_SEPARATOR_OPTIONS = {"value": _alphanumerics, "write": _restore_separators}
_CASE_OPTIONS = {"value": F.lower, "write": _restore_case}
# Zeros are treated as formatting, so an address is the same entity with or without them. The first
# group is preserved because it identifies the address type.
_HEX_GROUP_OPTIONS = {
    "draw": lambda template, seed: _randomize_characters(
        template, seed, [(".", "123456789abcdef")]
    ),
    "value": lambda body: F.regexp_replace(F.lower(body), "[^1-9a-f]", ""),
    "write": _restore_zeros,
    "lead": _HEXTET,
    "is_valid": lambda mention: mention.rlike("[:-].*[1-9A-Fa-f]"),
}

# In priority order: if several types match at the same position, the first one is used.
STRUCTURED_TYPES = (
    EntityType(
        "email",
        r"[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+@(?:[\p{LC}\p{N}-]{1,63}\.){1,8}\p{LC}{2,24}",
        tail=r"\.\p{L}+",
        **_CASE_OPTIONS,
    ),
    EntityType(
        "secret",
        rf"{_SECRET_LABEL}(?={_SECRET_CHARACTER}{{0,255}}\d){_SECRET_CHARACTER}{{6,}}(?<!\.)"
        r"|AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}",
        _generate_code,
        lead=f"{_SECRET_LABEL}|AKIA|gh._",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d ?[0-9A-Z]{4}(?: ?\d[0-9A-Z]{3}){1,6}(?: ?\d{1,3})?",
        _generate_iban,
        is_valid=lambda mention: _iban_remainder(_alphanumerics(mention)) == 1,
        **_SEPARATOR_OPTIONS,
    ),
    EntityType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
        is_valid=lambda mention: _luhn_remainder(_alphanumerics(mention)) == 0,
        **_SEPARATOR_OPTIONS,
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}", _generate_number, **_SEPARATOR_OPTIONS),
    EntityType(
        "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ip_address
    ),
    EntityType(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}"
        # Avoid matching slice syntax such as rows[2000::2].
        rf"|(?:[23]\p{{XDigit}}|(?i:f[cde]))\p{{XDigit}}{{2}}(?<!\w\[....)"
        rf"(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
        **_HEX_GROUP_OPTIONS,
    ),
    EntityType(
        "mac",
        r"\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}(?<![\d-]{17})(?![:-]\p{XDigit})",
        **_HEX_GROUP_OPTIONS,
    ),
    EntityType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:\)?[ .-]?\(?\d){7,14}",
        _generate_number,
        lead=r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)|1(?=(?:\D*\d){10})",
        **_SEPARATOR_OPTIONS,
    ),
    EntityType(
        "street",
        rf"(?=\d)(?<!\b[Ii]n ){_HOUSE_NUMBER} {_PLACE_NAME} (?:{_ENGLISH_STREETS})"
        rf"|{_HOUSE_NUMBER},? (?i:{_FRENCH_STREETS}) {_PLACE_NAME}"
        rf"|(?:(?i:{_SPANISH_STREETS}) {_PLACE_NAME},?|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREETS}))"
        rf" {_HOUSE_NUMBER}(?![ .-]\d{{2,4}}[ .-]\d|\.\d)",
        _generate_street_address,
        **_CASE_OPTIONS,
    ),
)
# Prefilter: every structured mention contains one of these, which are far cheaper to search for.
STRUCTURED_HINT = r"[0-9@:_-]|AKIA"
NAME = EntityType(
    "name", _NAME_WORD, tail=f"(?<=..)(?:{_GENDER_ENDINGS})", **_CASE_OPTIONS
)
GIVEN_NAME = EntityType("given_name", _NAME_WORD, **_CASE_OPTIONS)
# Prefilter for person names: a name follows a title or another name.
PERSON_HINT = r"[\p{Lu}гκ]\S{0,40}+ \p{Lu}"
ENTITY_TYPES = (*STRUCTURED_TYPES, NAME, GIVEN_NAME)


def build_person_pattern(given_names: Sequence[Sequence[str]]) -> str:
    """Build a regex for a surname after a title or known given names; its only group captures the names."""
    given_pattern = (
        "|".join(re.escape(name) for pool in given_names for name in pool) or "(?!)"
    )
    title_pattern = rf"(?:(?:{_TITLES})\.? ){{1,3}}"
    first_names = rf"{_NAME_WORD}(?: (?:{given_pattern})(?= \p{{Lu}}))?"
    # The lookahead on the first letter lets most words skip the alternation of titles and names.
    prefix = rf"(?=[\p{{Lu}}гκ]){WORD_START}(?:{title_pattern}|(?=(?:{given_pattern}) {_NAME_WORD}))"
    return rf"{prefix}({first_names}(?: {_NAME_WORD})?){WORD_END}"


def classify_mention(mention: Column, is_given_name: Column) -> Column:
    """Return the name of a mention's entity type, or null if it fails that type's checksum."""
    branches = (
        (
            mention.rlike(f"^(?:{entity_type.pattern})$")
            & entity_type.is_valid(mention),
            entity_type.name,
        )
        for entity_type in (*STRUCTURED_TYPES, NAME)
    )
    return _case_when([(is_given_name, GIVEN_NAME.name), *branches])


def dispatch_by_entity_type(build_expr: Callable[[EntityType], Column]) -> Column:
    """Build a CASE expression that applies ``build_expr`` to the entity type in the ``kind`` column."""
    return _case_when(
        (F.col("kind") == entity_type.name, build_expr(entity_type))
        for entity_type in ENTITY_TYPES
    )
