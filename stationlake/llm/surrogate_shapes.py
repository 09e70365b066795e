"""Column expressions that generate surrogates preserving type, gender, script and format.

An entity's *value* is the canonical form shared by all its mentions, such as the digits of a card
number. A *surrogate* is a synthetic value in the same canonical form, and :func:`format_surrogate`
formats it to match a given mention.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.entities import (
    ACCESS_KEY_PATTERNS,
    NAME_SUFFIXES,
    LETTERS,
    GIVEN_NAMES,
)

_DIGITS = "0123456789"
_NUMERIC_KINDS = ["card", "ssn", "phone", "iban"]

# A phone number's last digits identify it, with or without a country code or trunk prefix.
_PHONE_DIGITS = 9

# Widen an entity's candidate space after this many collisions to avoid exhausting it.
_ATTEMPTS_PER_WIDTH = 4


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its entity's canonical value."""
    stripped = F.regexp_replace(mention, "[^0-9A-Z]", "")
    return (
        F.when(kind == "phone", F.right(stripped, F.lit(_PHONE_DIGITS)))
        .when(kind.isin(_NUMERIC_KINDS), stripped)
        .otherwise(F.lower(mention))
    )


def generate_surrogate(
    kind: Column, value: Column, attempt: Column, seed: Column, key: str
) -> Column:
    """Generate a surrogate for a value from this attempt's keyed ``seed``."""
    width = (attempt / _ATTEMPTS_PER_WIDTH).cast("int")
    return (
        F.when(kind.isin(list(NAME_SUFFIXES)), _generate_name(kind, value, seed, width))
        .when(kind == "email", _generate_email(value, seed, width, key))
        .when(kind == "access_key", _generate_access_key(value, seed))
        .when(kind == "ipv4", _generate_ipv4(value, seed, width))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(value.rlike("^[0-9a-f:]+$"), _scramble(value, seed, {"[a-f]": "abcdef"}))
        .otherwise(_scramble(value, seed, _build_letter_classes()))
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match a mention's separators and casing."""

    def fill_template(character: Column, index: Column) -> Column:
        remaining = F.regexp_count(F.substr(mention, index + 1), F.lit("[0-9A-Z]"))
        is_replaceable = character.rlike("[0-9A-Z]") & (
            remaining <= F.length(surrogate)
        )
        return F.when(is_replaceable, F.substring(surrogate, -remaining, 1)).otherwise(
            character
        )

    def match_case(character: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(character)).otherwise(
            character
        )

    return (
        F.when(kind.isin(_NUMERIC_KINDS), _map_characters(mention, fill_template))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(kind.isin(list(NAME_SUFFIXES)), F.initcap(surrogate))
        .otherwise(
            F.array_join(
                F.zip_with(F.split(surrogate, ""), F.split(mention, ""), match_case), ""
            )
        )
    )


def _generate_name(kind: Column, value: Column, seed: Column, width: Column) -> Column:
    """Pick a predefined name of the same kind and script.

    After repeated collisions, fall back to progressively longer synthetic names.
    """
    script = (
        F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic")
        .when(value.rlike(r"\p{IsGreek}"), "greek")
        .otherwise("latin")
    )

    def sample_from(table: Mapping[str, Mapping[str, str]]) -> Column:
        options_by_key = {
            f"{name_kind} {name_script}": F.split(F.lit(" ".join(words.split())), " ")
            for name_kind, by_script in table.items()
            for name_script, words in by_script.items()
        }
        options = _look_up(options_by_key, F.concat_ws(" ", kind, script))
        return F.get(options, _random_int(F.size(options), seed, F.lit("choice")))

    vowels, consonants = (
        _look_up(
            {name: F.lit(letters[index]) for name, letters in LETTERS.items()}, script
        )
        for index in (0, 1)
    )
    stem = F.transform(
        F.sequence(F.lit(0), 2 * width),
        lambda pos: _random_char(
            F.when(pos % 2 == 0, consonants).otherwise(vowels), seed, pos
        ),
    )
    synthetic_name = F.concat(F.array_join(stem, ""), sample_from(NAME_SUFFIXES))
    return F.coalesce(F.when(width == 0, sample_from(GIVEN_NAMES)), synthetic_name)


def _generate_email(value: Column, seed: Column, width: Column, key: str) -> Column:
    """Generate an email address with the same format under a reserved example domain.

    Addresses that share a domain map to the same surrogate domain.
    """
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    local_part = _scramble(
        F.concat(local_part, F.repeat(F.lit("0"), width)), seed, _build_letter_classes()
    )
    host_seed = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("host"), domain), 256)
    host = _scramble(
        F.substring_index(domain, ".", 1), host_seed, _build_letter_classes()
    )
    tld = F.substring_index(domain, ".", -1)
    tld = F.when(tld.isin("net", "org"), tld).otherwise("com")
    return F.concat(local_part, F.lit("@"), host, F.lit(".example."), tld)


def _generate_access_key(value: Column, seed: Column) -> Column:
    """Generate an access key, keeping the issuer prefix and randomizing the rest."""
    prefix = F.regexp_extract(value, f"^(?i:{'|'.join(ACCESS_KEY_PATTERNS)})", 0)
    suffix = F.substr(value, F.length(prefix) + 1)
    return F.concat(prefix, _scramble(suffix, seed, _build_letter_classes()))


def _generate_ipv4(value: Column, seed: Column, width: Column) -> Column:
    """Generate octets with the original digit counts, or any octets after repeated collisions."""

    def generate_octet(original: Column, index: Column) -> Column:
        num_digits = F.when(width == 0, F.length(original)).otherwise(0)
        lower_bound = F.lit([0, 0, 10, 100])[num_digits]
        range_size = F.lit([256, 10, 90, 156])[num_digits]
        return (lower_bound + _random_int(range_size, seed, index)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""
    middle = _scramble(F.substring(value, 2, F.length(value) - 2), seed, {})
    payload = F.concat(F.substring(value, 1, 1), middle)
    # Luhn doubles every other digit and sums the product's digits; these are the results for 0-9.
    doubled_digit_sums = "0246813579"
    terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: F.when(index % 2 == 1, digit).otherwise(
            F.translate(digit, _DIGITS, doubled_digit_sums)
        ),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, digit: acc + digit.cast("int"))
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with valid check digits (ISO 13616), keeping country and bank letters."""
    country = F.substring(value, 1, 2)
    account = _scramble(F.substr(value, F.lit(5)), seed, {})

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _build_letter_classes() -> dict[str, str]:
    """Map regex letter classes to replacements of the same script and type (vowel or consonant)."""
    classes = {f"[{vowels}]": vowels for vowels, _ in LETTERS.values()}
    classes |= {
        rf"\p{{Is{script}}}": consonants for script, (_, consonants) in LETTERS.items()
    }
    return classes | {r"\p{L}": LETTERS["latin"][1]}


def _scramble(value: Column, seed: Column, classes: Mapping[str, str]) -> Column:
    """Replace digits and characters matching ``classes`` with random ones of the same class."""

    def replace_character(character: Column, index: Column) -> Column:
        alphabet = F.when(character.between("0", "9"), _DIGITS)
        for pattern, letters in classes.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        return _random_char(alphabet.otherwise(character), seed, index)

    return _map_characters(value, replace_character)


def _map_characters(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(value, ""), func), "")


def _look_up(table: Mapping[str, Column], key: Column) -> Column:
    entries = (part for name, value in table.items() for part in (F.lit(name), value))
    return F.try_element_at(F.create_map(*entries), key)


def _random_char(alphabet: Column, seed: Column, salt: Column) -> Column:
    return F.substring(alphabet, _random_int(F.length(alphabet), seed, salt) + 1, 1)


def _random_int(upper_bound: Column, seed: Column, salt: Column) -> Column:
    """Return a seeded random integer in ``[0, upper_bound)``, independent for each ``salt``."""
    return F.pmod(F.xxhash64(seed, salt), upper_bound).cast("int")
