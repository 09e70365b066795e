"""Tests for PII replacement. All names, addresses, numbers and secrets are synthetic."""

import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from stationlake.llm.entities import (
    NAME_SUFFIXES,
    IDENTIFIER_PATTERNS,
    GIVEN_NAMES,
    PERSON_PATTERN,
    SECRET_PATTERN,
    PII_PREFILTER_PATTERN,
)
from stationlake.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records, collect_sorted_tuples

KEY = "made-up key"
LONG_TEXT = generate_text(0, 150_000)
TEXTS = {
    "email": "Write to jo.doe7@mail.example.org, or JO.DOE7@MAIL.EXAMPLE.ORG.",
    "phone": "Call +1 (212) 555-0142 or 212.555.0142 or +44 20 7946 0958.",
    "card": "4111111111111111 is 4111 1111 1111 1111",
    "iban": "DE89 3704 0044 0532 0130 00",
    "addresses": "192.0.2.17 2001:db8:85a3::8a2e:370:7334",
    "others": 'SSN 078-05-1120, api_key = "0123456789abcdef0123"',
    "keys": f"Use AKIA{'MADEUP12' * 2}, AKIA{'MADEUPXY' * 2} or ghp_{'MadeUp123' * 4}.",
    "key again": f"AKIA{'MADEUP12' * 2}!!",
    "people": "Mary Smith met John Smith. Ms. Smith thanked John and Mary.",
    "elsewhere": "Mary Smith has jo.doe7@mail.example.org",
    "titled": "Mrs. Xanthe O'Neil-Brown",
    "scripts": "Анна Петрова, Иван Петров, Νίκος Παπαδόπουλος",
    "clean": "License Version 2.0 of 2004-01-15 12:30:45; pi 3.1415926535897932; 1.2.3.4.5",
    "long": f"{LONG_TEXT} 192.0.2.17",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def rows(spark):
    docs = add_conflicting_columns(
        spark.createDataFrame([*TEXTS.items()] * 2, "name string, text string")
    )
    result = replace_personal_data(docs.selectExpr("*", "'old' AS n_replaced"), KEY)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
    return collect_records(result)


@pytest.fixture(scope="module")
def new(rows):
    return {row["name"]: row["text"] for row in rows}


def shape(text):
    return re.sub(r"\d", "9", text)


def is_like(name, kind, script):
    known_names = GIVEN_NAMES.get(kind, {}).get(script, "").split()
    return name.istitle() and (
        name.lower() in known_names
        or name.endswith(tuple(NAME_SUFFIXES[kind][script].split()))
    )


def test_preserves_rows_and_text_without_pii(rows, new):
    assert len(rows) == 2 * len(TEXTS) and preserves_conflicting_columns(rows)
    assert all(row["text"] == new[row["name"]] for row in rows)
    assert {name for name in TEXTS if new[name] == TEXTS[name]} == {
        "clean",
        "empty",
        "null",
    }
    assert {row["name"] for row in rows if row["n_replaced"] == 0} == {
        "clean",
        "empty",
        "null",
    }
    assert new["long"] == f"{LONG_TEXT} {new['addresses'].split()[0]}"


def test_email_surrogate_preserves_format_across_casing_and_documents(new):
    lower_email, upper_email = re.fullmatch(
        r"Write to (\w\w\.\w{3}\d@\w{4}\.example\.org), or (.*)\.", new["email"]
    ).groups()
    assert lower_email.upper() == upper_email and lower_email not in TEXTS["email"]
    assert new["elsewhere"].endswith(lower_email)


def test_numeric_surrogates_preserve_format_and_have_valid_check_digits(new):
    assert all(
        shape(new[name]) == shape(TEXTS[name]) for name in ("phone", "card", "iban")
    )
    us_intl, us_national, uk_intl = (
        re.sub(r"\D", "", part) for part in new["phone"].split("or")
    )
    assert (
        us_intl == "1" + us_national
        and uk_intl.startswith("44")
        and "555" not in us_national
    )
    card, spaced_card = new["card"].split(" is ")
    assert card == spaced_card.replace(" ", "") and card[0] == "4"
    assert (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    iban = new["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(address).version for address in new["addresses"].split()
    ] == [4, 6]
    assert not set(new["addresses"].split()) & set(TEXTS["addresses"].split())
    ssn, secret = re.fullmatch(
        r'SSN (\d{3}-\d\d-\d{4}), api_key = "([0-9a-f]{20})"', new["others"]
    ).groups()
    assert ssn not in TEXTS["others"] and secret not in TEXTS["others"]


def test_access_key_surrogates_preserve_only_prefix_and_format(new):
    pattern = (
        r"Use (AKIA[A-Z\d]{16}), (AKIA[A-Z]{16}) or (ghp_(?:[A-Za-z]{6}\d{3}){4})\."
    )
    keys = re.fullmatch(pattern, new["keys"]).groups()
    assert len(set(keys)) == 3 and "madeup" not in new["keys"].lower()
    assert new["key again"] == f"{keys[0]}!!"


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Ms\. \2 thanked \3 and \1\."
    female_name, surname, male_name = re.fullmatch(pattern, new["people"]).groups()
    assert not {female_name, surname, male_name} & {"Mary", "Smith", "John"}
    assert is_like(female_name, "female", "latin") and is_like(
        male_name, "male", "latin"
    )
    assert new["elsewhere"].startswith(f"{female_name} {surname} has")
    title, given_name, family_name = new["titled"].split()
    assert (
        title == "Mrs."
        and is_like(given_name, "female", "latin")
        and is_like(family_name, "surname", "latin")
    )
    kinds = ["female", "female_surname", "male", "surname", "male", "surname"]
    scripts = ["cyrillic"] * 4 + ["greek"] * 2
    assert all(map(is_like, re.findall(r"\w+", new["scripts"]), kinds, scripts))


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_ranges(
    spark_at_scale,
):
    values = [("female", name) for name in GIVEN_NAMES["female"]["latin"].split()]
    values += [("surname", f"name{i}") for i in range(150)]
    values += [("ipv4", ".".join(f"{i:04d}")) for i in range(0, 10_000, 4)]
    entities_df = spark_at_scale.createDataFrame(
        values * 2, "kind string, value string"
    )
    assignments = collect_sorted_tuples(assign_surrogates(entities_df, KEY))
    assert [row[:2] for row in assignments] == sorted(values)
    assert len({row[2] for row in assignments} - {value for _, value in values}) == len(
        values
    )


def test_surrogates_are_deterministic_per_key(spark_at_scale, new):
    docs = create_texts_df(spark_at_scale, [TEXTS["card"]])
    assert collect_sorted_tuples(replace_personal_data(docs, KEY), "text") == [
        (new["card"],)
    ]
    assert collect_sorted_tuples(replace_personal_data(docs, "another"), "text") != [
        (new["card"],)
    ]


def test_pii_prefilter_has_no_false_negatives(spark):
    mentions = [
        *(text for name, text in TEXTS.items() if text and name != "long"),
        *("é@é.fr", "0.0.0.0", "ab:cd::ef", "GB29NWBK60161331", "3782 822463 10005"),
        *(
            "(212)555-0142",
            "+3 3 1 2 3 4 5 6",
            "078-05-1120",
            "госпожа Орлова",
            "κυρία Νίκου",
        ),
        *(
            "ASIA" + "Z" * 16,
            "AIza" + "-" * 35,
            "ghs_" + "z" * 30,
            "sk_test_" + "z" * 16,
        ),
        *("xoxb-1" + "z-" * 8, f"Bearer {'z/' * 8}1", f"token:   '{'z+' * 8}z1'"),
    ]
    rng = random.Random(0)

    def mutate(text):
        start = rng.randrange(len(text))
        return (
            text[:start]
            + rng.choice(["", *" .-:_+9aZ𝐀"])
            + text[start + rng.randrange(3) :]
        )

    texts = mentions + [mutate(text) for text in mentions * 200]
    patterns = {
        **IDENTIFIER_PATTERNS,
        "secret": SECRET_PATTERN,
        "person": PERSON_PATTERN,
        "trace": PII_PREFILTER_PATTERN,
    }
    match_columns = [
        F.col("text").rlike(pattern).alias(name) for name, pattern in patterns.items()
    ]
    match_rows = collect_records(create_texts_df(spark, texts).select(*match_columns))
    assert all(any(row[name] for row in match_rows) for name in patterns)
    assert all(row["trace"] for row in match_rows if any(row.values()))


def test_pii_prefilter_ignores_ordinary_numbers(spark):
    docs = create_texts_df(
        spark, ["Note: in 2024, 15 of 1,200 Ants ran 3.5 m by 12:30.", LONG_TEXT]
    )
    assert docs.where(F.col("text").rlike(PII_PREFILTER_PATTERN)).isEmpty()


def test_empty_input_returns_empty_output(spark):
    assert replace_personal_data(create_texts_df(spark, []), KEY).isEmpty()
