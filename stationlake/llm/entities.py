"""Java regular expressions for detecting PII, and the name lists used to build them."""

from __future__ import annotations

# Common given names and surnames by kind and script, used for name detection and as pseudonyms.
GIVEN_NAMES = {
    "female": {
        "latin": """alice amelia ana anna barbara camille carmen charlotte chloé claire elena
            elizabeth emily emma fatima hannah ingrid isabel jane jennifer jessica julia karen laura
            linda lucía maria marie mary maría monika olivia patricia priya sabine sarah sophie
            susan""",
        "cyrillic": "анна екатерина елена ирина мария наталья ольга татьяна",
        "greek": "γεωργία ελένη κατερίνα μαρία σοφία",
    },
    "male": {
        "latin": """ahmed andreas andrew antonio bob carlos charles daniel david françois george
            hans jacques james javier john joseph josé juan jürgen klaus luis manuel matthew michael
            michel miguel paul peter pierre rahul richard robert stefan thomas william wolfgang""",
        "cyrillic": "александр алексей андрей владимир дмитрий иван михаил сергей",
        "greek": "γιάννης γιώργος δημήτρης κώστας νίκος",
    },
    "surname": {
        "latin": """baker bauer bennett carter dubois ferrari fischer garnier hayes jansen keller
            lambert larsen molina moreau navarro novak ortega porter russo silva turner walsh
            weber""",
        "cyrillic": "волков зайцев лебедев морозов орлов соколов",
        "greek": "βλάχος καραγιάννης μακρής παππάς",
    },
}

# Suffixes for synthetic names, by kind and script.
NAME_SUFFIXES = {
    "female": {
        "latin": "a ella ia ina",
        "cyrillic": "ана ина ия",
        "greek": "ία ίνα ούλα",
    },
    "male": {"latin": "ert io old us", "cyrillic": "ей ий ор", "greek": "ίων ιος ιάς"},
    "surname": {
        "latin": "er ez ley son",
        "cyrillic": "ев ин ов",
        "greek": "άκης ίδης όπουλος",
    },
    "female_surname": {
        "latin": "ova ska",
        "cyrillic": "ева ина ова",
        "greek": "άκη ίδου οπούλου",
    },
}
FEMALE_SURNAME_PATTERN = "(?:ova|ska|ева|ина|ова|ская|η|ή|ου)$"

# (vowels, consonants) for each script.
LETTERS = {
    "latin": ("aeiou", "bcdfghklmnprstvz"),
    "cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "greek": ("αεηιο", "βγδθκλμνπρτφ"),
}

# Honorifics, by implied gender.
TITLES = {
    "female": "Frau|Madame|Miss|Mme|Mrs|Ms|Señora|Sra|[Гг]оспожа|[Κκ]υρία",
    "male": "Herr|Monsieur|Mr|Señor|Sir|Sr|[Гг]осподин|[Κκ]ύριος",
    "either": "Dr|Prof",
}

WORD_START = r"(?<![\p{LC}\p{N}])"
WORD_END = r"(?![\p{LC}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}+"

# Documented prefixes of common access keys, each mapped to a pattern for the rest of the key.
ACCESS_KEY_PATTERNS = {
    "A[KS]IA": "[A-Z0-9]{16}",
    "AIza": r"[\w\-]{35}",
    "gh[oprsu]_": "[A-Za-z0-9]{30,}+",
    "[rs]k_(?:live|test)_": "[A-Za-z0-9]{16,}+",
    "xox[abprs]-": r"\d[A-Za-z0-9\-]{15,}+",
}

# Identifiers detectable by format alone, in order of match precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{LC}\p{N}][\p{LC}\p{N}._%+\-]{0,127}+@(?:[\p{L}\p{N}\-]++\.){1,8}\p{LC}{2,24}",
    "access_key": "|".join(
        prefix + rest for prefix, rest in ACCESS_KEY_PATTERNS.items()
    ),
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"{_HEX}:(?:(?:{_HEX}:){{6}}|(?:{_HEX}:){{1,5}}:(?:{_HEX}:){{0,4}}){_HEX}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{15,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?1[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
    r"|\+\d(?:[ \-()]{0,2}\d){7,14}",
}

# A secret is a long token that contains a digit and follows a keyword such as "password".
SECRET_PATTERN = (
    r"(?=[\w+/\-]{16})"
    r"""(?<=(?i:key|password|secret|token)["']? {0,3}[=:] {0,3}["']?|Bearer )"""
    r"(?=[A-Za-z_+/\-]*+\d)[\w+/\-]++"
)

# No identifier starts at or inside a plain word. Checking this first avoids trying every pattern.
_SKIP_PLAIN_WORDS = "(?<![a-z])(?![a-z]*+[ ,])"

ANY_IDENTIFIER_PATTERN = f"{_SKIP_PLAIN_WORDS}{WORD_START}(?:{'|'.join([*IDENTIFIER_PATTERNS.values(), SECRET_PATTERN])}){WORD_END}"

NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}"


def build_given_name_pattern(*kinds: str) -> str:
    """Build a regex matching the capitalized given names of the specified kinds."""
    names = (
        name
        for kind in kinds
        for text in GIVEN_NAMES[kind].values()
        for name in text.split()
    )
    return f"(?:{'|'.join(map(str.capitalize, names))})"


def build_title_pattern(*kinds: str) -> str:
    """Build a regex matching titles of the specified kinds, including the trailing space."""
    return rf"(?:{'|'.join(TITLES[kind] for kind in kinds)})\.? "


# Group 1 captures the name: up to two words after a title, or a known given name and a surname.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}гκ]){WORD_START}"
    rf"(?:(?:{build_title_pattern(*TITLES)}){{1,3}}|(?={build_given_name_pattern('female', 'male')} {NAME_WORD_PATTERN}))"
    rf"((?:{build_given_name_pattern('female', 'male')} (?={NAME_WORD_PATTERN})){{1,3}}{NAME_WORD_PATTERN}"
    rf"|{NAME_WORD_PATTERN}(?: {NAME_WORD_PATTERN})?){WORD_END}"
)

# Every identifier contains or follows one of these patterns. Add one for each new identifier type.
_PREFILTER_PATTERNS = {
    "email": "@",
    "access_key": r"[A_\d][\w\-]{15}",
    "ipv4": r"\d\.\d{1,3}\.\d",
    "ipv6": f":{_HEX}:",
    "number": r"\d[ .\-]?\d{4}|\+\d",
    "secret": r"""[=:] {0,3}["']?[\w+/\-]{16}|Bearer """,
}

# Matches every text containing an identifier or a person's name, with few false positives. It
# starts with a simple character class, which the regex engine scans for several times faster, and
# evaluates the full patterns only at those positions.
PII_PREFILTER_PATTERN = rf"[0-9@:=+_\p{{Lu}}гκ](?<=(?={'|'.join([*_PREFILTER_PATTERNS.values(), PERSON_PATTERN])}).)"
