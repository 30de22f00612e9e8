"""Finding personal data in text, with regular expressions in SQL functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from areacast.llm import names as lists
from areacast.llm.names import HAN, SCRIPTS, TITLES

# Thai and East Asian scripts have no spaces, so their characters don't continue a word.
_EXCLUDE_UNSPACED_SCRIPTS = r"&&[^\u0E00-\u0E7F\u2E80-\uD7FF]"
_LETTER = rf"[\p{{L}}{_EXCLUDE_UNSPACED_SCRIPTS}]"
_SYMBOL = rf"[\p{{L}}\p{{N}}{_EXCLUDE_UNSPACED_SCRIPTS}]"
_START, _END = f"(?<!{_SYMBOL})", f"(?!{_SYMBOL})"
_NO_FRACTION = r"(?<!\d\.)"
_NO_DECIMALS = r"(?!\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = rf"{_SYMBOL}[{_SYMBOL}._%+-]{{0,63}}+"
_DOMAIN_LABEL = rf"[{_SYMBOL}-]{{1,63}}"
_SECRET_NAME = (
    r"(?:(?i:(?:api|access|secret)[_-]?key|pass(?:word|wd|phrase)|secret|token)"
    r"[\"']? {0,3}[=:] {0,3}[\"']?|Bearer )"
)
_SECRET_VENDOR_PREFIX = r"AKIA|gh[opsu]_|sk-|xox[abp]-"
# All that stands in quotes, or else a word with a digit or an odd symbol inside.
_SECRET_VALUE = (
    r"(?<=\")[^\"\n]{6,}+(?=\"|$)|(?<=')[^'\n]{6,}+(?='|$)"
    r"|(?=[\w+/=.-]{0,64}(?:\d|[!#$%&*?@^~]++\w))[!-~&&[^\"']]{6,}(?<![.,;:)])"
)
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}"

# The lengths of European bank account numbers (IBAN), and the countries that use each.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBANS = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# What each kind of identifier looks like. Where several match, the first one listed wins.
IDENTIFIERS = {
    "email": rf"{_MAILBOX}@(?:{_DOMAIN_LABEL}\.){{1,8}}{_LETTER}{{2,24}}",
    "secret": rf"{_SECRET_NAME}(?:{_SECRET_VALUE})|(?:{_SECRET_VENDOR_PREFIX})[A-Za-z0-9_-]{{16,}}+",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBANS})",
    "ipv6_address": (
        rf"[23Ff]\p{{XDigit}}{{3}}(?:(?::{_HEX_GROUP}){{7}}"
        rf"|(?=[:\p{{XDigit}}]{{0,34}}\d)(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})"
    ),
    "mac_address": (
        rf"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?=-[\d-]{{0,13}}[A-Fa-f])(?:-{_HEX_PAIR}){{5}})"
    ),
    "card": (
        rf"{_NO_FRACTION}(?:[2-6]\d{{3}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}})"
    ),
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"{_NO_FRACTION}{_OCTET}(?:\.{_OCTET}){{3}}{_NO_DECIMALS}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,14}"
        r"|(?<!\d[ .-])0[1-9](?:\d{1,3}[ -]\d{3,4}[ -]\d{3,4}|(?:[ .]\d\d){4})(?![ .-]\d)"
    ),
}
_NUMBER_KINDS = ("card", "national_id", "ip_address", "phone")

# The kinds whose spellings may differ in their separators, and in their case.
SEPARATED_KINDS = ("iban", "mac_address", "card", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6_address", "mac_address")

# In capitals, a shorter name can't be told from an abbreviation.
_MIN_UPPERCASE_LENGTH = 4

# The beginnings that identify nobody and stay: a secret's label, and a country's calling code.
_PRESERVED_PREFIXES = {
    "secret": f"^(?:{_SECRET_NAME}|{_SECRET_VENDOR_PREFIX})",
    "phone": r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
}


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_GIVEN_NAMES = {
    "female": [name for script in (*SCRIPTS, HAN) for name in script.female_names],
    "male": [name for script in (*SCRIPTS, HAN) for name in script.male_names],
}
_KNOWN_GIVEN_NAME = _any_of(
    name for script in SCRIPTS for name in script.female_names + script.male_names
)
_TITLE = _any_of(title for titles in TITLES.values() for title in titles) + r"\.? "
_OPENER = _any_of(lists.LEADING_WORDS) + ",? "
_PARTICLES = f"(?:{_any_of(lists.PARTICLES)}[ -]){{0,2}}"
_INITIAL = r"\p{Lu}\. "
_INITIALS = f"(?:{_INITIAL}){{2,3}}"
_NAME = rf"(?!{_TITLE})(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-?\p{{Lu}}\p{{Ll}}{{1,30}}+)?+"
_NAME_SEPARATOR = f" (?:{_INITIAL}){{0,2}}{_PARTICLES}"
_NAME_CANDIDATE = f"(?!{_OPENER}|{_any_of(lists.NAME_STOPWORDS)}{_END}){_NAME}(?<!{_any_of(lists.NON_NAME_SUFFIXES)})"
_NO_WORD_BEFORE = r"(?<!\p{Lu}\p{Ll}{1,30} )"
_NO_WORD_AFTER = r"(?! \p{Lu}\p{Ll})"
# Any word has a capital at the start of a sentence, so there it takes a further sign of a person.
_MID_SENTENCE = r"(?<=[^.!?\s] |\S)"
_ACTION_VERB = rf" (?:{_any_of(lists.ACTION_VERBS)}|\p{{Ll}}{{3,20}}ed){_END}"
_PERSON_CONTEXT = (
    rf"{_NAME}(?:{_NAME_SEPARATOR}{_NAME}|{_ACTION_VERB}|, who|['’]s| [<(]|\R|$)"
)

# How a person's name is told. The first of these that matches wins.
_PERSON_PATTERNS = {
    "after a title": f"(?:{_TITLE}){{1,2}}(?:{_INITIAL}){{0,2}}{_NAME}(?:{_NAME_SEPARATOR}{_NAME}){{0,2}}",
    "by a known given name": f"{_KNOWN_GIVEN_NAME}{_NAME_SEPARATOR}{_NAME}(?:{_NAME_SEPARATOR}{_NAME_CANDIDATE}){{0,2}}",
    "surname first": f"{_NO_WORD_BEFORE}{_NAME_CANDIDATE}, {_KNOWN_GIVEN_NAME}{_END}(?!{_NAME_SEPARATOR}{_NAME})",
    "after initials": f"(?:{_MID_SENTENCE}|(?={_INITIALS}{_PERSON_CONTEXT})){_INITIALS}{_NAME_CANDIDATE}",
    "by shape": (
        f"{_NO_WORD_BEFORE}(?:{_OPENER}){{0,2}}"
        f"(?:{_MID_SENTENCE}|(?={_NAME}(?: {_INITIAL}|{_NAME_SEPARATOR}{_PERSON_CONTEXT})))"
        rf"(?<first>{_NAME_CANDIDATE})(?! \k<first>{_END})"
        f"(?:{_NAME_SEPARATOR}{_NAME_CANDIDATE}){{1,2}}+{_NO_WORD_AFTER}"
    ),
}
_TWO_CAPITALS_LOOKAHEAD = (
    r"(?=\p{Lu}[\p{L}'’-]{0,64}+[.,]? (?:\p{Ll}{2,3}[ -]){0,2}\p{Lu})"
)
_ARABIC_PERSON = rf"{_KNOWN_GIVEN_NAME}(?: (?:بن )?(?:{_KNOWN_GIVEN_NAME}|ال\p{{IsArabic}}{{2,20}}){_END}){{1,2}}"
_HAN_PERSON = (
    f"[{''.join(HAN.male_surnames)}](?:\\p{{IsHan}}{{1,2}}(?={_any_of(lists.HAN_TITLES)})"
    f"|[{''.join(HAN.female_names + HAN.male_names)}]{{1,2}})"
)
_PERSON = (
    f"{_TWO_CAPITALS_LOOKAHEAD}{_START}{_any_of(_PERSON_PATTERNS.values())}{_END}"
    rf"|(?=[\u0600-\u9FFF])(?:{_START}{_ARABIC_PERSON}|{_HAN_PERSON})"
)
_NAME_PART = rf"{_NAME}|\p{{Lu}}(?=\.)|(?<!\S)(?!بن )\p{{Lo}}+"


def extract_names(text: Column) -> Column:
    """Each ``name`` that is part of a person's name, with its ``kind`` and ``gender``.

    Besides titles and known given names, two or three capitalised words in a row count as a person
    unless one of them is a word for a place, a body or a thing. Two that begin a sentence count
    only before a verb, a possessive or the like. That errs towards replacing.
    """

    def parts(person: Column) -> Column:
        bare = regexp_replace(person, f"^(?:{_TITLE}|{_OPENER})+", "")
        words = regexp_extract_all(bare, lit(_NAME_PART), 0)
        title = split(person, "[. ]")[0]
        given = when(_is_han(bare), right(bare, lit(1)))
        given = given.when(bare.contains(","), get(words, 1)).otherwise(get(words, 0))
        hints = [
            *((title.isin(TITLES[sex]), sex) for sex in _GIVEN_NAMES),
            *((given.isin(_GIVEN_NAMES[sex]), sex) for sex in _GIVEN_NAMES),
            *(
                (bare.rlike(f"{_any_of(lists.GENDERED_SUFFIXES[sex])}$"), sex)
                for sex in _GIVEN_NAMES
            ),
        ]
        gender = coalesce(*(when(*hint) for hint in hints), lit("unknown")).alias(
            "gender"
        )
        surname_place = when(bare.contains(","), 0).otherwise(size(words) - 1)

        def described(word: Column, place: Column) -> Column:
            kind = when(F.length(word) == 1, "initial").when(_is_han(word), "han_name")
            kind = kind.when(place == surname_place, "surname").otherwise("given_name")
            return struct(word.alias("name"), gender, kind.alias("kind"))

        return transform(words, described)

    people = array_distinct(regexp_extract_all(text, lit(_PERSON), 0))
    return sort_array(array_distinct(flatten(transform(people, parts))))


def build_mention_pattern(names: Column) -> Column:
    """Matches identifiers, and these names wherever they stand, even alone or in capitals.

    Initials and names that are ordinary words match only next to a title or another of the names.
    """
    numbers = "|".join(IDENTIFIERS[kind] for kind in _NUMBER_KINDS)
    others = "|".join(
        IDENTIFIERS[kind] for kind in IDENTIFIERS if kind not in _NUMBER_KINDS
    )
    identifiers = rf"{others}|(?=[\d+(])(?:{numbers})"

    def needs_company(name: Column) -> Column:
        return (F.length(name) == 1) | name.isin(lists.COMMON_WORD_NAMES)

    def choices(some: Column) -> Column:
        long_ones = F.filter(some, lambda name: F.length(name) >= _MIN_UPPERCASE_LENGTH)
        return sort_array(array_union(some, transform(long_ones, upper)), asc=False)

    bound = F.filter(names, needs_company)
    in_company = format_string(
        rf"(?=%1$s)(?:(?<={_TITLE}|{_INITIAL}|(?:%2$s),? )(?:%1$s)"
        rf"|(?:%1$s)(?=(?:,|(?<=\p{{Lu}})\.)? {_PARTICLES}(?:%2$s){_END}))",
        *(array_join(choices(some), "|") for some in (bound, names)),
    )
    free = choices(array_except(names, bound))
    either = concat_ws("|", lit(identifiers), free, when(size(bound) > 0, in_company))
    return concat(lit(f"{_START}(?:"), either, lit(f"){_END}"))


def _is_han(name: Column) -> Column:
    return name.rlike(r"^\p{IsHan}")


def classify_identifier(mention: Column) -> Column:
    """The key of ``IDENTIFIERS`` that a mention matched.

    It is null for a name, and for what looks like a card or an account but fails its check.
    """
    tests = {
        kind: mention.rlike(f"^(?:{pattern})$") for kind, pattern in IDENTIFIERS.items()
    }
    tests["card"] &= luhn_sum(regexp_replace(mention, r"\D", "")) % 10 == 0
    tests["iban"] &= iban_remainder(replace(mention, lit(" "))) == 1
    return coalesce(*(when(test, kind) for kind, test in tests.items()))


def luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers, which is a multiple of 10 for a valid one."""

    def term(digit: Column, place: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda so_far, more: so_far + more)


def iban_remainder(account: Column) -> Column:
    """The checksum of an IBAN without spaces, which is 1 for a valid one. A to Z are 10 to 35."""

    def append(so_far: Column, symbol: Column) -> Column:
        return concat(so_far.cast("string"), conv(symbol, 36, 10)).try_cast("int") % 97

    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return aggregate(split(rotated, ""), lit(0), append)


def extract_preserved_prefix(mention: Column, kind: Column) -> Column:
    found = (
        when(kind == name, regexp_extract(mention, pattern, 0))
        for name, pattern in _PRESERVED_PREFIXES.items()
    )
    return coalesce(*found, lit(""))


def normalize_identifier(body: Column, kind: Column) -> Column:
    """What all spellings of an identifier share."""
    bare = regexp_replace(body, r"\P{Alnum}", "")
    symbols = when(kind.isin(*SEPARATED_KINDS), bare).otherwise(body)
    return when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(symbols)).otherwise(symbols)
