"""Making up values of the same kind, script, gender and format as real ones, in SQL functions."""

import string
from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from areacast.llm.entities import SEPARATED_KINDS, iban_remainder, luhn_sum
from areacast.llm.names import HAN, SCRIPTS, Script

# So many attempts draw a name from the lists. Later ones coin a name, and those don't run out.
LISTED_NAME_ATTEMPTS = 4

_SPECIAL_CHARS = "!#$%&*?^~"


def keyed_seed(secret: str) -> Column:
    """The seed of an entity's ``attempt``. It can't be predicted or checked without ``secret``."""
    parts = lit(secret), "kind", col("attempt").cast("string"), "value"
    return sha2(concat(lit(secret), sha2(concat_ws("\x00", *parts), 256)), 256)


def surrogate() -> Column:
    """The stand-in that a row's ``seed`` gives for its canonical ``value``.

    It follows the row's ``kind``, ``gender`` and ``attempt``, and for an e-mail address the made-up
    ``mailbox_names``. Each step of ``growth`` leads to a larger format.
    """
    kind = col("kind")
    value = col("value")
    growth = col("growth")
    digits = repeat(lit("0"), growth)

    def from_seed(seed: Column) -> Column:
        grown = concat(value, digits)
        address = replace(value, lit("@"), concat(digits, lit("@")))
        return (
            when(kind == "email", _generate_email(seed, address, col("mailbox_names")))
            .when(kind == "card", _generate_card_number(seed, grown))
            .when(kind == "iban", _generate_iban(seed, grown))
            .when(kind == "ip_address", _generate_ip_address(seed, value, growth))
            .when(
                kind == "han_name", _generate_han_name(seed, F.length(value) + growth)
            )
            .when(
                kind.isin("given_name", "surname"),
                _generate_name(seed, kind, value, growth),
            )
            .when(
                kind == "initial",
                _randomize_alphanumeric(seed, repeat(value, growth + 1)),
            )
            .otherwise(_randomize_alphanumeric(seed, grown))
        )

    # As a lambda's argument the seed is computed once, however often it is used.
    return transform(array("seed"), from_seed)[0]


def match_mention_format(stand_in: Column, body: Column, kind: Column) -> Column:
    """A canonical surrogate with the separators or the capitals of the mention it replaces."""
    cased = when(body == upper(body), upper(stand_in)).otherwise(stand_in)
    separated = interleave_text(split(body, r"\p{Alnum}"), split(cased, ""))
    return when(kind.isin(*SEPARATED_KINDS), separated).otherwise(cased)


def interleave_text(gaps: Column, fillings: Column) -> Column:
    """The first gap, the first filling, the second gap and so on, as one text."""
    pairs = zip_with(gaps, fillings, lambda gap, filling: concat_ws("", gap, filling))
    return array_join(pairs, "")


def _random_index(seed: Column, place: Column, choices: Column | int) -> Column:
    return pmod(xxhash64(seed, place), lit(choices)).cast("int")


def _random_choice(seed: Column, place: Column, choices: Sequence[str]) -> Column:
    return split(lit(" ".join(choices)), " ")[_random_index(seed, place, len(choices))]


def _randomize_chars(seed: Column, value: Column, alphabets: dict[str, str]) -> Column:
    """Each symbol drawn anew from the alphabet of the first pattern that it matches, if any."""

    def redraw(symbol: Column, place: Column) -> Column:
        drawn = (
            when(symbol.rlike(pattern), _random_choice(seed, place, alphabet))
            for pattern, alphabet in alphabets.items()
        )
        return coalesce(*drawn, symbol)

    return array_join(transform(split(value, ""), redraw), "")


def _randomize_alphanumeric(seed: Column, value: Column) -> Column:
    """Digits for digits, and letters for letters of the same script and case."""
    alphabets = {r"\p{N}": string.digits}
    for script in SCRIPTS[1:]:
        alphabets[rf"[\p{{Is{script.name}}}&&\p{{Lu}}]"] = script.letters.upper()
        alphabets[rf"\p{{Is{script.name}}}"] = script.letters
    latin = SCRIPTS[0].letters
    alphabets |= {r"\p{Lu}": latin.upper(), r"\p{Ll}": latin, r"\p{L}": HAN.letters}
    alphabets[f"[{_SPECIAL_CHARS}]"] = _SPECIAL_CHARS
    hexadecimal = {r"\d": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}

    is_hexadecimal = value.rlike(r"^[\p{XDigit}:]+$")
    as_hexadecimal = _randomize_chars(seed, value, hexadecimal)
    return when(is_hexadecimal, as_hexadecimal).otherwise(
        _randomize_chars(seed, value, alphabets)
    )


def _generate_email(seed: Column, address: Column, names: Column) -> Column:
    """Only the top-level domain stays. ``names`` that aren't null become the mailbox's words."""
    rest = _randomize_alphanumeric(seed, regexp_replace(address, r"[^.]+$", ""))

    def named(drawn: Column) -> Column:
        words = regexp_extract_all(drawn, lit(r"\p{L}+"), 0)
        chosen = transform(words, lambda word, place: coalesce(get(names, place), word))
        return interleave_text(split(drawn, r"\p{L}+"), chosen)

    return concat(transform(array(rest), named)[0], substring_index(address, ".", -1))


def _generate_card_number(seed: Column, digits: Column) -> Column:
    """A number of the same network that passes the Luhn check."""
    account = _randomize_chars(
        seed, substring(digits, 2, F.length(digits) - 2), {r"\d": string.digits}
    )
    payload = concat(substring(digits, 1, 1), account)
    check_digit = pmod(-luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _generate_iban(seed: Column, number: Column) -> Column:
    """An account of the same country with valid check digits."""
    alphabets = {r"\d": string.digits, "[A-Z]": string.ascii_uppercase}
    country = substring(number, 1, 2)
    account = _randomize_chars(seed, substr(number, lit(5)), alphabets)
    check = 98 - iban_remainder(concat(country, lit("00"), account))
    return concat(country, lpad(check.cast("string"), 2, "0"), account)


def _generate_ip_address(seed: Column, address: Column, growth: Column) -> Column:
    """Octets keep their widths until that format is full. A fifth comes only after all others."""

    def octet(old: Column, place: Column) -> Column:
        drawn = (
            when(growth > 0, _random_index(seed, place, 256))
            .when(F.length(old) == 1, 1 + _random_index(seed, place, 9))
            .when(F.length(old) == 2, 10 + _random_index(seed, place, 90))
            .otherwise(100 + _random_index(seed, place, 155))
        )
        return drawn.cast("string")

    grown = concat(address, repeat(lit(".0"), growth - 1))
    return array_join(transform(split(grown, r"\."), octet), ".")


def _is_female(seed: Column) -> Column:
    gender = col("gender")
    return (gender == "female") | (
        (gender == "unknown") & (_random_index(seed, lit(-1), 2) == 0)
    )


def _generate_name(seed: Column, kind: Column, name: Column, growth: Column) -> Column:
    """A name of the same kind, script and gender: a listed one, or syllables with its ending."""

    def from_script(field: Callable[[Script], Sequence[str]]) -> Column:
        own = (
            when(name.rlike(rf"^\p{{Is{s.name}}}"), " ".join(field(s)))
            for s in SCRIPTS[1:]
        )
        return split(coalesce(*own, lit(" ".join(field(SCRIPTS[0])))), " ")

    def pick(choices: Column, place: Column) -> Column:
        return choices[_random_index(seed, place, size(choices))]

    is_given = kind == "given_name"
    is_female = _is_female(seed)
    listed = pick(
        when(is_given & is_female, from_script(attrgetter("female_names")))
        .when(is_given, from_script(attrgetter("male_names")))
        .when(is_female, from_script(attrgetter("female_surnames")))
        .otherwise(from_script(attrgetter("male_surnames"))),
        lit(0),
    )
    consonants, vowels = map(from_script, map(attrgetter, ("consonants", "vowels")))
    syllables = transform(
        sequence(lit(1), growth + 2),
        lambda place: concat(pick(consonants, 2 * place), pick(vowels, 2 * place + 1)),
    )
    coined = initcap(concat(array_join(syllables, ""), right(listed, lit(3))))
    return when(col("attempt") < LISTED_NAME_ATTEMPTS, listed).otherwise(coined)


def _generate_han_name(seed: Column, length: Column) -> Column:
    def character(place: Column) -> Column:
        female, male = (
            _random_choice(seed, place, some)
            for some in (HAN.female_names, HAN.male_names)
        )
        surname = when(place == 1, _random_choice(seed, place, HAN.male_surnames))
        return surname.when(_is_female(seed), female).otherwise(male)

    return array_join(transform(sequence(lit(1), length), character), "")
