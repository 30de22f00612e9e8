"""All names, addresses, numbers and credentials here are synthetic test data."""

import re
from itertools import cycle, product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from areacast.llm import personal_data, queries, surrogates
from areacast.llm.names import HAN, SCRIPTS
from areacast.llm.personal_data import replace_personal_data
from areacast.llm.tables import read_corpus_table, stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import measure_shuffle

LATIN, CYRILLIC, GREEK, ARABIC = SCRIPTS


def any_of(names):
    return f"(?:{'|'.join(names)})"


def is_card(digits):
    doubled = "".join(str(int(digit) * (2 - i % 2)) for i, digit in enumerate(digits))
    return digits[0] in "23456" and sum(map(int, doubled)) % 10 == 0


def is_iban(account):
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


# Maps each input text to the regex that its pseudonymised output must match.
FORMATS = {
    "mail jo.doe7@mail.example.org.": r"mail [a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org\.",
    "JO.DOE7@MAIL.EXAMPLE.ORG!!": r"[A-Z]{2}\.[A-Z]{3}\d@[A-Z]{4}\.[A-Z]{7}\.ORG!!",
    "card 4000 1234 5678 9017": r"card 4\d{3} \d{4} \d{4} \d{4}",
    "card 4000123456789017": r"card 4\d{15}",
    "call +1 (555) 555-0142": r"call \+1 \(\d{3}\) \d{3}-\d{4}",
    "call 555.555.0142": r"call \d{3}\.\d{3}\.\d{4}",
    "call +44 20 7946 0123": r"call \+44 \d\d \d{4} \d{4}",
    "иван@пример.рф": r"[а-я]{4}@[а-я]{6}\.рф",
    "ssn 000-12-3456": r"ssn \d{3}-\d\d-\d{4}",
    "from 192.0.2.17.": r"from [12]\d\d\.\d\.\d\.\d\d\.",
    'token = "00ff00ff00ff"': r'token = "(\d\d[a-f]{2}){3}"',
    "key ghp_madeUpMadeUpMade1": r"key ghp_[a-z]{4}([A-Z][a-z][A-Z][a-z]{3}){2}\d",
    "Mary Quill left. Quill, or Mary, is back.": (
        rf"({any_of(LATIN.female_names)}) ({any_of(LATIN.female_surnames)}) left\. \2, or \1, .*"
    ),
    "Mr. Zed O'Hare-Fox": rf"Mr\. {any_of(LATIN.male_names)} {any_of(LATIN.male_surnames)}",
    "To Mr Quill Mrs Oak": rf"To Mr {any_of(LATIN.male_surnames)} Mrs (?!Oak)\w+",
    "Ольга Белова": f"{any_of(CYRILLIC.female_names)} {any_of(CYRILLIC.female_surnames)}",
    "Νίκος Ζερβός": f"{any_of(GREEK.male_names)} {any_of(GREEK.male_surnames)}",
    "MARY QUILL WINS. Mary Quill won.": r"(?!MARY)([A-Z]+) (?!QUILL)([A-Z]+) WINS\. (?i:\1 \2) .*",
    "Mr DeLuca, or Mr Deluca, at 192.0.2.9": r"Mr (\w+), or Mr \1, at \d{3}(\.\d){3}",
    "Mr Li sells LI batteries": rf"Mr {any_of(LATIN.male_surnames)} sells LI batteries",
    "GB82 WEST 1234 5698 7654 32 EUR": r"GB\d\d (?!WEST)[A-Z]{4}( \d{4}){3} \d\d EUR",
    "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
    "2001:db8::8a2e:7334 or 2001:DB8::8A2E:7334.": r"(\d{4}:[a-f]{2}\d::\w{4}:\d{4}) or (?i:\1)\.",
    "[2001:db8:0:1:1:1:1:1]:443": r"\[\d{4}:[a-f]{2}\d(:\d){6}\]:443",
    "00:00:5e:00:53:af": r"\d\d:\d\d:\d[a-f]:\d\d:\d\d:[a-f]{2}",
    "00-00-5E-00-53-AF": r"\d\d-\d\d-\d[A-F]-\d\d-\d\d-[A-F]{2}",
    "Kevin Nguyen met Priya Patel, Mohammed Ali and George Miller": (
        r"(?!.*(Kevin|Nguyen|Priya|Patel|Mohammed|Ali\b|George|Miller))"
        r"\w+ \w+ met \w+ \w+, \w+ \w+ and \w+ \w+"
    ),
    "John F. Quillfeather": rf"(?!John){any_of(LATIN.male_names)} [A-EG-Z]\. (?!Quill)\w+",
    "J. R. Quillfeather wrote": r"(?!J)[A-Z]\. (?!R)[A-Z]\. (?!Quill)\w+ wrote",
    "Peter van Quillfeather": rf"(?!Peter){any_of(LATIN.male_names)} van (?!Quill)\w+",
    "Quillfeather, John": rf"{any_of(LATIN.male_surnames)}, (?!John){any_of(LATIN.male_names)}",
    "Mary Ann Quillfeather": rf"({any_of(LATIN.female_names)} ){{2}}{any_of(LATIN.male_surnames)}",
    "请找王伟。王伟在。": rf"请找(?!王伟)(.{any_of(HAN.male_names)})。\1在。",
    "قال محمد القاسمي": rf"قال (?!محمد){any_of(ARABIC.male_names)} {any_of(ARABIC.male_surnames)}",
    "Злата Белова": f"{any_of(CYRILLIC.female_names)} {any_of(CYRILLIC.female_surnames)}",
    'password = "Tr0ub4dor&3horse!"': r'password = "[A-Z]\w{8}\W\d(?!horse)[a-z]{5}\W"',
    "password: hunter2!x9Z, he said": r"password: (?!hunter)\w{7}\W(?!x9Z)\w{3}, he said",
    "Authorization: Bearer made1.up2.token3": r"Authorization: Bearer \w{5}\.\w{3}\.(?!token)\w{6}",
    "ring 020 7946 0123": r"ring \d{3} \d{4} \d{4}",
    "电话555-555-0142请联系": r"电话\d{3}-\d{3}-\d{4}请联系",
    "请联系jo@example.org": r"请联系[a-z]{2}@[a-z]{7}\.org",
    "Mr Will Smith came. Will you come in May? Dr May will.": (
        r"Mr (?!Will )\w+ (?!Smith)\w+ came\. Will you come in May\? Dr (?!May)\w+ will\."
    ),
    "Mary Quill wrote from mary.quill@example.org": r"(\w+) (\w+) wrote from (?i:\1\.\2)@\w+\.org",
}
CLEAN = [
    "The General Public License applies in South Africa. However, Red River Bank says Home Page.",
    "Annual Water Quality Report For Small Towns. Set token = tokens[0] and password: required.",
    "Licensed under CC BY-NC 4.0, version 1.2.3.4.5 of 2021-03-04, for 1,234,567.89 euros.",
    "The secret: patience. Pi is 3.4159265358979323 in New York, said Mary. Then 999.1.1.1 came.",
    "Order 4000123456789010 has the length of a card number, but not its check digit.",
    "Part GB83 WEST 1234 5698 7654 32 has the length of an account, but not its check digits.",
    "At 12:30:45 on 21-03-04-10-15-30, Face::add called std::fill with x[2000::step].",
    "Visit Paris in spring. Sunny Lisbon is warm. A. B. Trains are late.",
    *EDGE_CASE_TEXTS,
]


def run_replacement(spark, texts, secret="one"):
    return [
        row.text
        for row in collect_sorted_by_id(
            replace_personal_data(make_documents(spark, texts), secret)
        )
    ]


@pytest.fixture(scope="module")
def results(spark):
    texts = [*FORMATS, *CLEAN, f"{EDGE_CASE_TEXTS[-1]} from 192.0.2.17."]
    return dict(zip(texts, run_replacement(spark, texts), strict=True))


@pytest.mark.parametrize("text", FORMATS)
def test_surrogate_preserves_format_script_and_gender(results, text):
    assert results[text] != text
    assert re.fullmatch(FORMATS[text], results[text])


def test_texts_without_pii_are_unchanged(results):
    assert [results[text] for text in CLEAN] == CLEAN


def test_entity_variants_share_surrogate_across_documents(results):
    email, upper_email, spaced_card, card, phone, dotted_phone = (
        results[text] for text in list(FORMATS)[:6]
    )
    assert email[5:-1].upper() == upper_email[:-2]
    assert spaced_card[5:].replace(" ", "") == card[5:]
    assert re.sub(r"\D", "", phone) == "1" + re.sub(r"\D", "", dotted_phone)
    assert (
        list(results.values())[-1]
        == f"{EDGE_CASE_TEXTS[-1]} {results['from 192.0.2.17.']}"
    )
    assert is_card(card[5:])


def test_iban_stays_valid_and_iban_and_mac_surrogates_ignore_separators(results):
    iban = results["GB82WEST12345698765432"]
    assert is_iban(iban)
    assert results["GB82 WEST 1234 5698 7654 32 EUR"].replace(" ", "") == f"{iban}EUR"
    assert results["00-00-5E-00-53-AF"] == results["00:00:5e:00:53:af"].upper().replace(
        ":", "-"
    )


def test_surrogates_depend_on_secret_not_row_order_or_partitioning(
    spark, results, in_pieces
):
    texts = list(FORMATS)[:12]
    assert run_replacement(spark, texts[::-1])[::-1] == [
        results[text] for text in texts
    ]
    assert not set(run_replacement(spark, texts, secret="two")) & set(results.values())


def test_surrogates_stay_unique_in_dense_value_space(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surnames = [f"Q{a}{b}" for a in "aeiou" for b in "lmnrst"] + LATIN.male_surnames[:5]
    people = " and ".join(f"Mr {name}" for name in surnames)
    *new_addresses, new_people = run_replacement(spark, [*addresses, people])
    assert len(set(new_addresses) - set(addresses)) == len(addresses)
    assert len(set(re.findall(r"Mr (\S+)", new_people)) - set(surnames)) == len(
        surnames
    )
    assert re.fullmatch(r"Mr [A-Z][a-z]+( and Mr [A-Z][a-z]+)*", new_people)


def test_surrogates_lengthen_only_after_value_space_is_exhausted(spark):
    originals = [f"{a}@{b}.org" for a, b in product("0123456", "0123456789")]
    replacements = run_replacement(spark, originals)
    assert len(set(replacements) - set(originals)) == len(originals)
    assert sorted(map(len, replacements)) == [7] * 30 + [8] * 40


def test_collision_resolution_matches_reference_and_preserves_format(spark):
    originals = [f"1.{a}.{b}.{c}" for a, b, c in product(range(1, 10), repeat=3)]
    originals += [f"{octet}{address[1:]}" for octet in "234" for address in originals]

    def generate_candidates(values, first_attempt, last_attempt):
        attempts_df = make_documents(spark, list(values)).selectExpr(
            *("text AS value", "'ip_address' AS kind", "0 AS growth"),
            *("string(NULL) AS gender", "array('') AS mailbox_names"),
            f"explode(sequence({first_attempt}, {last_attempt})) AS attempt",
        )
        seeded_df = attempts_df.withColumn("seed", surrogates.keyed_seed("one"))
        return sorted(
            seeded_df.select("attempt", "value", surrogates.surrogate()).collect()
        )

    expected, first_attempt, n_attempts = {}, 0, 1
    while unassigned := set(originals).difference(expected):
        used_values = {*originals, *expected.values()}
        for _, value, candidate in generate_candidates(
            unassigned, first_attempt, first_attempt + n_attempts - 1
        ):
            if candidate not in used_values:
                used_values.add(candidate)
                expected.setdefault(value, candidate)
        first_attempt, n_attempts = first_attempt + n_attempts, 8 * n_attempts
    assert run_replacement(spark, originals) == [expected[value] for value in originals]
    assert all(re.fullmatch(r"\d(\.\d){3}", address) for address in expected.values())


def test_attempts_stay_bounded_when_every_unused_value_is_needed(spark, monkeypatch):
    def store_and_check_attempts(df):
        stored_df = stored(df)
        if "tries" in df.columns:
            assert stored_df.selectExpr("nvl(sum(tries), 0)").first()[0] < 200 * 1_000
        return stored_df

    monkeypatch.setattr(personal_data, "stored", store_and_check_attempts)
    entities_df = spark.range(500).selectExpr(
        "'pin' AS scope", "string(id) AS value", "'pin' AS kind"
    )
    assigned_df = personal_data._assign_unique_surrogates(
        entities_df, "one", expr("string(pmod(xxhash64(seed), 1000))")
    )
    assert sorted(int(row.surrogate) for row in assigned_df.collect()) == list(
        range(500, 1_000)
    )


def test_replaces_at_least_90_percent_of_unlisted_names(spark):
    given_names = "Aiko Bjørn Chidi Dmitri Esther Farid Gwen Hiroshi Ingrid Jamal Keira Li Mateo".split()
    surnames = "Abara Cohen D'Souza Eriksen Fleming García-Ruiz Kowalski McAllister Park West".split()
    templates = [
        "{} {} signed.",
        "Yesterday {} {} left",
        "a note by {} {}, who",
        "Dear {} {},",
    ]
    templates += ["({} {})", "we met {} K. {} there", "From: {} de {}\n"]
    people = list(product(given_names, surnames))
    texts = [
        template.format(*person) for person, template in zip(people, cycle(templates))
    ]
    results = zip(people, run_replacement(spark, texts), strict=True)
    is_replaced = [
        not re.search(rf"\b({first}|{last})\b", text) for (first, last), text in results
    ]
    assert sum(is_replaced) >= 0.9 * len(people)


def test_example_secret_is_used_only_in_local_mode(spark, caplog):
    assert (
        queries.get_surrogate_secret(spark) == queries.EXAMPLE_SECRET
        and "public" in caplog.text
    )
    cluster_spark = Mock()
    cluster_spark.sparkContext.master, cluster_spark.conf.get.return_value = (
        "yarn",
        None,
    )
    caplog.clear()
    secret = queries.get_surrogate_secret(cluster_spark)
    assert re.fullmatch("[0-9a-f]{64}", secret) and secret != queries.EXAMPLE_SECRET
    assert queries.get_surrogate_secret(cluster_spark) == secret
    assert queries.SECRET_CONFIG_KEY in caplog.text and "random" in caplog.text
    assert secret not in caplog.text


def test_pseudonymisation_is_repeatable_in_cluster_session_without_secret(
    spark, tmp_path, monkeypatch
):
    make_documents(spark, ["call 555.555.0142"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    first, second = (
        queries.pseudonymised_documents(spark, str(tmp_path)).first() for _ in "12"
    )
    assert first == second and first.n_replaced == 1
    assert re.fullmatch(r"call (?!555\.555\.0142)\d{3}\.\d{3}\.\d{4}", first.text)


def test_documents_without_pii_are_not_shuffled(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    shuffle_metrics = measure_shuffle(
        spark, lambda: replace_personal_data(docs_df, "one").collect()
    )
    assert (
        shuffle_metrics.bytes
        < 0.3 * docs_df.selectExpr("sum(octet_length(text))").first()[0]
    )


def test_replaces_only_pii_in_sample_corpus(spark, small_dir):
    identifier_pattern = re.compile(
        r"\S+@\S+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\w{40}"
    )
    docs = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    rows = collect_sorted_by_id(queries.pseudonymised_documents(spark, small_dir))
    assert sum(row.n_replaced for row in rows) > 50
    for doc, row in zip(docs, rows, strict=True):
        matches = identifier_pattern.findall(doc.text)
        pii_values = [
            value for value in matches if not value.isdecimal() or is_card(value)
        ]
        assert [value for value in matches if value not in row.text] == pii_values
        assert row.n_replaced == len(pii_values)
        assert identifier_pattern.sub("", row.text) == identifier_pattern.sub(
            "", doc.text
        )


def test_handles_duplicates_null_ids_clashing_columns_and_empty_input(spark):
    texts = ["at 192.0.2.1", "at 192.0.2.1", "192.0.2.2, 192.0.2.2", "at 192.0.2.1"]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [1, 1, 1, None]), "n_replaced"
    )
    rows = sorted(
        replace_personal_data(docs_df, "one").collect(), key=lambda row: row.n_replaced
    )
    assert [row.n_replaced for row in rows] == [1, 1, 1, 2]
    assert len({row.text for row in rows} - set(texts)) == 2
    assert clashing_columns_preserved(rows)
    assert replace_personal_data(docs_df.limit(0), "one").collect() == []
