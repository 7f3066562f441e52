"""Test that PII surrogates preserve type, format, gender and script, and are unique and consistent.

All names, addresses and numbers in this file are synthetic.
"""

import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from ringledger.llm.person_names import GIVEN_NAMES
from ringledger.llm.personal_data import extract_mentions
from ringledger.llm.surrogates import assign_surrogates, replace_personal_data
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.plans import assert_distributed

PII_TEXTS = {
    "email": "Write to kim.lee42@mail.example.org, or KIM.LEE42@MAIL.EXAMPLE.ORG.",
    "colleague": "😀 bo@mail.example.org knows kim.lee42@mail.example.org",
    "phone": "+1 (613) 555-0142 or 613.555.0142 or +44 20 7946 0958",
    "card": "4111 1111 1111 1111 is 4111111111111111",
    "addresses": "From 192.0.2.15 and 2001:db8::8a2e:370:7334.",
    "accounts": "078-05-1120 pays DE89 3704 0044 0532 0130 00",
    "names": "Maria Lopez met Mr. Zoltan O'Brien. Later LOPEZ thanked Zoltan and Ms. Lopez left.",
    "introduced": "My name is Tomoko Abara. Меня зовут Ольга. Ask Tomoko. Its name is Sparrow.",
    "scripts": "Анна Иванова и Иван Петров, Ελένη Παπαδοπούλου; 请写信 张伟@例子.中国",
    "long": f"{generate_text(1, 30_000)} 192.0.2.15 {generate_text(2, 100)}",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-03-15 at 12:30:45, pi 3.141592653589793, New York",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    result_df = replace_personal_data(
        make_documents_df(spark, enumerate(PII_TEXTS.values())), "key"
    )
    assert_distributed(result_df)
    return {
        name: text
        for name, (_, text) in zip(PII_TEXTS, rows(result_df, "doc_id", "text"))
    }


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("name", ["email", "colleague", "phone", "card", "accounts"])
def test_replaces_value_and_preserves_format(replaced, name):
    assert shape(replaced[name]) == shape(PII_TEXTS[name])
    assert not re.search(
        "lee|LEE|example|555.0142|7946|1111|078-05|3704", replaced[name]
    )


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    lower, upper = re.fullmatch(
        r"Write to (\S+), or (\S+)\.", replaced["email"]
    ).groups()
    _, colleague, _, repeated = replaced["colleague"].split()
    assert lower == upper.lower() == repeated != colleague
    assert lower.split("@")[1] == colleague.split("@")[1]
    first, second, third = (
        re.sub(r"\D", "", x) for x in replaced["phone"].split(" or ")
    )
    assert first == f"1{second}" and third.startswith("44")


def test_card_iban_and_ip_surrogates_are_valid(replaced):
    spaced, plain = replaced["card"].split(" is ")
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(plain[::-1])
    )
    assert (
        spaced.replace(" ", "") == plain
        and plain[0] == "4"
        and sum(map(int, luhn_digits)) % 10 == 0
    )
    iban = replaced["accounts"].split(" pays ")[1].replace(" ", "")
    assert int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1
    ipv4, ipv6 = re.fullmatch(r"From (\S+) and (\S+)\.", replaced["addresses"]).groups()
    assert shape(
        str(ipaddress.IPv4Address(ipv4))
    ) == "999.9.9.99" and ipaddress.IPv6Address(ipv6)
    assert ipv4 not in PII_TEXTS["addresses"] and ipv6 not in PII_TEXTS["addresses"]
    assert replaced["long"] == PII_TEXTS["long"].replace("192.0.2.15", ipv4)


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = (
        r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Later (\w+) thanked \3 and Ms\. \2 left\."
    )
    female_name, surname, male_name, other_surname, upper_surname = re.fullmatch(
        pattern, replaced["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["female_name"]
        and male_name in GIVEN_NAMES["male_name"]
    )
    assert (
        upper_surname == surname.upper()
        and len({"Maria", "Lopez", female_name, surname, other_surname}) == 5
    )
    pattern = r"([А-я]+) [А-я]+ова и ([А-я]+) [А-я]+ов, ([Ά-ώ]+) [Ά-ώ]+ου; 请写信 [一-鿿]{2}@[一-鿿]{2}.中国"
    female_name, male_name, greek_name = re.fullmatch(
        pattern, replaced["scripts"]
    ).groups()
    assert {female_name, greek_name} <= set(
        GIVEN_NAMES["female_name"]
    ) and male_name in GIVEN_NAMES["male_name"]
    assert not set(replaced["scripts"].split()) & set(PII_TEXTS["scripts"].split()) - {
        "и",
        "请写信",
    }


def test_detects_unlisted_names_from_introduction_phrases(replaced):
    pattern = (
        r"My name is (\w+) (\w+)\. Меня зовут ([А-я]+)\. Ask \1\. Its name is Sparrow\."
    )
    given_name, surname, female_name = re.fullmatch(
        pattern, replaced["introduced"]
    ).groups()
    assert female_name in GIVEN_NAMES["female_name"]
    assert not {given_name, surname, female_name} & {"Tomoko", "Abara", "Ольга"}


def test_surrogates_depend_on_key_and_non_pii_is_unchanged(spark, replaced):
    input_rows = [*enumerate(PII_FREE_TEXTS), *[(None, PII_TEXTS["card"])] * 2]
    docs = make_documents_df(spark, input_rows, n_partitions=5)
    same_key_df, other_key_df = (
        replace_personal_data(docs, key, count_as="n") for key in ("key", "another")
    )
    assert same_key_df.columns == [*docs.columns, "n"]
    assert rows(same_key_df)[2:] == [(*row, 0) for row in rows(docs)[2:]]
    assert (
        rows(same_key_df, "doc_id", "text", "n")[:2]
        == [(None, replaced["card"], 2)] * 2
    )
    assert rows(other_key_df, "doc_id", "text")[0] != (None, replaced["card"])


def test_exhausted_format_is_widened_to_keep_surrogates_unique(spark):
    values = [f"{n:02d}" for n in range(10, 85)]
    entities_df = spark.createDataFrame(
        [("phone", value) for value in values], "kind string, value string"
    )
    surrogates = dict(rows(assign_surrogates(entities_df, "key"), "value", "surrogate"))
    assert sorted(surrogates) == values
    assert len({*values, *surrogates.values()}) == 2 * len(values)


def test_detects_standalone_mentions_of_titled_names_in_long_list(spark):
    names = ["".join(letters).title() for letters in product("bdfgklmnpqrst", repeat=4)]
    text = ", ".join([*names, *(f"Mr {name}" for name in names[::2])])
    mentions_df = make_documents_df(spark, [(1, text)]).select(
        extract_mentions(col("text")).spelling
    )
    assert mentions_df.first()[0] == names[::2] * 2


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(make_documents_df(spark, []), "key").count() == 0
