"""All names, addresses and numbers in these tests are synthetic."""

import ipaddress
import re
from collections import Counter
from itertools import product

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from scoutline.llm import pii
from scoutline.llm.pii import (
    GENDERS,
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
    pseudonymized_documents,
    replace_personal_data,
    pseudonymize_text,
)
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import collect_by_key


def masked(text: str, key: str = "test key") -> str:
    return pseudonymize_text(text, key, {})[0]


def shape(text: str) -> str:
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", text))
    )


@pytest.mark.parametrize(
    "kind, text",
    [
        ("email", "Jo.Käse_42@mail7.example.com"),
        ("phone", "+1 (017) 555-7713"),
        ("phone", "212.555.0142"),
        ("phone", "+49 30 9018 2000"),
        ("phone", "020 7946 0958"),
        ("phone", "06 12 34 56 78"),
        ("card", "4111 1111 1111 1111"),
        ("card", "9807915762804490"),
        ("card", "378282246310005"),
        ("ssn", "078-05-1120"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
    ],
)
def test_surrogates_preserve_entity_type_and_format(kind, text):
    sentence = f"See {text}, or ({text})###"
    surrogate = masked(text)
    assert masked(sentence) == sentence.replace(text, surrogate)
    assert surrogate != text and shape(surrogate) == shape(text)
    assert [mention.kind for mention in find_mentions(surrogate)] == [kind]
    assert masked(text, "another key") != surrogate


def test_ip_addresses_and_check_digits_stay_valid():
    for address in ("45.116.239.51", "2001:db8::8a2e:370:7334"):
        assert masked(address) != address
        assert (
            ipaddress.ip_address(masked(f"{address}.")[:-1]).version
            == ipaddress.ip_address(address).version
        )
    assert (
        luhn_remainder(masked("4111111111111111")) == 0
        and masked("4111111111111111")[0] == "4"
    )
    assert iban_remainder(masked("GB82WEST12345698765432")) == 1


def test_text_without_pii_is_unchanged():
    text = """Version 2.0 of 2024-01-15, at 12:30:45 and 1230:45:10: 1,234,567.89 in 1.2.3.4.5 or 999.1.1.1.
        Order 123456789012345. The GNU General Public License. Paul. Then @home, Anna went."""
    assert masked(text) == text


def test_format_variants_of_same_entity_share_surrogate():
    phones = [
        re.sub(r"\D", "", masked(phone))[-10:]
        for phone in ("+1 (212) 555-0142", "212-555-0142", "+12125550142")
    ]
    assert len(set(phones)) == 1
    assert masked("JO@EXAMPLE.COM") == masked("jo@example.com").upper()


def test_name_surrogates_preserve_gender_script_and_coreference():
    given_name, surname, second_given_name = masked("Mary Quill Peter Quill").split()[
        :3
    ]
    assert (GENDERS[given_name.lower()], GENDERS[second_given_name.lower()]) == (
        "female",
        "male",
    )
    template = "{0} {1} met Dr. {1}. {2} left."
    assert masked(template.format("Mary", "Quill", "MARY")) == template.format(
        given_name, surname, given_name.upper()
    )
    given_name, surname = masked("Ольга Петрова").split()
    assert given_name.lower() in GIVEN_NAMES["CYRILLIC", "female"].split()
    assert regex.fullmatch(r"\p{Cyrillic}+ова", surname)
    assert regex.fullmatch(r"\p{Greek}+ \p{Greek}+ος", masked("Νίκος Παπαδόπουλος"))


def test_replaces_full_name_after_title_when_given_name_is_unlisted():
    template = "Ask Mr. {0} {1} or Dr. {0}. Then thank {1}."
    given_name, surname = masked("Mr. Zed Quill").split()[1:]
    assert not {given_name, surname} & {"Zed", "Quill"}
    assert masked(template.format("Zed", "Quill")) == template.format(
        given_name, surname
    )


def test_detects_unlisted_names_by_capitalization():
    names = "Priya Sharma,Wei Zhang,Mohammed Ali,Kevin Brown,Ngozi Okafor,Siobhan O'Neill,Jean-Luc McAdams,Åsa Lind"
    templates = [
        "{} wrote about a brown dog.",
        "We thank {} for the help.",
        "Dear {},",
        "Photo: {}",
        "{}",
    ]
    for name, template in product(names.split(","), templates):
        assert masked(template.format(name)) == template.format(masked(name))
        assert not set(masked(name).split()) & set(name.split())

    non_pii_texts = [
        "We flew to New York.",
        "It is under the Apache License.",
        "Red Wine is best, if the wine is red.",
    ]
    non_pii_texts += [
        "Yesterday Berlin was cold.",
        "She lives in Buenos Aires.",
        "Acme Widgets Inc said so.",
        "Very Very",
    ]
    assert list(map(masked, non_pii_texts)) == non_pii_texts


def test_infers_gender_of_unlisted_name_from_titles_across_documents(spark):
    texts = [
        "Ask Mrs. Zoe",
        "Ask Zoe Quill",
        "Ask Mr. Kofi",
        "Ask Mr. Quill or Mrs. Quill",
    ]
    rows = (
        replace_personal_data(make_documents(spark, enumerate(texts)), "test key")
        .orderBy("doc_id")
        .collect()
    )
    (*_, zoe), (_, untitled_zoe, quill), (*_, kofi), _ = (
        row.text.split() for row in rows
    )
    suffixes = pii.GIVEN_NAME_ENDINGS["LATIN"]
    assert (
        zoe == untitled_zoe
        and zoe.endswith(tuple(suffixes["female"]))
        and kofi.endswith(tuple(suffixes["male"]))
    )
    assert quill == masked("Dr. Quill").split()[1]


def test_collision_resolution_matches_sequential_reference(spark):
    entities = [
        ("email", f"{user}@{host}.io") for user in range(10) for host in range(3)
    ]
    used = set(entities)
    pending = sorted(entities)
    expected = {}
    for attempt in range(pii.MAX_DRAWS):
        for kind, value in list(pending):
            if (
                surrogate := (kind, pii.generate_surrogate("key", kind, value, attempt))
            ) not in used:
                used.add(surrogate)
                pending.remove((kind, value))
                expected[value] = surrogate[1]

    texts = [(doc_id, value) for doc_id, (_, value) in enumerate(entities)]
    rows = (
        replace_personal_data(make_documents(spark, texts), "key")
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in rows] == [expected[value] for _, value in entities]
    assert any(
        row.text != masked(value, "key") for row, (_, value) in zip(rows, entities)
    )


@given(
    st.lists(
        st.sampled_from(
            [*"01.-:@+() \naÉİß²大", "42", "555", "com", "Mary", "Mr", "2001", "DE89"]
        )
    )
)
def test_surrogate_spans_are_in_bounds_for_arbitrary_text(parts):
    text, spans = pseudonymize_text("".join(parts), "key", {})
    assert all(
        0 <= span["start"] < span["start"] + span["length"] <= len(text)
        for span in spans
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_collision_prone_surrogates_are_unique_and_consistent_across_documents(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    entities = [
        f"{letter}{digit}@b.io" for letter in "bdfgklmnpr" for digit in range(10)
    ]
    entities += [
        f"{name.capitalize()} Quill" for name in GIVEN_NAMES["LATIN", "female"].split()
    ]
    texts = [
        f"{entity} | hot@example.com | {n}" for n in range(2) for entity in entities
    ]
    rows = (
        replace_personal_data(make_documents(spark, enumerate(texts)), "key")
        .orderBy("doc_id")
        .collect()
    )

    surrogates, hot_key_surrogates, _ = zip(*(row.text.split(" | ") for row in rows))
    assert (
        surrogates[: len(entities)] == surrogates[len(entities) :]
        and len(set(hot_key_surrogates)) == 1
    )
    assert len(set(surrogates)) == len(entities)
    assert not set(" ".join(surrogates).split()) & set(" ".join(entities).split())
    assert all(row.n_chars == len(row.text) for row in rows)


def test_raises_when_surrogate_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(pii, "MAX_DRAWS", 1)
    text = " ".join(f"{user}@{host}.io" for user in range(10) for host in range(10))
    with pytest.raises(RuntimeError, match="too few values"):
        replace_personal_data(make_documents(spark, [(1, text)]), "key")


def test_replaces_only_pii_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    result = collect_by_key(pseudonymized_documents(spark, sample_dir), "doc_id")
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        text, spans = result[row.doc_id]["text"], result[row.doc_id]["surrogates"]
        assert pii_pattern.sub("", text) == pii_pattern.sub("", row.text)
        assert not any(value in text for value in pii_pattern.findall(row.text))
        assert [
            text[span["start"] :][: span["length"]] for span in spans
        ] == pii_pattern.findall(text)


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = make_edge_case_documents(spark)
    pseudonymized_df = replace_personal_data(documents, "key")
    assert pseudonymized_df.columns == documents.columns
    assert Counter(pseudonymized_df.drop("n_chars").collect()) == Counter(
        documents.drop("n_chars").collect()
    )
    assert replace_personal_data(documents.limit(0), "key").count() == 0

    long_text = f"{generate_text(1, 80_000)} jo@example.com"
    rows = replace_personal_data(
        make_documents(spark, [(None, long_text)] * 2), "test key"
    ).collect()
    assert [row.text for row in rows] == [masked(long_text)] * 2
