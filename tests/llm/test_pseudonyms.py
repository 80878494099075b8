import datetime as dt
import ipaddress
import re
import time

import pytest

from caremart.llm.pseudonyms import MONTHS, Permutation, Pseudonymizer, iban_remainder, luhn_digit, pseudonymize
from tests.llm.tables import ODD_TEXTS, by_id, documents

KEY = b"made up for the test"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one_and_can_be_undone(size):
    permutation = Permutation(KEY, size, "test")
    values = [permutation(value) for value in range(size)]
    assert sorted(values) == list(range(size))
    assert [permutation.undo(value) for value in values] == list(range(size))


def test_results_are_valid_and_keep_their_format():
    # All values are made up; the checks of the first group hold.
    one = Pseudonymizer(KEY)
    card = "4539 1488 0343 6467"
    new = one.replace(f"pay {card}.")["text"][4:-1]
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", new) and new != card
    digits = new.replace(" ", "")
    assert luhn_digit(digits[:-1]) == digits[-1]
    iban = one.replace("DE89 3704 0044 0532 0130 00")["text"]
    plain = iban.replace(" ", "")
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", iban) and iban_remainder(plain[:2], plain[2:4], plain[4:]) == 1
    for text, pattern in {
        "on 1984-02-29": r"on (19|20)\d\d-\d\d-\d\d",
        "am 29.02.1984": r"am \d\d\.\d\d\.(19|20)\d\d",
        "ssn 078-05-1121": r"ssn \d{3}-\d\d-\d{4}",
        "call +1 (664) 555-8578": r"call \+1 \(\d{3}\) \d{3}-\d{4}",
        "host 63.237.214.181": r"host \d+\.\d+\.\d+\.\d+",
        "to ab.12@mail.example.com": r"to [a-z]{2}\.\d\d@mail\.example\.com",
    }.items():
        found = one.replace(text)
        assert re.fullmatch(pattern, found["text"]) and found["n"] == 1 and found["text"] != text
    assert dt.date.fromisoformat(one.replace("on 1984-02-29")["text"][3:])


def test_other_numbers_stay():
    text = "4539148803436468 1984-02-30 300.1.1.1 666-12-1234 version 1.2.3 and 12345 in 2024"
    assert Pseudonymizer(KEY).replace(text) == {"text": text, "n": 0}


@pytest.mark.parametrize(
    "value",
    ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "ES9121000418450200051332",
     "ES91 2100 0418 4502 0005 1332", "BE68539007547034", "at611904300234573201", "DE89370400440532013000"],
)
def test_cards_and_accounts_are_found_between_words_and_numbers(value):
    # The numbers are public examples and belong to nobody.
    one = Pseudonymizer(KEY)
    alone = one.replace(value)["text"]
    assert alone != value
    for before in ("", "pay ", "12 ", "3 ", "no. 1234 ", "AB12 ", "(", "12/27 "):
        for after in ("", " 12/27", " 123", " 1234", " is paid", " paid", " to 12 people", " 4 5 6", ", 7", ".", " x1"):
            assert one.replace(before + value + after) == {"text": before + alone + after, "n": 1}, before + value + after


def test_values_after_a_card_are_replaced_too():
    # All values are made up.
    new = Pseudonymizer(KEY).replace("12345 2027-05-01 4111 1111 1111 1111 2027-05-01 078-05-1121")
    assert new["n"] == 4 and "4111 1111" not in new["text"]


@pytest.mark.parametrize(
    ("country", "spellings"),
    [
        ("1", ["+14155550100", "+1 415 555 0100", "+1 (415) 555-0100", "(415) 555-0100", "415-555-0100", "415.555.0100", "1-415-555-0100"]),
        ("44", ["+442079460958", "+44 20 7946 0958", "+44 (0)20 7946 0958", "0044 20 7946 0958", "020 7946 0958", "(020) 7946 0958"]),
        ("33", ["+33199001234", "+33 1 99 00 12 34", "01 99 00 12 34", "01.99.00.12.34"]),
        ("55", ["+55 11 95550-0100", "(11) 95550-0100"]),
        ("353", ["+353209100123", "+353 20 910 0123", "020 910 0123"]),
    ],
)
def test_phone_numbers_stay_linked_across_spellings(country, spellings):
    # The numbers are made up, from ranges kept for fiction where there are any.
    one, found = Pseudonymizer(KEY), set()
    for spelling in spellings:
        new = one.replace(spelling)["text"]
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", spelling) and new != spelling
        found.add(re.sub(r"\D", "", new).removeprefix("00").removeprefix(country).lstrip("0"))
        for after in (" 12", " 4 people", " 2027-13-01", ", 7", ". 8"):
            assert one.replace(f"call {spelling}{after}") == {"text": f"call {new}{after}", "n": 1}
    assert len(found) == 1


def test_equal_values_stay_linked_across_documents(spark):
    texts = ["born 1984-02-28, ip 10.0.0.1", "ip 10.0.0.1 again", *ODD_TEXTS]
    rows = by_id(pseudonymize(documents(spark, texts), KEY, count_col="n_words"))
    address = rows[0].text.rpartition(" ")[2]
    assert address != "10.0.0.1" and rows[1].text == f"ip {address} again"
    assert [rows[n].n_words for n in range(2)] == [2, 1]
    assert [rows[n + 2].text for n in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_dates_stay_linked_across_layouts():
    # The date is made up.
    one = Pseudonymizer(KEY)
    new = dt.date.fromisoformat(one.replace("2001-12-31")["text"])
    english, german, spanish = (MONTHS[n][new.month - 1] for n in (0, 1, 3))
    for text, expected in {
        "31/12/2001": f"{new:%d/%m/%Y}",
        "12/31/2001": f"{new:%m/%d/%Y}",
        "31-12-2001": f"{new:%d-%m-%Y}",
        "31.12.2001": f"{new:%d.%m.%Y}",
        "31 December 2001": f"{new.day} {english.capitalize()} {new.year}",
        "december 31, 2001": f"{english} {new.day}, {new.year}",
        "DEC 31 2001": f"{MONTHS[4][new.month - 1].upper()} {new.day} {new.year}",
        "31. Dezember 2001": f"{new.day}. {german.capitalize()} {new.year}",
        "31 de diciembre de 2001": f"{new.day} de {spanish} de {new.year}",
    }.items():
        assert one.replace(f"on {text}, then") == {"text": f"on {expected}, then", "n": 1}
    fifth = dt.date.fromisoformat(one.replace("2001-01-05")["text"])
    assert one.replace("1/5/2001")["text"] == f"{fifth.month}/{fifth.day}/{fifth.year}"
    assert re.fullmatch(r"May \d+(st|nd|rd|th), \d{4}|\w+ \d+(st|nd|rd|th), \d{4}", one.replace("May 1st, 1999")["text"])
    for other in ("31 February 2001", "13/13/2001", "may 5 people", "version 1.2.3", "in May 2001"):
        assert one.replace(other) == {"text": other, "n": 0}


def test_addresses_of_the_internet_stay_linked_across_spellings():
    # The addresses are from the range for documentation.
    one = Pseudonymizer(KEY)
    new = one.replace("host 2001:db8::1 up")["text"].split()[1]
    assert new != "2001:db8::1" and ipaddress.IPv6Address(new)
    assert one.replace("(2001:0DB8:0:0:0:0:0:1).")["text"] == f"({new})."
    for other in ("at 12:30:45", "std::add::fee", "a:b", "ab::cd", "key: 12:30"):
        assert one.replace(other) == {"text": other, "n": 0}


def test_encoded_texts_take_time_in_proportion():
    started = time.process_time()
    one = Pseudonymizer(KEY)
    for text in ("%41%42" * 170_000, "a%%" * 330_000, "a." * 500_000, "1:" * 500_000, "ab-" * 330_000):
        assert one.replace(text)["n"] == 0
    assert time.process_time() - started < 30
    # The address is made up.
    found = one.replace("%41" * 1000 + " %%ab.12@mail.example.com")
    assert found["n"] == 1 and "ab.12@" not in found["text"]
