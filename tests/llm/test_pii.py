"""Detection and surrogates on made-up personal data."""

import ipaddress
import re
import time
from datetime import date

import pytest

from tabml.llm import pii

SURROGATES = pii.Surrogates(b"test")
_ENDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("nt.26@mail6.example.com", "email"),
        ("Jo.Doe+x@firm-mail.co.uk", "email"),
        ("+1 (017) 555-7713", "phone"),
        ("+49 30 1234 5678", "phone"),
        ("212-555-0199", "phone"),
        ("212 555 0199", "phone"),
        ("+33 6 12 34 56 78", "phone"),
        ("0033 6 12 34 56 78", "phone"),
        ("+34 612 345 678", "phone"),
        ("+49 (0)30 1234567", "phone"),
        ("06 12 34 56 78", "phone"),
        ("0612345678", "phone"),
        ("030 1234567", "phone"),
        ("030/1234567", "phone"),
        ("0171 123 45 67", "phone"),
        ("(030) 1234567", "phone"),
        ("612 345 678", "phone"),
        ("612 34 56 78", "phone"),
        ("97.51.17.173", "ip"),
        ("10.0.0.7", "ip"),
        ("172.20.1.2", "ip"),
        ("127.0.0.1", "ip"),
        ("2001:db8:0:1:1:1:1:1", "ip6"),
        ("fe80::1ff:fe23:4567:890a", "ip6"),
        ("2001:DB8::", "ip6"),
        ("DE89 3704 0044 0532 0130 00", "iban"),
        ("GB29NWBK60161331926819", "iban"),
        ("FR14 2004 1010 0505 0001 3M02 606", "iban"),
        ("4111 1111 1111 1111", "card"),
        ("9807915762804490", "card"),
    ],
)
def test_surrogates_keep_type_and_format(text, kind):
    new, spans = SURROGATES.replace(f"Ein {text}, und {text}.")
    assert [s[2] for s in spans] == [kind, kind]
    first, second = re.fullmatch(r"Ein (.*), und (.*)\.", new).groups()
    assert first == second != text
    assert [s[2] for s in SURROGATES.find(first)] == [kind]
    if kind == "iban":
        assert pii._remainder(first) == 1 and (first[:2], len(first)) == (text[:2], len(text))
    elif kind not in ("ip", "ip6"):
        assert [c for c in first if not c.isalnum()] == [c for c in text if not c.isalnum()]
        assert [c.isdigit() for c in first] == [c.isdigit() for c in text]
    if kind == "card":
        assert pii._checked(first) == pii._checked(text)
    if kind == "ip":
        first, text = (ipaddress.ip_address(a) for a in (first, text))
        assert (first.is_private, first.is_loopback) == (text.is_private, text.is_loopback)
    if kind == "ip6":
        assert ipaddress.ip_address(first).version == 6


def test_names_keep_gender_script_and_coreference():
    text = "Sarah Wilson met Анна Петрова. Later Wilson and Sarah left David Xylander; Sarah Wilson wrote."
    new, _ = SURROGATES.replace(text)
    m = re.fullmatch(r"(\S+) (\S+) met (\S+) (\S+)\. Later (\S+) and (\S+) left (\S+) (\S+); (\S+) (\S+) wrote\.", new)
    assert (m[5], m[6], m[9], m[10]) == (m[2], m[1], m[1], m[2])
    assert pii._GIVEN[m[1]] == ("latin", "f") and pii._GIVEN[m[3]] == ("cyrillic", "f") and pii._GIVEN[m[7]] == ("latin", "m")
    assert m[4].endswith("а") and len({m[2], m[8]}) == 2
    assert not {"Sarah", "Wilson", "Анна", "Петрова", "David", "Xylander"} & set(re.findall(r"\w+", new))


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ('"John Baker" wrote', "John Baker"),
        ("(Mary Jones)", "Mary Jones"),
        ("Anna Schulz, Peter Vogel", "Anna Schulz Peter Vogel"),
        ("Hans Maier und Marie Curtin", "Hans Maier Marie Curtin"),
        ("von Ahmed Yilmaz.", "Ahmed Yilmaz"),
        ("Frau Dr. Quandt kam", "Quandt"),
        ("Mr. Zebulon Pikes left", "Zebulon Pikes"),
        ("la Sra. Ibarra", "Ibarra"),
    ],
)
def test_names_are_found_next_to_marks_and_after_titles(text, names):
    # Made-up people.
    assert " ".join(text[a:b] for a, b, _ in SURROGATES.find(text)) == names
    assert not set(names.split()) & set(re.findall(r"\w+", SURROGATES.replace(text)[0]))


@pytest.mark.parametrize(
    "text",
    ["born 12/31/1980", "Born on 1980-12-31", "geboren am 31.12.1980", "née le 31/12/1980", "DOB: 01-02-2003", "nacida el 1.2.2003"],
)
def test_dates_of_birth(text):
    # Made-up dates.
    new, spans = SURROGATES.replace(f"X, {text}.")
    assert [s[2] for s in spans] == ["date"] and new != f"X, {text}."
    assert pii._day(new[spans[0][0] : -1]) and re.sub(r"\d+", "", new) == re.sub(r"\d+", "", f"X, {text}.")


def test_days_stay_distinct():
    days = [date.fromordinal(n).isoformat() for n in range(pii._FIRST_DAY, pii._FIRST_DAY + pii._DAYS, 7)]
    new = {SURROGATES._date(d, "date") for d in days}
    assert len(new) == len(days) and all(date.fromisoformat(d) for d in new)


def test_private_addresses_cost_little():
    def cost(first):
        text = " ".join(f"{first}.{n >> 8}.{n & 255}" for n in range(3000))
        start = time.process_time()
        assert len(set(SURROGATES.replace(text)[0].split())) == 3000
        return time.process_time() - start

    public = cost("8.8")
    assert cost("192.168") < 5 * public and cost("10.1") < 5 * public


def test_distinct_values_stay_distinct():
    values = [f"{a}.{b}.3.4" for a in range(1, 60) for b in range(10)] + [f"{n:03}-{n:03}-0000" for n in range(300)]
    new, _ = SURROGATES.replace(" ".join(values))
    assert len(set(new.split())) == len(values) and not set(new.split()) & set(values)
    assert {SURROGATES._format(f"{a}{b}", "x") for a in range(10) for b in range(10)} == {f"{n:02}" for n in range(100)}


@pytest.mark.parametrize("name", ["иван.петров", "étoile", "γιώργος", "山田", "___", "李"])
def test_local_parts_in_any_script_change(name):
    # Made-up addresses.
    for domain in ("firm.com", "example.com"):
        new, spans = SURROGATES.replace(f"{name}@{domain}")
        assert [s[2] for s in spans] == ["email"] and new.partition("@")[0] != name
        assert not set(re.findall(r"\w{3,}", name)) & set(re.findall(r"\w+", new))


def test_unlisted_family_names_stay_distinct_in_all_texts():
    # Made-up names, each in a text of its own.
    latin = [f"{a}{b}{c}" for a in ("Xa", "Qui", "Zor", "Bré") for b in ("lan", "men", "tik", "vor", "ß") for c in _ENDS]
    cyrillic = [f"{a}{b}ов{c}" for a in ("Ща", "Жу", "Кро") for b in ("лап", "мех", "тик") for c in ("", "а")]
    listed = pii.FAMILY["latin"].split()
    new = [SURROGATES._family(name, "family") for name in latin + cyrillic + listed]
    assert len(set(new)) == len(latin + cyrillic + listed) > 2000


def test_other_texts_stay_as_they_are():
    for text in ["", "Licensed under CC BY-NC 4.0.", "In 2024, 12 of 300 (4%) came. Version 1.2.3", "Mary had a lamb", "a@b", "x" * 10**6, "1" * 10**5]:
        assert SURROGATES.replace(text) == (text, [])


def test_plain_numbers_stay():
    for text in ["1 234 567", "12 345 678", "612 345 678 901", "1 612 345 678", "612 345 678 €", "01.02.2024", "01 02 2024 15 30", "2024-01-02", "0.12345678", "612345678", "1990 2000 2010", "3 + 4 = 7", "12:30:45", "std::min", "a::b1x", "DE12 3456 7890 1234", "sold on 12.05.1980"]:
        assert SURROGATES.replace(f"Es sind {text}, so.") == (f"Es sind {text}, so.", [])


def test_odd_rows(make_docs):
    docs = make_docs([(None, None, "a"), (1, "", None), (2, "mail a.b@c.example.com", "a"), (2, "mail a.b@c.example.com", "a")])
    docs = docs.withColumnRenamed("lang", "replaced").withColumnRenamed("n_chars", "key")
    found = pii.replace_personal_data(docs, "k").collect()
    assert found[0].__fields__ == ["doc_id", "text", "source", "key", "replaced"]
    by_id = sorted(((r.doc_id or 0, r.text, r.replaced) for r in found), key=lambda r: r[0])
    assert by_id[:2] == [(0, None, {}), (1, "", {})]
    assert by_id[2] == by_id[3] and by_id[2][2] == {"email": 1} and "a.b@" not in by_id[2][1]
    assert pii.replace_personal_data(docs.limit(0), "k").count() == 0
