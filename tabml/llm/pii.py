"""Replacing personal data by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, payment cards, bank accounts (IBAN), IP addresses,
dates of birth and names of people are replaced.  A surrogate is the original under a keyed permutation of all
values of its format, so one value gets the same surrogate everywhere, and two
values never share one.  Names keep gender and script.  In each text, surrogates
are also checked against the originals there, and drawn anew if they clash.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import slices

#: Common given names by script and gender, and family names by script.
GIVEN = {
    ("latin", "f"): "Alice Barbara Camille Carmen Charlotte Claudia Deborah Elizabeth Emily Emma Fatima Françoise Gabriele Hannah Heike Isabelle Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Mary Michelle Monika Olivia Patricia Petra Rebecca Sabine Sandra Sarah Sophie Susan Ursula "
    "Agnes Alexandra Alicia Amanda Amélie Amina Amy Ana Andrea Angela Anita Anke Anna Anne Annette Antonia Ashley Astrid Aurélie Aisha Beatriz Birgit Brigitte Carla Carol Carolina Caroline Catherine Cécile Céline Chantal Chloé Christina Christine Cristina Cynthia Denise Diana Donna Dorothy Élise Elena Elisabeth Emilia Esther Eva Evelyn Florence Franziska Gisela Hélène Helen Helga Ines Inés Ingrid Irene Isabel Jacqueline Jane Janet Jeanne Johanna Josefa Juliette Kathrin Kimberly Layla Léa Lena Lisa Lucie Manon Marie Marina Marion Marta Martina Megan Melissa Mercedes Monique Nadia Nancy Nathalie Nicole Nina Nora Nuria Pamela Paula Pilar Rachel Raquel Renate Rosa Ruth Samantha Sara Sharon Silvia Simone Sofía Stefanie Stephanie Sylvie Teresa Theresa Ursel Valérie Vanessa Véronique Victoria Yasmin Zoé",
    ("latin", "m"): "Alejandro Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward François George Günther Jacques James Javier Jean John Joseph José Jürgen Kevin Klaus Luis Mark Matthew Michael Miguel Mohammed Paul Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang Xavier "
    "Adam Ahmed Alain Alan Albert Alberto Alexander Alexandre Alfred Ali Álvaro Andreas Andrés Anthony Antoine Arthur Benjamin Bernd Bruno Christian Christoph Claude Diego Dieter Dominik Donald Douglas Eduardo Emmanuel Enrique Eric Ernst Felix Fernando Florian Francisco Frank Franz Friedrich Gabriel Gary Georg Gérard Gregory Guillaume Hans Hassan Heinrich Heinz Helmut Henri Henry Horst Hugo Ibrahim Ignacio Jack Jacob Jan Jason Jeffrey Jerry Jesús Joachim Johann Johannes Jonathan Jorge Juan Julien Karl Kenneth Kurt Larry Laurent Léon Louis Lucas Ludwig Lukas Manfred Manuel Marc Marcel Marco Mario Markus Martin Matthias Maurice Max Maximilian Michel Mohamed Moritz Mustafa Nicholas Nicolas Olivier Omar Oscar Otto Pablo Pascal Patrick Pedro Peter Philipp Rafael Ralf Ramón Raúl René Rainer Ricardo Roberto Roger Ronald Ryan Samuel Scott Sebastian Sergio Simon Stéphane Stephen Sven Thierry Thorsten Timothy Tobias Uwe Vincent Walter Werner Yusuf Yves",
    ("cyrillic", "f"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    ("cyrillic", "m"): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
}
FAMILY = {
    "latin": "Anderson Bauer Becker Bernard Brown Clark Davis Dubois Durand Fernández Fischer García González Harris Hoffmann Jackson Johnson Jones Laurent Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Robinson Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson",
    "cyrillic": "Васильев Волков Зайцев Иванов Козлов Кузнецов Лебедев Морозов Новиков Павлов Петров Попов Семёнов Смирнов Соколов",
}
_GIVEN = {name: group for group, names in GIVEN.items() for name in names.split()}
_FAMILY_END = re.compile(r"а$")  # Russian family names of women end in -а

_EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)"
    r"|(?P<card>\d{4}([ -]?)\d{4}(?:\3\d{4}){2}|\d{4}[ -]?\d{6}[ -]?\d{5})(?!\w)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
    r"|(?:\+[1-9]\d{0,2}|00[1-9]\d{0,2}(?=[ ./-]))(?:[ ./-]?\(?\d\)?){6,12}"  # international, in groups of any length
    r"|\d{3}[-.]\d{3}[-.]\d{4}"
    r"|(?<!\d[ ])(?:0[1-9]([ .-]?)\d\d(?:\5\d\d){3}"  # France
    r"|0[1-9]\d{1,3}(?:[ -]|[ ]?/[ ]?)(?=(?:[ -]?\d){6,9}(?![ -]?\d))\d{2,8}(?:[ -]\d{2,5}){0,3}|01[5-7]\d{8,9}"  # Germany
    r"|[6-9]\d\d(?:([ .-])\d{3}\6\d{3}|(?:[ ]\d\d){3})"  # Spain
    r"|(?:1[ .-])?[2-9]\d\d[ ]\d{3}[ -]\d{4})"  # United States
    r"(?![ ]?(?:\d|[€$£%]|EUR|USD|[Ee]uros?\b|[Dd]ollars?\b|[Dd]ólares\b)))(?!\w))"  # sums of money are no numbers to call
)
_IP6 = re.compile(
    r"(?<![\w:.])(?=[\w:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=(?:\w*:){2,7}\w*(?![\w:]))[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?)(?![\w:])"
)
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
#: A date after a word for birth, in the languages of the names below.
_BORN = re.compile(
    r"(?i)(?<!\w)(?:born|d\.?o\.?b\.?|date of birth|birthday|geb\.|geboren|geburtsdatum|née?|date de naissance|nacid[oa]|fecha de nacimiento)"
    r"(?: on| am| le| el)?:? ?(?P<date>\d{4}-\d\d-\d\d|\d{1,2}([./-])\d{1,2}\2\d{4})(?!\d)"
)
_DIGIT = re.compile(r"\d")
#: Private and special IPv4 networks: first address and number of bits that are free in it.
_NETWORKS = [
    (int.from_bytes(map(int, address.split("."))), bits)
    for address, bits in {
        "10.0.0.0": 24, "172.16.0.0": 20, "192.168.0.0": 16, "0.0.0.0": 24, "127.0.0.0": 24, "224.0.0.0": 29
    }.items()
]
#: Dates of birth are numbered from 1900 on, to the end of 2099.
_FIRST_DAY = date(1900, 1, 1).toordinal()
_DAYS = date(2100, 1, 1).toordinal() - _FIRST_DAY
_WORD = re.compile(r"[^\W\d_]+")
_NAME = r"[^\W\d_](?:[\w'’-]*\w)?"
_PERSON = re.compile(r"(?<!\w)(" + "|".join(sorted(map(re.escape, _GIVEN), key=len, reverse=True)) + rf") ({_NAME})")
#: Forms of address, and the name or two names after them.
_TITLED = re.compile(
    r"(?<!\w)(?:(?:Mrs?|Ms|Dr|Prof|Sra?|Srta|Mme|Mlle)\.?|Herrn?|Frau|Madame|Monsieur|Señora?|Professor|г-н|г-жа|господин|госпожа)"
    rf" (?:(?:Dr|Prof)\. )*({_NAME})(?: ({_NAME}))?"
)
_TITLES = frozenset(
    "Mr Mrs Ms Dr Prof Sr Sra Srta Mme Mlle Herr Herrn Frau Madame Monsieur Señor Señora Professor г господин госпожа".split()
)


class Surrogates:
    """Replaces what it detects in texts, by a secret key."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key).digest()

    def _permuted(self, number: int, size: int, label: str) -> int:
        """The number's place in a keyed permutation of ``size`` numbers (a Feistel network, walked until in range)."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask, width = (1 << half) - 1, half // 8 + 1
        while True:
            left, right = number >> half, number & mask
            for turn in range(8):
                data = b"%d:%s:%d:" % (turn, label.encode(), size) + right.to_bytes(width, "big")
                mixed = hashlib.blake2b(data, key=self._key, digest_size=min(64, width + 8)).digest()
                left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
            number = left << half | right
            if number < size:
                return number

    def _format(self, text: str, label: str, alphabet: Callable[[str], str] | None = None) -> str:
        """Another text whose digits, small and capital letters stand at the same places."""
        kinds = [(alphabet or _alphabet)(c) for c in text]
        number = 0
        for c, letters in zip(text, kinds):
            if letters:
                number = number * len(letters) + letters.index(c)
        number = self._permuted(number, prod(len(k) for k in kinds if k), label)
        result = []
        for c, letters in zip(reversed(text), reversed(kinds)):
            if letters:
                number, place = divmod(number, len(letters))
                c = letters[place]
            result.append(c)
        return "".join(reversed(result))

    def _walked(
        self, text: str, label: str, fits: Callable[[str], object], alphabet: Callable[[str], str] | None = None
    ) -> str:
        """As ``_format``, within the texts that ``fits`` treats like this one."""
        kind, text = fits(text), self._format(text, label, alphabet)
        while fits(text) != kind:
            text = self._format(text, label, alphabet)
        return text

    def _email(self, text: str, label: str) -> str:
        name, _, domain = text.partition("@")
        if not re.search(r"(?:^|\.)example\.(?:com|net|org)$", domain):
            host, _, top = domain.rpartition(".")
            domain = f"{self._format(host.lower(), label)}.{top}"
        found = self._format(name, label)
        if found == name:  # nothing but marks, or one of the few texts that stand for themselves
            found = "u" + hashlib.blake2b(f"{label}:{name}".encode(), key=self._key, digest_size=8).hexdigest()
        return f"{found}@{domain}"

    def _phone(self, text: str, label: str) -> str:
        country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]
        return country + self._walked(text[len(country) :], label, lambda rest: _is_phone(country + rest))

    def _ip(self, text: str, label: str) -> str:
        """An address of the same private or special network, or another public one."""
        number = int.from_bytes(map(int, text.split(".")))
        network = _network(number)
        if network:
            first, bits = network
            number = first + self._permuted(number - first, 1 << bits, label)
        else:
            number = self._permuted(number, 1 << 32, label)
            while _network(number):  # one in seven
                number = self._permuted(number, 1 << 32, label)
        return ".".join(map(str, number.to_bytes(4)))

    def _ip6(self, text: str, label: str) -> str:
        digits = "0123456789ABCDEF" if text.upper() == text else "0123456789abcdef"
        text = text if text.upper() == text else text.lower()
        return self._format(text, label, lambda c: digits if c in digits else "")

    def _iban(self, text: str, label: str) -> str:
        """An account of the same country and form, with the check digits that belong to it."""
        account = self._format(text[4:], label)
        return f"{text[:2]}{98 - _remainder(f'{text[:2]}00{account}'):02}{account}"

    def _date(self, text: str, label: str) -> str:
        """Another day of 1900 to 2099, written alike."""
        order, day = _day(text)
        new = date.fromordinal(_FIRST_DAY + self._permuted(day.toordinal() - _FIRST_DAY, _DAYS, label))
        values = iter([(new.year, new.month, new.day)[n] for n in order])
        return re.sub(r"\d+", lambda m: str(next(values)).zfill(len(m[0])), text)

    def _card(self, text: str, label: str) -> str:
        return self._walked(text, label, _checked)

    def _given(self, text: str, label: str) -> str:
        names = GIVEN[_GIVEN[text]].split()
        return names[self._permuted(names.index(text), len(names), label)]

    def _family(self, text: str, label: str) -> str:
        script = "cyrillic" if "Ѐ" <= text[0] <= "ӿ" else "latin"
        names = FAMILY[script].split()
        female = script == "cyrillic" and _FAMILY_END.search(text)
        plain = _FAMILY_END.sub("", text) if female else text
        if plain in names:
            found = names[self._permuted(names.index(plain), len(names), label)]
        else:  # vowels for vowels, so that it can be spoken; never a listed name, nor another gender's ending
            found = self._walked(plain, label, lambda name: (name in names, name.endswith("а")), _sounds)
        return found + "а" * bool(female)

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of the personal data in a text, in order and without overlaps."""
        found = []
        if "@" in text:
            found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
        if _DIGIT.search(text):
            found += [(*m.span(), m.lastgroup) for m in _NUMBERS.finditer(text)]
            found += [(*m.span(), "iban") for m in _IBAN.finditer(text) if _remainder(m[0]) == 1]
            found += [(*m.span("date"), "date") for m in _BORN.finditer(text) if _day(m["date"])]
            if "::" in text or text.count(":") > 6:
                found += [(*m.span(), "ip6") for m in _IP6.finditer(text)]
        words = set(_WORD.findall(text))
        if not (_GIVEN.keys().isdisjoint(words) and _TITLES.isdisjoint(words)):
            for m in _PERSON.finditer(text):
                if _named(m[2]):
                    found += [(*m.span(1), "given"), (*m.span(2), "family")]
            for m in _TITLED.finditer(text):
                if _named(m[1]):
                    # Given names outside the list are replaced like family names.
                    found.append((*m.span(1), "given" if m[1] in _GIVEN and m[2] else "family"))
                    if m[2] and _named(m[2]):
                        found.append((*m.span(2), "family"))
            # Later mentions of a person by one name alone.
            known = {text[a:b]: kind for a, b, kind in found if kind in ("given", "family")}
            if known:
                alone = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, known)) + r")(?!\w)")
                found += [(*m.span(), known[m[0]]) for m in alone.finditer(text)]
        kept: list[tuple[int, int, str]] = []
        for span in sorted(set(found), key=lambda s: (s[0], -s[1], s[2])):
            if not kept or span[0] >= kept[-1][1]:
                kept.append(span)
        return kept

    def replace(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """The text with surrogates, and the spans of the original that they replace."""
        spans = self.find(text)
        originals = {(kind, text[a:b]) for a, b, kind in spans}
        chosen: dict[tuple[str, str], str] = {}
        taken = set(originals)
        for kind, value in sorted(originals):
            for attempt in range(100):
                found = getattr(self, f"_{kind}")(value, f"{kind}{attempt or ''}")
                if (kind, found) not in taken:
                    break
            else:  # a format with hardly any other value, or more people than names
                found = f"{found}-{len(taken)}" if kind in ("given", "family") else found
            taken.add((kind, found))
            chosen[kind, value] = found
        parts, at = [], 0
        for a, b, kind in spans:
            parts += [text[at:a], chosen[kind, text[a:b]]]
            at = b
        return "".join([*parts, text[at:]]), spans


def _letter_kind(c: str) -> tuple[int, str, bool]:
    return ord(c) >> 7, unicodedata.category(c), "а" <= c.lower() <= "я"


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str:
    """Characters that may stand for a digit or letter: those of its script and case; none for other characters."""
    kind = _letter_kind(c)
    if kind[1] not in ("Nd", "Ll", "Lu", "Lo"):
        return ""
    return "".join(x for x in map(chr, range(kind[0] << 7, kind[0] + 1 << 7)) if _letter_kind(x) == kind)


#: Letters that stand for one another in family names outside the list.
_SOUNDS = [
    letters
    for small in ("aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøœúùûü", "çñčćšžłńśźżýğşřťďňß", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ", "ьъ")
    for letters in (small, small.replace("ß", "").upper())
]
_SOUND = {c: letters for letters in _SOUNDS for c in letters}


def _sounds(c: str) -> str:
    return _SOUND.get(c) or "".join(x for x in _alphabet(c) if x not in _SOUND)


def _named(word: str) -> bool:
    """Whether a word is written like a name: capitalised, but not in capitals."""
    return word[0].isupper() and not word.isupper()


def _network(address: int) -> tuple[int, int] | None:
    """The private or special network that an address is in; None for a public one."""
    return next((n for n in _NETWORKS if address >> n[1] == n[0] >> n[1]), None)


def _remainder(account: str) -> int:
    """Of an IBAN by 97, with its first four characters at the end and letters as 10 to 35; 1 if it is valid."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _day(text: str) -> tuple[tuple[int, ...], date] | None:
    """The day that a text names, and where it has year, month and day (0, 1, 2); None if there is none."""
    parts = [int(n) for n in re.findall(r"\d+", text)]
    for order in [(0, 1, 2)] if len(text.split("-")[0]) == 4 else [(2, 1, 0), (1, 2, 0)]:
        try:
            found = date(*[parts[order.index(n)] for n in range(3)])
        except ValueError:
            continue
        if 0 <= found.toordinal() - _FIRST_DAY < _DAYS:
            return order, found
    return None


def _is_phone(text: str) -> bool:
    found = _NUMBERS.fullmatch(text)
    return found is not None and found.lastgroup == "phone"


def _checked(card: str) -> bool:
    """Whether the card's last digit fits the others (Luhn)."""
    digits = [int(c) for c in reversed(card) if c.isdigit()]
    return sum(d if n % 2 == 0 else d * 2 - 9 * (d > 4) for n, d in enumerate(digits)) % 10 == 0


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` with surrogates in the text, and ``replaced``: how many spans of each kind.

    Equal values get equal surrogates in all texts, except where one would clash
    with an original of the same text.  Null texts stay null.  ``replaced`` takes
    the place of a column so called.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for part in slices(parts, at):
            texts, counts = [], []
            for text in part.column(at).to_pylist():
                new, spans = surrogates.replace(text) if text else (text, [])
                kinds = [kind for _, _, kind in spans]
                texts.append(new)
                counts.append([(k, kinds.count(k)) for k in sorted(set(kinds))])
            columns = [*part.columns[:at], pa.array(texts, pa.string()), *part.columns[at + 1 :]]
            replaced = pa.array(counts, pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, replaced], [*part.schema.names, "replaced"])

    rows = docs.drop("replaced").withColumn(text_col, F.col(text_col).cast("string"))
    at = rows.columns.index(text_col)
    schema = rows.withColumn("replaced", F.lit(None).cast("map<string, int>")).schema
    return rows.mapInArrow(batches, schema)
