"""Line-first text cleaning: judge every line, drop those that fail, then judge the document.

A line fails when it is mostly stray symbols or shouting, reads like a
navigation bar, or is a common boilerplate phrase.  A document is rejected when
it is too short, repeats itself, or loses too large a share of its words with
the lines that fail.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import slices

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|›»·•>"
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
_SEPARATOR = re.compile(f"[{re.escape(SEPARATORS)}]")
_ASCII_SPACE = " \t\n\v\f\r"
#: Phrases, in lower case, that mark a line of a page's frame or a notice rather than of its text.
BOILERPLATE = (
    # English
    "accept all cookies",
    "accept cookies",
    "all rights reserved",
    "back to top",
    "cookie policy",
    "copyright ©",
    "copyright (c)",
    "enable javascript",
    "follow us on",
    "javascript is disabled",
    "licensed under",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "share on facebook",
    "share on twitter",
    "skip to content",
    "skip to main content",
    "terms of service",
    "terms of use",
    "uses cookies",
    # German
    "alle cookies akzeptieren",
    "alle rechte vorbehalten",
    "allgemeine geschäftsbedingungen",
    "cookies akzeptieren",
    "datenschutzerklärung",
    "folgen sie uns auf",
    "javascript aktivieren",
    "lizenziert unter",
    "nach oben",
    "newsletter abonnieren",
    "unseren newsletter",
    "verwendet cookies",
    "zum inhalt springen",
    # French
    "accepter les cookies",
    "activer javascript",
    "aller au contenu",
    "conditions d'utilisation",
    "haut de page",
    "mentions légales",
    "notre newsletter",
    "politique de confidentialité",
    "sous licence",
    "suivez-nous sur",
    "tous droits réservés",
    "utilise des cookies",
    # Spanish
    "aceptar cookies",
    "aceptar las cookies",
    "activar javascript",
    "aviso legal",
    "bajo licencia",
    "condiciones de uso",
    "nuestro boletín",
    "política de privacidad",
    "saltar al contenido",
    "síguenos en",
    "todos los derechos reservados",
    "utiliza cookies",
    "volver arriba",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the line rules and of the document's verdict."""

    min_words: int = 50
    #: Largest share of words in repeated three-word windows.
    max_repeated: float = 0.5
    #: Largest share of words that may go with the failing lines.
    max_lost: float = 0.5
    #: Symbols (``SYMBOLS`` and exclamation marks) a line may hold for each of its words.
    symbols_per_word: float = 0.8
    #: Separators from which a line can be a navigation bar, and the most words between them.
    min_separators: int = 3
    max_link_words: float = 4.0
    #: Letters from which a line in capitals counts as shouting, and their share in capitals.
    min_letters: int = 20
    max_capitals: float = 0.7
    #: A boilerplate phrase fails a line of at most so many words for each word of its own.
    max_boilerplate_words: int = 10


def line_fault(line: str, words: int, rules: Rules = Rules()) -> str | None:
    """Which rule a line of so many words breaks: ``navigation``, ``punctuation``, ``boilerplate``, or None."""
    separators = len(_SEPARATOR.findall(line))
    if separators >= rules.min_separators and words - separators <= rules.max_link_words * (separators + 1):
        return "navigation"
    shouts = line.count("!")
    if len(_SYMBOL.findall(line)) + shouts > max(2, rules.symbols_per_word * words):
        return "punctuation"
    if shouts > 1 or line.isupper():
        letters = sum(map(str.isalpha, line))
        if letters >= rules.min_letters and sum(map(str.isupper, line)) > rules.max_capitals * letters:
            return "punctuation"
    phrases = _boilerplate(line)
    if phrases and words <= rules.max_boilerplate_words * max(len(p.split()) for p in phrases):
        return "boilerplate"
    return None


def _boilerplate(text: str) -> list[str]:
    """The boilerplate phrases in a text."""
    lowered = text.lower()
    return [phrase for phrase in BOILERPLATE if phrase in lowered]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number = {w: n for n, w in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # keeps the product below in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def judge(text: str, rules: Rules = Rules()) -> tuple:
    """Measures, verdict and cleaned text of one document, in the order of ``SCHEMA`` after the id."""
    raw = text.encode()
    words = raw.split()
    symbols = len(_SYMBOL.findall(text))
    # What no line can break when the whole text lacks it.
    suspect = symbols or "!" in text or _SEPARATOR.search(text) or _boilerplate(text)
    seen: set[str] = set()
    duplicates = lost = 0
    left = []
    for line, own in zip(text.split("\n"), map(len, map(bytes.split, raw.split(b"\n")))):
        if own:
            duplicates += line in seen
            seen.add(line)
            if (suspect or line.isupper()) and line_fault(line, own, rules):
                lost += own
                continue
        left.append(line)
    repeated = repeated_words(words)
    failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, _ASCII_SPACE)),
        symbols,
        duplicates,
        repeated,
        lost,
        failed,
        not failed and lost <= rules.max_lost * len(words),
        "\n".join(left),
    )


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean"
)


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Rules = Rules(),
    with_text: bool = True,
) -> DataFrame:
    """Measures and verdict of every row, and with ``with_text`` its ``clean_text``.

    Words are cut at ASCII white space.  ``n_dup_lines`` counts lines equal to an
    earlier one, ``n_lost_words`` the words of failing lines.  Null and empty
    texts have no words and are rejected.  Rows are judged alone, so repeated
    rows get equal verdicts.
    """
    schema = SCHEMA + ", clean_text string" * with_text
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = zip(*(judge(t or "", rules) for t in part.column(1).to_pylist()))
            columns = [pa.array(c) for c in found] or [pa.array([])] * 9
            yield pa.RecordBatch.from_arrays([part.column(0), *columns[: len(names) - 1]], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, schema)


def clean_documents(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text is kept, without the lines that fail; all columns stay."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, at):
            found = [judge(t or "", rules) for t in part.column(at).to_pylist()]
            texts = pa.array([f[-1] for f in found], pa.string())
            cleaned = pa.RecordBatch.from_arrays(
                [*part.columns[:at], texts, *part.columns[at + 1 :]], part.schema.names
            )
            yield cleaned.filter(pa.array([f[-2] for f in found], pa.bool_()))

    rows = docs.withColumn(text_col, F.col(text_col).cast("string"))
    at = rows.columns.index(text_col)
    return rows.mapInArrow(batches, rows.schema)
