"""Personal data and secrets replaced by surrogates of the same kind.

A surrogate comes from a keyed permutation of all strings of the original's
shape: digits stay digits, letters keep their case and script, card
and account numbers their check digits, a known given name its gender. No value
is its own surrogate. So equal originals get equal surrogates
everywhere, different ones different surrogates, and no table of originals has
to be kept or shared between tasks.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import text_slices
from caseflow.session import ship_package
from caseflow.sources.tables import read_table

DIGITS = "0123456789"
# Letters are exchanged within these sets, those of other scripts among their neighbours in Unicode.
ALPHABETS = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя")
# For names: vowels stay vowels, so that a surrogate can be spoken.
SOUNDS = ("aeiouy", "bcdfghjklmnpqrstvwxz", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
TITLES = ("Mrs", "Ms", "Miss", "Mr", "Dr", "Doctor", "Prof", "Professor", "Frau", "Herr", "Madame", "Mme", "Monsieur",
          "Señora", "Sra", "Señor", "Sr")
# Common given names that are seldom anything else; a person without a title is known by them.
GIVEN_NAMES = {
    "female": """Agnes Alice Amanda Amelia Andrea Angela Anita Anna Anne Antonia Barbara Beatrice Birgit Brigitte Camille
        Carla Carmen Caroline Catherine Chantal Christine Claire Clara Claudia Cristina Deborah Diana
        Dorothea Eleanor Elena Elisabeth Elizabeth Emily Emma Eva Fatima Franziska Gabriela Hannah Heike Helen Helena Ingrid
        Isabel Isabelle Jennifer Jessica Johanna Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie Marta
        Martha Mary Michelle Monika Nancy Nathalie Nicole Nina Olivia Patricia Paula Petra Rachel Rebecca Renate Rosa Ruth
        Sabine Sandra Sarah Silvia Sofia Sophie Susan Teresa Ursula Vera Yvonne""".split(),
    "male": """Adam Ahmed Albert Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian
        Bruno Carlos Charles Christoph Christopher Daniel David Diego Dieter Edward Emil Enrique Eric Felix
        Fernando Francisco François George Gerhard Hans Heinrich Henry Hugo Jacques James Javier Jean Johann John Jonas Jorge
        José Joseph Juan Jürgen Karl Kenneth Kevin Klaus Leo Louis Luis Manuel Martin Matthew Michael Michel Miguel Mohammed
        Nicolas Olivier Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Richard Robert Ronald Stefan Stephen
        Steven Thomas Timothy Victor Vincent Walter William Wolfgang""".split(),
}
KEY_SETTING = "spark.caseflow.surrogates.secret"

# Country codes, and how many digits follow them where that is fixed; elsewhere the longest run is taken.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[789]|8[0578]|9[679])\d)"
_GAP = r"[ \u00a0\u202f.()/-]{0,3}"
_ABROAD = (rf"\+(?:[17](?:{_GAP}\d){{10}}|3[34](?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}|44(?:{_GAP}\(0\))?(?:{_GAP}\d){{9,10}}"
           rf"|(?![17]|3[34]|44){_COUNTRY}(?:{_GAP}\(0\))?(?:{_GAP}\d){{6,12}})")
_NAME = r"[^\W\d_a-zß-öø-ÿ][^\W\d_]+"
PATTERNS = {
    "email": re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"),
    "secret": re.compile(r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*\"?)([^\s\"]{8,})"),
    "address": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"),
    "account": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b|\b\d{3}-\d{2}-\d{4}\b"),
    "card": re.compile(r"(?<![\w+-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\w-])"),
    "phone": re.compile(rf"(?<![\w-])(?:{_ABROAD}|(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})|\(\d{{2,4}}\)|\d{{3}})"
                        r"[ .-]?\d{3}[ .-]\d{3,4})(?![\w-])"),
}
_FULL_NAME = (rf"(?:{_NAME}(?:['’-]{_NAME})* (?:[A-Z]\. )*)?(?:(?:van|von|der|den|de|da|di|del|du|la|le) )*"
              rf"{_NAME}(?:['’-]{_NAME})*")
TITLED = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\.? )+({_FULL_NAME})")
# Not places named after saints.
PAIR = re.compile(rf"(?<!San )(?<!Santa )(?<!Saint )(?<!São )(?<!St )(?<!St. )\b({_NAME})"
                  rf"(?=(?:-{_NAME})? (?:[A-Z]\. )*((?:(?:van|von|der|den|de|da|di|del|du|la|le) )*{_NAME}(?:['’-]{_NAME})*))")
WORD = re.compile(rf"\b{_NAME}\b")
# What a text must hold to be worth a closer look.
HINT = (rf"@|\+[0-9]|[0-9][0-9.() -]+[0-9]|AKIA|[=:]\s*\S{{8}}|\b(?:{'|'.join(TITLES)})\.? "
        rf"|(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})[ -]")


@lru_cache(4096)
def neighbours(symbol: str) -> str:
    """The lower-case or caseless letters in a letter's block of 64 characters; empty if it isn't one of them."""
    block = map(chr, range(ord(symbol) & ~63, (ord(symbol) | 63) + 1))
    letters = "".join(c for c in block if c.isalpha() and c.lower() == c and c.upper().lower() == c and len(c.upper()) == 1)
    return letters if symbol in letters else ""


def displaced(values: list[int], sizes: list[int], key: bytes, shape: bytes) -> list[int]:
    """Another pair of numbers below ``sizes``: a keyed bijection that leaves no pair in place.

    Each number is moved in turn by a keyed hash of the other one. The pair then
    steps round the circle of all pairs, and the moves are taken back.
    """
    total = sizes[0] * sizes[1]
    if total == 1:
        return values

    def draw(step: int, other: int, below: int) -> int:
        data = key + bytes([step]) + shape + b"\0" + other.to_bytes(other.bit_length() // 8 + 1, "big")
        return int.from_bytes(hashlib.shake_256(data).digest(below.bit_length() // 8 + 9), "big") % below

    values = list(values)
    for step in range(8):
        side = step % 2
        values[side] = (values[side] + draw(step, values[1 - side], sizes[side])) % sizes[side]
    stride = draw(8, 0, total)
    while math.gcd(stride, total) != 1:
        stride = (stride + 1) % total
    values = list(divmod((values[0] * sizes[1] + values[1] + stride) % total, sizes[1]))
    for step in reversed(range(8)):
        side = step % 2
        values[side] = (values[side] - draw(step, values[1 - side], sizes[side])) % sizes[side]
    return values


def permuted(text: str, key: bytes, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Another string of the same shape; a bijection among strings of that shape.

    Only a text without any character that can change stays as it is.
    """
    places, symbols = [], []
    for k, symbol in enumerate(text):
        lower = symbol.lower()
        if found := next((a for a in alphabets if lower in a), None) or (len(lower) == 1 and lower > "\x7f" and neighbours(lower)):
            places.append(k)
            symbols.append(found)
    shape = "".join("U" if c.isupper() else "l" if c.isalpha() else "9" if c in DIGITS else c for c in text).encode()
    half = len(places) // 2
    parts = [range(half), range(half, len(places))]
    sizes, values = [1, 1], [0, 0]
    for side, part in enumerate(parts):
        for k in part:
            values[side] = values[side] * len(symbols[k]) + symbols[k].index(text[places[k]].lower())
            sizes[side] *= len(symbols[k])
    values = displaced(values, sizes, key, shape)
    out = list(text)
    for side, part in enumerate(parts):
        for k in reversed(part):
            values[side], digit = divmod(values[side], len(symbols[k]))
            new = symbols[k][digit]
            out[places[k]] = new.upper() if text[places[k]].isupper() else new
    return "".join(out)


def check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(d) * (1 + (k % 2 == 0)) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def is_card(text: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    digits = re.sub(r"\D", "", text)
    return int(digits[-1]) == check_digit(digits[:-1])


def account_check(country: str, rest: str) -> int:
    """The two digits that complete an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{rest}{country}00" if c != " ")) % 97


class Surrogates:
    """Replacements under one key, for one kind of data at a time."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{permuted(name, self.key)}@{permuted(host, self.key)}.{top}"

    def secret(self, text: str) -> str:
        start = 4 if text.startswith("AKIA") else 0
        hexadecimal = ("0123456789abcdef",) if re.fullmatch("[0-9a-f]+", text) else ALPHABETS
        return text[:start] + permuted(text[start:], self.key, hexadecimal)

    def address(self, text: str) -> str:
        # each part keeps its number of digits and stays below 256
        parts = list(map(int, text.split(".")))
        lows, widths = zip(*[(0, 10) if part < 10 else (10, 90) if part < 100 else (100, 156) for part in parts])
        offsets = [part - low for part, low in zip(parts, lows)]
        values = [offsets[k] * widths[k + 1] + offsets[k + 1] for k in (0, 2)]
        values = displaced(values, [widths[k] * widths[k + 1] for k in (0, 2)], self.key, repr(widths).encode())
        offsets = [*divmod(values[0], widths[1]), *divmod(values[1], widths[3])]
        return ".".join(str(low + offset) for low, offset in zip(lows, offsets))

    def card(self, text: str) -> str:
        start = text[0] + permuted(text[1:-1], self.key)
        return start + str(check_digit(re.sub(r"\D", "", start)))

    def phone(self, text: str) -> str:
        start = re.match(rf"(?:\+{_COUNTRY}(?:{_GAP}\(0\))?|\+\d{{1,3}}(?=\D))?", text).end()
        return text[:start] + permuted(text[start:], self.key)

    def account(self, text: str) -> str:
        """Valid check digits stay valid, others as far off as they were."""
        if not text[0].isalpha():
            return permuted(text, self.key)
        country, rest = text[:2], permuted(text[4:], self.key)
        check = int(text[2:4]) - account_check(country, text[4:]) + account_check(country, rest)
        return f"{country}{check % 100:02}{rest}"

    def name(self, text: str) -> str:
        """Known given names are exchanged within their gender, others by sounds but never into a known one.

        The last letter of longer names stays, since endings often tell the gender.
        """
        for names in GIVEN_NAMES.values():
            if text in names:
                order = sorted(names, key=lambda name: hashlib.sha256(self.key + name.encode()).digest())
                return order[(order.index(text) + 1) % len(order)]
        kept = len(text) - (len(text) > 3)
        new = permuted(text[:kept], self.key, SOUNDS) + text[kept:]
        while any(new in names for names in GIVEN_NAMES.values()):
            new = permuted(new[:kept], self.key, SOUNDS) + text[kept:]
        return new


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with surrogates, and the kind of each entity replaced.

    Names are found after a title, or as a common given name with a capitalised
    word behind it. Each of their words is then replaced wherever the text repeats it.
    """
    found: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))

    def add(start: int, end: int, new: str, kind: str) -> None:
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end, new, kind))

    for kind, pattern in PATTERNS.items():
        replace: Callable[[str], str] = getattr(surrogates, kind)
        for match in pattern.finditer(text):
            if kind != "card" or is_card(match[0]):
                group = 1 if match.re.groups and match[1] else 0
                add(*match.span(group), replace(match[group]), kind)
    people = [match[1] for match in TITLED.finditer(text)]
    for match in PAIR.finditer(text):
        if any(match[1] in names for names in GIVEN_NAMES.values()):
            people += match.groups()
    names = {word: surrogates.name(word) for person in people for word in WORD.findall(person)}
    if names:
        for match in WORD.finditer(text):
            if match[0] in names:
                add(*match.span(), names[match[0]], "name")
    pieces, last = [], 0
    for start, end, new, _ in sorted(found):
        pieces += text[last:start], new
        last = end
    return "".join([*pieces, text[last:]]), [kind for *_, kind in sorted(found)]


def secret_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.caseflow.surrogates.secret``; where it is unset, a new one that nobody keeps."""
    held = spark.conf.get(KEY_SETTING, None)
    return held.encode() if held else secrets.token_bytes(32)


def with_surrogates(docs: DataFrame, key: bytes, kinds: str | None = "entities") -> DataFrame:
    """``docs`` with its ``text`` rewritten and a column ``kinds`` that lists the kinds replaced.

    Every row comes back with all its columns, those without personal data as
    they were; a null text stays null. A column of the name ``kinds`` is
    replaced; without a name, none is added. ``key`` decides the surrogates: keep
    it secret, and use the same one for texts that refer to the same people.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != kinds]
    names = [*columns, kinds] if kinds else columns
    place = columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            hinted = pc.fill_null(pc.match_substring_regex(batch.column(place), HINT), False).to_pylist()
            for first, end, _, _ in text_slices(batch.column(place)):
                part = batch.slice(first, end - first)
                texts, found = part.column(place).to_pylist(), [[]] * len(part)
                for k, look in enumerate(hinted[first:end]):
                    if look:
                        texts[k], found[k] = replace_entities(texts[k], surrogates)
                arrays = [*part.columns, *([pa.array(found, pa.list_(pa.string()))] if kinds else [])]
                arrays[place] = pa.array(texts, batch.column(place).type)
                yield pa.RecordBatch.from_arrays(arrays, names)

    kept = docs.select(columns)
    return kept.mapInArrow(rewrite, (kept.withColumn(kinds, F.array().cast("array<string>")) if kinds else kept).schema)


def surrogates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with surrogates for personal data, under the session's secret key."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, secret_key(spark)).withColumn("n_entities", F.size("entities"))


def anonymised(docs: DataFrame) -> DataFrame:
    """Documents with surrogates under the session's secret key and, where they have it, their new number of characters."""
    rewritten = with_surrogates(docs, secret_key(docs.sparkSession), kinds=None)
    return rewritten.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rewritten
