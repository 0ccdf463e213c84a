"""Replacement of personal data by keyed surrogates of the same type and format.

Email addresses, phone, card and bank account numbers (IBAN), IP addresses, streets with a house number and names of
persons are found in each text.  A person is found by a title or a listed given name; all words of the name are replaced, also where
the text has one of them alone.  The same entity gets the same surrogate everywhere, and different entities get different ones:

* Digits go through a keyed permutation of all numbers of their length, so no two can meet.
  Signs between digits, country codes, the validity of check digits and whether an IP address is private stay.
  Of an IPv6 address the first group stays.
* Given names change places with others of the same gender and script, also by a keyed permutation; initials become other letters.
* Surnames, streets and email names become invented words in their script and case, drawn by a keyed hash.  A
  first pass over the corpus finds entities that drew the same word, and all but one draw again.

Without the key, surrogates can't be traced back.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .given_names import GIVEN_NAMES, plain

_TITLES = "mr mrs ms miss dr prof herr herrn frau monsieur madame mme mlle señor señora sr sra"
TITLES = set(_TITLES.split())
#: Small words inside names; they stay as they are.
PARTICLES = set("von van vom zu zum zur de del della der den dem des di da do dos das du la las le les los y ten ter bin ibn al el".split())
SUFFIXES = set("jr sr ii iii iv phd md".split())
#: Capitalised words that end a name, as in headings and at the start of sentences.
NOT_NAMES = set("""a about after all also although am an and are as at because been before but by can could did do does during for from had has have he her here his how i if in into is it its
may might must my no not of on or our said says she should since so that the their then there these they this those to was we were what when where which while who whose why with would you your
aber als am auch auf aus bei bis das dass dem den der des die dies diese dieser doch ein eine einem einen einer er es für hat hatte ich ihr im in ist kann mit nach nicht noch nun nur oder sagt sagte sein seine sich sie sind
über um und unter vom von vor war waren was wenn wer wie wir wird wo zu zum zur
alors après au aussi aux avec car ce ces cette comme dans de des donc du elle elles en est et était il ils je leur mais ne nous ou où par pas pour quand que qui sa sans se selon ses son sont sous sur un une vous
al ante aunque como con cuando de del desde donde ella ellos en entre era es esta este esto fue ha hasta hay las los más mi muy nos o para pero por porque que se según ser si sin sobre son su sus también tras un una y ya""".split())
#: Consonants and vowels from which words of a script are made.
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрстф", "аеиоу"), "greek": ("βγδζκλμνπρστφ", "αειου")}
#: Letters that stand for initials.
LETTERS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "greek": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"}
WORD_SYLLABLES = 6
#: Redrawn entities travel to all tasks; more of them call for longer words.
MOST_REDRAWN = 1_000_000

_GIVEN = {name.lower(): (script, gender, i) for (script, gender), names in GIVEN_NAMES.items() for i, name in enumerate(names)}
_UPPER = "".join(c for c in map(chr, (*range(0x41, 0x530), *range(0x1E00, 0x1F00))) if c.isupper())
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?=(?:[A-Z ]*\d){10})(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)", re.ASCII)
IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{4}:[0-9A-Fa-f:]*[0-9A-Fa-f](?![\w:])")
DIGIT_RUN = re.compile(r"[0-9+(][0-9 \u00a0./()+-]{6,}")
_IP = r"(?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)(?:\.(?!\D)|(?![\w]|\.\d))){4}(?<!\.)"
#: Between digits of a phone number; an address or a card number after it is no part of the phone number.
_SIGNS = rf"(?:[ \u00a0./()-]{{1,3}}(?!{_IP}|\d{{13,19}}(?!\w)))?"


def _digits(least: int, most: int) -> str:
    return rf"\d(?:{_SIGNS}\d){{{least - 1},{most - 1}}}(?!\w)"


#: Dates, years, decimals and numbers in thousands, which are not replaced.
_PLAIN_NUMBER = (r"\d{4}([./-])\d{1,2}\2\d{1,2}(?![./-]?\d)|\d{1,2}([./-])\d{1,2}\3(?:\d{4}|\d\d)(?![./-]?\d)|(?:19|20)\d\d(?:-(?:19|20)\d\d|(?:0[1-9]|1[0-2])[0-3]\d)(?![\d-])"
                 r"|(?:0|[1-9]\d?)\.\d{5,}(?!\w)|(?!3[34]|49)[1-9]\d?([ .\u00a0])\d{3}(?:\4\d{3})+(?![ .-]?\w)")
#: Phone numbers by their count of digits in any grouping: international ones, those with a leading zero, and American and Spanish ones without.
_PHONE = "|".join([
    rf"\(?(?:\+ ?|00 ?(?=[1-9]))(?:1{_SIGNS}{_digits(10, 10)}|3[34]{_SIGNS}(?:0{_SIGNS})?{_digits(9, 9)}|{_digits(7, 15)})",
    r"(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)",
    rf"0[1-9](?:[ \u00a0./-]?\d\d){{4}}(?!\w)|(?=\(?0 ?[1-9])\(?{_digits(8, 12)}",
    rf"(?:1{_SIGNS})?\(?(?=[2-9]){_digits(10, 10)}|\(?(?=[6-9]){_digits(9, 9)}"])
NUMBER = re.compile(
    rf"(?<!\w)(?<!\d[.:])(?:(?P<plain>(?!{_IP})(?:{_PLAIN_NUMBER}))|(?P<ip>{_IP})"
    rf"|(?P<card>(?!00\d{{11,13}}(?!\w))\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}})(?!\w)|(?P<phone>{_PHONE}))", re.ASCII)
#: What precedes a phone number's national part, by the countries' codes.
COUNTRY = re.compile(r"\(?(?:\+|00) ?(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?")
#: A street's name and its house number, in the order of English, French, German and Spanish addresses.
_OF = r"(?:(?:de la|de las|de los|de l['’]|del|des|du|de|d['’]) ?)?"
_STREET_NAME = rf"[{_UPPER}][\w'’]*(?:[ -][{_UPPER}][\w'’]*){{0,3}}"
STREET = re.compile("|".join([
    rf"(?<![\w.,-])(?P<n1>\d{{1,5}})[A-Za-z]? (?P<s1>{_STREET_NAME}) (?:Street|Avenue|Road|Lane|Drive|Boulevard|Court|Terrace|St|Ave|Rd|Ln|Blvd)(?!\w)",
    rf"(?<![\w.,-])(?P<n2>\d{{1,4}})(?: bis| ter)?,? (?:rue|avenue|boulevard|chemin|impasse|quai|allée) {_OF}(?P<s2>{_STREET_NAME})",
    rf"(?<!\w)(?P<s3>[{_UPPER}][\w-]{{0,60}}?)(?:straße|strasse|str\.|gasse|allee) (?P<n3>\d{{1,4}})(?!\w|[.,]\d)",
    rf"(?<!\w)(?:Calle|Avenida|Paseo) {_OF}(?P<s4>{_STREET_NAME}),? (?P<n4>\d{{1,4}})(?!\w|[.,]\d)"]))
#: One of these is in every text that has a street; looking for them takes far less time than the pattern.
STREET_SIGNS = (" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard", " Court", " Terrace", " St", " Ave", " Rd", " Ln", " Blvd", " rue ", " avenue ", " boulevard ",
                " chemin ", " impasse ", " quai ", " allée ", "straße ", "strasse ", "str. ", "gasse ", "allee ", "Calle ", "Avenida ", "Paseo ")
_PART = "(?:" + "|".join(sorted(PARTICLES, key=len, reverse=True)) + ")"
_WORD = rf"(?:[{_UPPER}]\.(?:[{_UPPER}]\.)*|(?:(?i:{_TITLES.replace(' ', '|')})\.|[{_UPPER}]\w*)(?:['’](?!s\b)\w+)*)"
_GAP = rf"(?:[ \u00a0](?:{_PART}[ \u00a0-])*(?:[dl]['’])?|-(?=[^\W\d_]))"
#: Where two capitalised words meet, and where a title in small letters precedes one.
NAME_START = re.compile(rf"[{_UPPER}](?<!\w[{_UPPER}])[\w'’]*(?:\.?{_GAP}(?<!-)[{_UPPER}]|-\w)")
SMALL_TITLE = re.compile(rf" (?:dr|prof|herrn?|frau|monsieur|madame|mme|mlle|señora?|sra?)\.?(?={_GAP}[{_UPPER}])")
NAME_RUN = re.compile(rf"{_WORD}(?:{_GAP}(?:{_WORD}|(?<=-)\w+))*")
NAME_WORD = re.compile(rf"(?:[{_UPPER}]|(?<=\w-)[^\W\d_])\w*(?:['’](?!s\b)\w+)*")


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and apart; surnames and given names are entities of their own."""
    found = []
    for m in EMAIL_HOST.finditer(text):
        start, least = m.start(), found[-1][1] if found else 0
        while start > least and (text[start - 1].isalnum() or text[start - 1] in "_.+%-"):
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
    whole = [(*m.span(), "iban") for m in IBAN.finditer(text)]
    if "::" in text or text.count(":") >= 7:
        whole += [(*m.span(), "ipv6") for m in IPV6.finditer(text) if is_ipv6(m[0])]
    if any(sign in text for sign in STREET_SIGNS):
        whole += [(*m.span(), "street") for m in STREET.finditer(text)]
    # Their digits are no numbers of their own.
    parts, done = [], 0
    for start, end, _ in sorted(whole):
        if start >= done:
            parts += [text[done:start], "x" * (end - start)]
            done = end
    numbers = "".join([*parts, text[done:]])
    found += whole
    for run in DIGIT_RUN.finditer(numbers):
        # Two characters more show what follows the run.
        found += [(*m.span(), m.lastgroup) for m in NUMBER.finditer(numbers, run.start(), run.end() + 2) if m.lastgroup != "plain"]
    found += find_names(text)
    found.sort()
    apart: list[tuple[int, int, str]] = []
    for entity in found:
        if not apart or entity[0] >= apart[-1][1]:
            apart.append(entity)
    return apart


def find_names(text: str) -> list[tuple[int, int, str]]:
    """Every word of each person's name, and every other place where the text has such a word."""
    people, at = [], 0
    for m in SMALL_TITLE.finditer(text):
        people += _people(text, *NAME_RUN.match(text, _capital(text, m.end())).span(), True)
    while m := NAME_START.search(text, at):
        run = NAME_RUN.match(text, m.start())
        at = max(run.end(), m.start() + 1)
        people += _people(text, *run.span(), False)
    kinds: dict[str, str] = {}
    # A title before a single word tells nothing about its kind, so whole names come first.
    for person in sorted(people, key=len, reverse=True):
        for start, end, kind in person:
            if kind != "initial":
                kinds.setdefault(text[start:end].lower(), kind)
    found = [x for person in people for x in person if x[2] == "initial"]
    if kinds:
        named = {(start, end) for person in people for start, end, _ in person}
        for m in NAME_WORD.finditer(text):
            kind = kinds.get(m[0].lower())
            if kind and (m.span() in named or not m.start() or not (text[m.start() - 1].isalnum() or text[m.start() - 1] == "_")):
                found.append((*m.span(), kind))
    return found


def _capital(text: str, at: int) -> int:
    while not text[at].isupper():
        at += 1
    return at


def _people(text: str, start: int, end: int, titled: bool) -> Iterator[list[tuple[int, int, str]]]:
    """The names in a run of capitalised words: from a title or a given name to the next word that can't belong to a name."""
    words = [(m.start(), m.end(), m[0].lower()) for m in NAME_WORD.finditer(text, start, end)]
    if len(words) > 2 and len({w for _, _, w in words}) == 1:
        return
    name: list[tuple[int, int, str]] = []
    for i, word in enumerate([*words, (end, end, "")]):
        small = word[2] in PARTICLES and i + 1 < len(words) and (name or titled)
        if small:
            continue
        if word[2] in TITLES and not (name and word[2] in SUFFIXES):
            yield from _name(text, name, titled)
            name, titled = [], True
        elif not word[2] or word[2] in NOT_NAMES and not (text[word[1]:word[1] + 1] == "." and word[1] - word[0] == 1):
            yield from _name(text, name, titled)
            name, titled = [], False
        elif name or titled or word[2] in _GIVEN:
            name.append(word)


def _name(text: str, words: list[tuple[int, int, str]], titled: bool) -> Iterator[list[tuple[int, int, str]]]:
    """Kinds of a name's words: the last one is the surname, those before it are given names if they are listed as such."""
    while len(words) > 1 and words[-1][2] in SUFFIXES:
        words = words[:-1]
    if len(words) > 1 or titled and words:
        last = max((i for i, (start, end, _) in enumerate(words) if end - start > 1), default=0)
        yield [(start, end, "initial" if end - start == 1 else "given" if word in _GIVEN and (i < last or i == 0 and len(words) > 1) else "surname")
               for i, (start, end, word) in enumerate(words)]


def script_of(word: str) -> str:
    first = ord(word[0])
    return "greek" if 0x370 <= first < 0x400 else "cyrillic" if 0x400 <= first < 0x530 else "latin"


def in_case_of(word: str, model: str) -> str:
    return word.upper() if len(model) > 1 and model.isupper() else word.capitalize() if model[:1].isupper() else word.lower()


class Surrogates:
    """Keyed surrogates; ``redrawn`` tells how often an entity's word has been drawn again."""

    def __init__(self, key: bytes, redrawn: dict[str, int] | None = None, syllables: int = WORD_SYLLABLES):
        self.key, self.redrawn, self.syllables = key, redrawn or {}, syllables
        self.given = {group: random.Random(self._draw("given", *group)).sample(names, len(names)) for group, names in GIVEN_NAMES.items()}
        self.of = lru_cache(100_000)(self._of)

    def _draw(self, *what: object) -> int:
        return int.from_bytes(hmac.new(self.key, repr(what).encode(), hashlib.sha256).digest()[:16], "big")

    def _permuted(self, digits: str, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """A keyed permutation of the digit strings of one length that ``fits`` holds for: a Feistel cipher, applied until it fits."""
        if len(digits) < 2:
            return str((int(digits) + self._draw(kind)) % 10) if digits else digits
        half, size = len(digits) // 2, len(digits)
        while True:
            for turn in range(6):
                left, right = digits[:half], digits[half:]
                moved = (int(left) + self._draw(kind, size, turn, right)) % 10 ** half
                digits = right + f"{moved:0{half}d}"
                half = size - half
            if fits(digits):
                return digits

    def word(self, kind: str, value: str) -> str:
        """An invented word for an email name, a domain or a surname, in lower case."""
        value = value.lower()
        draw = self._draw(kind, value, self.redrawn.get(f"{kind}:{value}", 0))
        consonants, vowels = SYLLABLES[script_of(value)]
        out = ""
        for _ in range(self.syllables):
            draw, c = divmod(draw, len(consonants))
            draw, v = divmod(draw, len(vowels))
            out += consonants[c] + vowels[v]
        return out

    def _of(self, kind: str, value: str) -> str:
        if kind == "email":
            name, _, host = value.partition("@")
            return f"{in_case_of(self.word('name', name), name)}@{self.word('host', host)}.example"
        if kind == "surname":
            return in_case_of(self.word(kind, value), value)
        if kind == "initial":
            return self._initial(value)
        if kind == "given":
            script, gender, place = _GIVEN[value.lower()]
            return in_case_of(self.given[script, gender][place], value)
        if kind == "ip":
            return self._address(value)
        if kind == "ipv6":
            first, rest = divmod(int(ipaddress.IPv6Address(value)), 1 << 112)
            return str(ipaddress.IPv6Address(first << 112 | self._mixed(rest, 56, kind)))
        if kind == "iban":
            return self._account(value)
        if kind == "street":
            return self._street(value)
        country = COUNTRY.match(value) if kind == "phone" else None
        kept = country.end() if country else 0
        digits = re.sub(r"\D", "", value[kept:])
        if kind == "card":
            body = self._permuted(digits[:-1], kind, lambda d: (d[0] == "0") == (digits[0] == "0"))
            new = body + str((check_digit(body) + int(digits[-1]) - check_digit(digits[:-1])) % 10)
        else:
            new = self._permuted(digits, f"phone+{country[1]}" if country else kind, lambda d: phone_form(d) == phone_form(digits))
        rest = iter(new)
        return value[:kept] + re.sub(r"\d", lambda _: next(rest), value[kept:])

    def _initial(self, value: str) -> str:
        letters = LETTERS[script_of(value)]
        letter = value if value in letters else plain(value)
        place = letters.index(letter) if letter in letters else ord(letter) % len(letters)
        return random.Random(self._draw("initial", letters)).sample(letters, len(letters))[place]

    def _address(self, value: str) -> str:
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        group = address_group(number)
        while True:
            number = self._mixed(number, 16, "ip")
            if address_group(number) == group:
                return ".".join(map(str, number.to_bytes(4, "big")))

    def _mixed(self, number: int, half: int, kind: str) -> int:
        """A keyed permutation of the numbers of twice ``half`` bits."""
        left, right = number >> half, number & (1 << half) - 1
        for turn in range(4):
            left, right = right, left + self._draw(kind, turn, right) & (1 << half) - 1
        return left << half | right

    def _account(self, value: str) -> str:
        """An IBAN of the same country and bank letters; a valid one stays valid."""
        plain_value = value.replace(" ", "")
        country, check, body = plain_value[:2], plain_value[2:4], plain_value[4:]
        rest = iter(self._permuted("".join(filter(str.isdigit, body)), f"iban{country}"))
        new = re.sub(r"\d", lambda _: next(rest), body)
        valid, new_valid = account_check(country, body), account_check(country, new)
        # The two valid check digits change places, so that accounts which differ in them alone stay apart.
        signs = iter(country + {valid: new_valid, new_valid: valid}.get(check, check) + new)
        return re.sub(r"\w", lambda _: next(signs), value)

    def _street(self, value: str) -> str:
        """The same kind of street with an invented name and another house number."""
        m = STREET.fullmatch(value)
        way = next(i for i in "1234" if m[f"s{i}"])
        name, number = m[f"s{way}"], m[f"n{way}"]
        new = {m.span(f"s{way}"): in_case_of(self.word("street", name), name),
               m.span(f"n{way}"): self._permuted(number, "house", lambda d: (d[0] == "0") == (number[0] == "0"))}
        for (start, end), part in sorted(new.items(), reverse=True):
            value = value[:start] + part + value[end:]
        return value


def phone_form(digits: str) -> tuple[int, bool, bool]:
    """Leading zeros and the range of the digit after them, which tell how a number is dialled."""
    rest = digits.lstrip("0")
    return len(digits) - len(rest), rest[:1] > "1", rest[:1] > "5"


def is_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def account_check(country: str, body: str) -> str:
    """The check digits that make an IBAN valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


def check_digit(digits: str) -> int:
    """The last digit that makes a card number valid."""
    return -sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))) % 10


def address_group(number: int) -> str:
    """Whether an IPv4 address is private, special or public."""
    top = number >> 24
    if top == 10 or number >> 20 == 0xAC1 or number >> 16 == 0xC0A8:
        return "private"
    return "special" if top in (0, 127) or top >= 224 else "public"


def _drawn_words(text: str) -> Iterator[tuple[str, str]]:
    for start, end, kind in find_entities(text):
        value = text[start:end].lower()
        if kind == "email":
            name, _, host = value.partition("@")
            yield from (("name", name), ("host", host))
        elif kind == "street":
            m = STREET.fullmatch(text[start:end])
            yield kind, (m["s1"] or m["s2"] or m["s3"] or m["s4"]).lower()
        elif kind == "surname":
            yield kind, value


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {x for text in batch.column(0) for x in _drawn_words(text.as_py() or "")}
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["kind", "value"])


def redrawn_words(texts: DataFrame, key: bytes, syllables: int = WORD_SYLLABLES) -> dict[str, int]:
    """How often each entity whose word another one had drawn too has to draw again."""
    values = texts.select("text").mapInArrow(_words, "kind string, value string").distinct().checkpoint()
    redrawn: dict[str, int] = {}
    while True:
        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            surrogates = Surrogates(key, redrawn, syllables)
            for batch in batches:
                words = [surrogates.word(k.as_py(), v.as_py()) for k, v in zip(*batch.columns)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.string())], ["kind", "value", "word"])

        drawn = values.mapInArrow(draw, "kind string, value string, word string")
        shared = drawn.groupBy("kind", "word").agg(F.count("*").alias("n"), F.array_sort(F.collect_set("value")).alias("values")).where("n > 1")
        again = shared.select("kind", F.explode(F.slice("values", 2, F.size("values"))).alias("value")).limit(MOST_REDRAWN + 1).collect()
        if not again:
            return redrawn
        if len(again) + len(redrawn) > MOST_REDRAWN:
            raise ValueError("too many entities share a surrogate; raise the number of syllables")
        for row in again:
            name = f"{row.kind}:{row.value}"
            redrawn[name] = redrawn.get(name, 0) + 1


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[dict]]:
    """The text with all entities replaced, and the kind and place of each surrogate in it."""
    parts, spans, done, size = [], [], 0, 0
    for start, end, kind in find_entities(text):
        new = surrogates.of(kind, text[start:end])
        size += start - done
        spans.append({"kind": kind, "start": size, "stop": size + len(new)})
        parts += [text[done:start], new]
        size, done = size + len(new), end
    return "".join([*parts, text[done:]]), spans


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])


def pseudonymised(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", syllables: int = WORD_SYLLABLES) -> DataFrame:
    """``doc_id, text, entities`` for every row of ``docs``.

    ``entities`` lists kind, start and end of each surrogate in the new text, in code points.  A null text stays null;
    texts without personal data stay as they are.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    redrawn = redrawn_words(texts, key, syllables)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, redrawn, syllables)
        for batch in batches:
            rows = [(None, []) if text is None else replace_entities(text, surrogates) for text in (value.as_py() for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.list_(_SPAN))], ["doc_id", "text", "entities"])

    return texts.mapInArrow(replace, "doc_id long, text string, entities array<struct<kind:string,start:long,stop:long>>")
