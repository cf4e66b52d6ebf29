"""Personal data replaced by keyed surrogates of the same type.

E-mail addresses, phone numbers, payment card numbers, IPv4 addresses, social
security numbers and names of persons are found in every text and replaced.  A person is known by a
title or a listed given name, and then by the surname alone in the same text.  A
surrogate looks like what it stands for: digits for digits, vowels for vowels,
the same punctuation, capitals and script, a given name of the same gender and
script, a card number with the same validity of its check digit.

Each form has a keyed permutation of all values of that form, so the same entity
gets the same surrogate in every document and two entities never share one.  No
value is its own surrogate.  Each entity found also carries a keyed number that
stands for it: equal numbers are mentions of the same entity.  ``checked`` uses
them to make sure that no surrogate of a whole table stands for two entities.

Without the key a surrogate can't be traced back.  Use another key per release.

Defined results for odd input: a null text stays null with no entities; a name
without any letter that another could replace becomes letters drawn from its
keyed hash; a repeated row gets the same result; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kaiji.llm.common import slices
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

ROUNDS = 8

# Characters that replace each other, by script and sound.
CLASSES = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áàâäãéèêëíìîïóòôöõúùûü",
    "çñß",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    # Common family-name characters.
    "王李张刘陈杨黄赵吴周徐孙马朱胡林郭何高罗",
    "佐藤鈴木橋田中伊渡辺山本村小加吉斎松井",
]
# Letters of Latin scripts beyond the commonest.
CLASSES += ["ąęěőűůăāēīūøåæœ", "ćłńśźżčďňřšťžșțģķļņğş"]


def _other_scripts() -> list[str]:
    """The other letters of the basic plane, one class for each script (the first word of a letter's name).

    A letter is left out if its capital is not its own, so capitals stay distinct.
    """
    listed, scripts = set("".join(CLASSES)), {}
    for char in map(chr, range(0x370, 0x10000)):
        if char.isalpha() and char not in listed and char.upper().lower() == char:
            scripts.setdefault(unicodedata.name(char, "?").split()[0], []).append(char)
    return ["".join(chars) for chars in scripts.values() if len(chars) > 1]


CLASSES += _other_scripts()
# The class of every character and its place there.
PLACES = {char: (number, place) for number, chars in enumerate(CLASSES) for place, char in enumerate(chars)}

# Given names by script and gender; each stands only once, so that no two share a surrogate.
GIVEN_NAMES = [
    """anna maria emma sophie laura julia sarah claire elena lucia carmen ingrid helen alice grace ruth mary linda susan karen
    jennifer patricia elizabeth barbara jessica margaret lisa betty sandra ashley emily donna michelle carol amanda melissa deborah stephanie rebecca sharon
    cynthia kathleen amy angela shirley brenda pamela nicole samantha katherine christine rachel carolyn janet heather diane olivia julie joyce
    victoria kelly christina joan evelyn judith megan andrea cheryl hannah jacqueline martha gloria teresa ann sara madison frances kathryn janice
    sabine petra monika claudia susanne ursula renate birgit heike katharina johanna franziska lena greta charlotte ute gisela helga brigitte anja silke
    marie camille léa manon chloé inès jade louise juliette isabelle nathalie sylvie catherine françoise monique valérie céline aurélie élodie hélène amélie
    isabel ana marta cristina pilar dolores rosa lucía sofía paula raquel beatriz rocío mercedes inés josefa francisca antonia giulia chiara francesca""".split(),
    """john peter paul thomas michael david james robert martin hans pierre jean carlos miguel luis george henry mark stefan karl
    kevin william richard joseph charles christopher daniel matthew anthony donald steven andrew joshua kenneth brian timothy ronald jason edward jeffrey ryan
    jacob gary nicholas eric jonathan stephen larry justin scott brandon benjamin samuel gregory alexander patrick jack dennis jerry tyler aaron jose adam
    nathan douglas zachary kyle walter ethan jeremy harold keith christian roger noah gerald terry sean arthur austin lawrence jesse dylan bryan joe
    wolfgang klaus jürgen günter dieter manfred uwe bernd frank andreas markus sebastian tobias florian lukas felix jonas maximilian friedrich heinrich
    louis lucas hugo jules nicolas julien antoine françois philippe michel alain bernard jacques olivier laurent christophe frédéric stéphane guillaume rené
    josé juan antonio manuel francisco javier alejandro fernando sergio pablo jorge alberto diego raúl pedro ángel andrés iván rubén álvaro giovanni marco""".split(),
    "анна мария елена ольга наталья татьяна ирина светлана екатерина анастасия юлия людмила галина марина дарья ксения вера нина".split(),
    "иван сергей андрей дмитрий алексей николай михаил павел александр владимир виктор юрий олег игорь евгений максим антон пётр".split(),
    "μαρία ελένη κατερίνα σοφία άννα βασιλική γεωργία δήμητρα ιωάννα".split(),
    "γιώργος δημήτρης νίκος κώστας γιάννης παναγιώτης βασίλης χρήστος".split(),
]

LISTED = {name for names in GIVEN_NAMES for name in names}

TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Signor|Signora|г-н|г-жа"
CAPITAL_WORD = r"[^\W\d_a-zа-яα-ωß-ÿ][^\W\d_]*(?:[-'’][^\W\d_]+)*"


def _by_initial(words: list[str]) -> str:
    """A pattern for any of ``words`` that tries only those with the right first letter."""
    initials: dict[str, list[str]] = {}
    for word in sorted(words):
        initials.setdefault(word[0], []).append(re.escape(word[1:]))
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in initials.items())


NAMES = _by_initial([form for names in GIVEN_NAMES for name in names for form in (name.title(), name.upper())])
# In pairs after a trunk zero or country code (French), in mixed groups (Spanish), after a longer area code (German), or all groups after a country code.
PHONE_GROUPS = (
    r"(?<![\w.,+-])(?:0\d(?:[ .-]\d{2}){4}|[6-9]\d{1,2}[ .-]\d{2,3}(?:[ .-]\d{2}){2}|0\d{2,4}(?:[ -]|\s?/\s?)\d{2,4}(?:[ -]?\d{2,4}){1,3})(?![\d-]*\w)"
    r"|(?<![\w.])\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,4}(?:[ ./-]?\d{2,4}){2,5}(?![\d-]*\w)"
)

PATTERNS = {
    "email": r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "card": r"(?<![\w.,+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-]*\w)",
    "phone": PHONE_GROUPS + r"|(?<![\w.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\d-]*\w)|(?<![\w.])\+\d{8,14}(?!\w)",
    "person": rf"\b(?:(?:{TITLES})\.? {CAPITAL_WORD}(?: {CAPITAL_WORD})?|(?:{NAMES}) {CAPITAL_WORD})",
}
# Texts without these can hold no such entity.
NEEDED = {"email": "@", "ip": ".", "ssn": "-"}


HEX_TO_LETTERS = str.maketrans("0123456789abcdef", "bcdfghjklmnprstv")


class Permutation:
    """Keyed permutations of the numbers below any size, none of which leaves a number in place."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _half(self, tweak: str, turn: int, value: int, bits: int) -> int:
        digest = hashlib.blake2b(f"{tweak}|{turn}|{value}".encode(), key=self.key, digest_size=64)
        return int.from_bytes(digest.digest() * (bits // 512 + 1), "little") & ((1 << bits) - 1)

    def _mix(self, tweak: str, value: int, size: int, turns: range) -> int:
        """A balanced Feistel network, repeated until the result is below ``size`` again."""
        bits = ((size - 1).bit_length() + 1) // 2
        back = turns.step < 0
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            for turn in turns:
                if back:
                    left, right = right ^ self._half(tweak, turn, left, bits), left
                else:
                    left, right = right, left ^ self._half(tweak, turn, right, bits)
            value = left << bits | right
            if value < size:
                return value

    def number(self, entity: str) -> int:
        """A keyed 64-bit number that stands for ``entity``."""
        return int.from_bytes(hashlib.blake2b(entity.encode(), key=self.key, digest_size=8).digest(), "little", signed=True)

    def letters(self, entity: str) -> str:
        """A capital and fifteen small letters from the keyed hash of ``entity``."""
        return f"{self.number(entity) & (1 << 64) - 1:016x}".translate(HEX_TO_LETTERS).capitalize()

    def __call__(self, tweak: str, value: int, size: int) -> int:
        # One step along a cycle through all numbers in keyed order.
        place = self._mix(tweak, value, size, range(ROUNDS))
        return self._mix(tweak, (place + 1) % size, size, range(ROUNDS - 1, -1, -1))


def shuffle(permute: Permutation, kind: str, text: str) -> str:
    """``text`` with every character replaced by one of its class; capitals, signs and order of classes stay."""
    folded = [char.lower() if len(char.lower()) == 1 else char for char in text]
    places = [PLACES.get(char, (None, 0)) for char in folded]
    classes = [number for number, _ in places]
    value, size = 0, 1
    for number, place in places:
        if number is not None:
            value, size = value * len(CLASSES[number]) + place, size * len(CLASSES[number])
    if size == 1:
        return permute.letters(f"{kind}|{text}") if re.search(r"\w", text) else text
    form = "".join("?" if number is None else chr(97 + number) for number in classes)
    value = permute(f"{kind}|{form}", value, size)
    out = []
    for char, original, number in zip(reversed(folded), reversed(text), reversed(classes)):
        if number is not None:
            value, place = divmod(value, len(CLASSES[number]))
            char = CLASSES[number][place]
        out.append(char.upper() if original != original.lower() and len(char.upper()) == 1 else char)
    return "".join(reversed(out))


def _put_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def _check_digit(digits: str) -> int:
    """The Luhn check digit that follows ``digits``."""
    return -sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _number(permute: Permutation, kind: str, text: str, keep: int = 0) -> str:
    digits = "".join(re.findall(r"\d", text))
    return _put_digits(text, digits[:keep] + shuffle(permute, kind, digits[keep:]))


def _card(permute: Permutation, text: str) -> str:
    digits = "".join(re.findall(r"\d", text))
    new = digits[0] + shuffle(permute, "card", digits[1:-1])
    # The distance from the right check digit stays, so valid numbers stay valid and others invalid.
    return _put_digits(text, new + str((int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(new)) % 10))


def _ip(permute: Permutation, text: str) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, permute("ip", value, 1 << 32).to_bytes(4, "big")))


def _phone(permute: Permutation, text: str) -> str:
    """The country code stays; the last ten digits at most change."""
    count = len(re.findall(r"\d", text))
    return _number(permute, "phone", text, max(len(re.match(r"\+?(\d*)", text)[1]) if re.match(r"\+\d{1,3}\D", text) else 0, count - 10))


def _email(permute: Permutation, text: str) -> str:
    """Local part and domain are told apart, so a shared domain stays shared; the last label stays."""
    local, domain = text.split("@")
    name, last = domain.rsplit(".", 1)
    return f"{shuffle(permute, 'local', local)}@{shuffle(permute, 'domain', name)}.{last}"


def _person(permute: Permutation, text: str) -> str:
    title = re.match(rf"(?:{TITLES})\.? ", text)
    start = title.end() if title else 0
    out = []
    for word in text[start:].split(" "):
        names = next((names for names in GIVEN_NAMES if word.lower() in names), None)
        new = names[permute("given", names.index(word.lower()), len(names))] if names else shuffle(permute, "name", word)
        # Listed names stand for each other, so another name moves on until it meets none of them.
        while not names and new.lower() in LISTED:
            new = shuffle(permute, "name", new)
        out.append(new.upper() if word.isupper() and len(word) > 1 else new.title() if names else new)
    return text[:start] + " ".join(out)


SURROGATES: dict[str, Callable[[Permutation, str], str]] = {
    "email": _email,
    "ip": _ip,
    "ssn": lambda permute, text: _number(permute, "ssn", text),
    "card": _card,
    "phone": _phone,
    "person": _person,
}


def find(text: str, patterns: dict[str, re.Pattern]) -> list[tuple[int, int, str]]:
    """Entities ``(start, end, kind)`` in order; where two overlap the first kind of ``PATTERNS`` counts."""
    found: list[tuple[int, int, str]] = []
    for kind, pattern in patterns.items():
        if NEEDED.get(kind, "") in text:
            new = [(m.start(), m.end(), kind) for m in pattern.finditer(text)]
            if new and found:
                taken = sorted(found)
                ends = [span[1] for span in taken]
                new = [s for s in new if (i := bisect_right(ends, s[0])) == len(taken) or taken[i][0] >= s[1]]
            found += new
    return sorted(found + _bare_surnames(text, sorted(found)))


def _bare_surnames(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Other mentions of the surnames of the persons in ``found``."""
    surnames = {text[start:end].split(" ")[-1].lower() for start, end, kind in found if kind == "person"}
    if not surnames:
        return []
    ends = [span[1] for span in found]
    words = [(m.start(), m.end(), "person") for m in re.finditer(rf"\b{CAPITAL_WORD}", text) if re.sub(r"['’]s$", "", m[0].lower()) in surnames]
    words = [(start, end - 2 if text[start:end].lower() not in surnames else end, kind) for start, end, kind in words]
    return [w for w in words if (i := bisect_right(ends, w[0])) == len(found) or found[i][0] >= w[1]]


def _entity(kind: str, text: str) -> str:
    """What all spellings of one entity have in common."""
    return f"{kind}|{re.sub(r'[^0-9]', '', text) if kind in ('card', 'phone', 'ssn') else text.lower()}"


ENTITY = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("entity", pa.int64())]))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``entities`` (kind, surrogate, entity), which replaces one of that name."""
    docs = docs.drop("entities")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        patterns = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
        for batch in slices(batches):
            texts, entities = [], []
            for text in batch.column(at).to_pylist():
                parts, own, done = [], [], 0
                for start, end, kind in find(text or "", patterns):
                    new = SURROGATES[kind](permute, text[start:end])
                    parts += [text[done:start], new]
                    own.append({"kind": kind, "surrogate": new, "entity": permute.number(_entity(kind, text[start:end]))})
                    done = end
                texts.append(text if text is None else "".join([*parts, text[done:]]))
                entities.append(own)
            columns = [*batch.columns, pa.array(entities, ENTITY)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "entities"])

    added = StructType.fromDDL("entities array<struct<kind:string,surrogate:string,entity:long>>")
    return docs.mapInArrow(run, StructType(docs.schema.fields + added.fields))


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates ``(kind, surrogate)`` that stand for several entities of ``replaced``; none are expected."""
    # Two numbers per surrogate tell whether there are several; they are found before the shuffle.
    found = replaced.select(F.inline("entities")).groupBy("kind", "surrogate").agg(F.min("entity").alias("low"), F.max("entity").alias("high"))
    return found.filter("low <> high").select("kind", "surrogate")


def checked(replaced: DataFrame) -> DataFrame:
    """``replaced``, written to the shared work folder once no two of its entities share a surrogate; else an error."""
    replaced = stored(replaced, "surrogates")
    shared = collisions(replaced).take(3)
    if shared:
        raise ValueError(f"surrogates that stand for several entities, such as {shared}: use another key")
    return replaced
