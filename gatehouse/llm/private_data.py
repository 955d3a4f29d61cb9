"""Private data: entities in texts replaced by keyed surrogates of the same type, script and format.

All of it is built-in expressions. A surrogate swaps each letter for one of the same kind (vowel, consonant, capital,
script) and each digit for a digit. How far a half of the entity is turned depends on the key and on the other half, so
that the step can be undone: different entities keep different surrogates, and the same entity has the same one in every
document and in every mix of capitals.

A person's name is replaced word by word, so that "Mr John Smith" and "Mr Smith" stay one family. Known first names become
others of the same gender, script and length; other names keep their last letter, which often shows a gender too.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,200}+@[\w-]++(?:\.[\w-]++)+"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
CARD = r"(?<!\w)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\w)"
NATIONAL_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: Eight digits in groups of three are a number such as 12 345 678, not a phone.
PHONE = r"(?!\d{2} \d{3} \d{3}(?!\w)|\d{2}\.\d{3}\.\d{3}(?!\w))(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{8,15}(?!\w)"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
HEX_SECRET = r"(?<!\w)(?=[a-f]*+\d)[0-9a-f]{16,}+(?!\w)"
PERSON = r"(?<!\w)(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Mlle|Monsieur|Madame|Sra?|Señora?)\.? (?:\p{Lu}\. )*+\p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++)?"
#: All entities begin where no word goes on, which is tested once for each character.
ENTITY = r"(?<!\w)(?:" + "|".join((EMAIL, IPV4, CARD, NATIONAL_ID, PHONE, IBAN, ACCESS_KEY, HEX_SECRET, PERSON)) + ")"
#: A quick test that every text with an entity passes: a digit, an at sign, the head of an access key, or a title before a name.
HINT = r"[\d@]|AKIA|[MHFSDP](?:rs?|s|iss|rof|errn?|rau|me|lle|onsieur|adame|ra?|eñora?)\.? \p{Lu}"
TITLE = r"^\p{L}+\.? "

#: Common first names, men's and women's by script; a name is replaced by one of the same length in its row.
FIRST_NAMES = (
    "John Paul Mark Adam Karl Hans Jean Luis Juan Hugo James David Peter Simon Lukas Jonas Pablo Diego Louis Henri "
    "Robert Thomas Daniel Martin Stefan Carlos Javier Julien Pierre Michael William Matthew Anthony Andreas Antonio Vincent",
    "Anna Emma Mary Lisa Lena Sara Jane Rosa Maria Laura Clara Sarah Julia Elena Marie Alice Heidi "
    "Sophie Ingrid Carmen Monika Isabel Claire Sabine Teresa Louise Barbara Susanne Valerie Deborah Claudia",
    "Иван Олег Юрий Глеб Павел Роман Антон Сергей Андрей Михаил Максим",
    "Анна Нина Вера Мария Ольга Елена Ирина Дарья Марина Галина Полина Татьяна Наталья",
)

#: Characters that may stand for one another.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
HEX_ALPHABETS = ("0123456789", "abcdef")


def _turned(half: Column, digest: Column, alphabets: tuple[str, ...]) -> Column:
    """Each character moved along its alphabet by the matching byte of a hex digest; others stay."""

    def turn(char: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        out = char
        for letters in alphabets:
            at = F.locate(char, F.lit(letters)) if isinstance(letters, Column) else F.instr(F.lit(letters), char)
            out = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + by) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(half, ""), turn), "")


def _kept_format(entity: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A keyed one-to-one replacement of the same length and format, for entities of two characters or more."""
    middle = F.floor(F.length(entity) / 2).cast("int")
    left, right = F.substring(entity, F.lit(1), middle), F.substring(entity, middle + 1, F.length(entity))
    digest = lambda step, other: F.sha2(F.concat(F.lit(f"{key}|{step}|"), F.lower(other)), 256)
    return F.transform(F.array(F.struct(left.alias("l"), _turned(right, digest(1, left), alphabets).alias("r"))),
                       lambda x: F.concat(_turned(x["l"], digest(2, x["r"]), alphabets), x["r"]))[0]


def _address(entity: Column, key: str) -> Column:
    """A keyed one-to-one replacement of an IPv4 address that is an address again."""
    part = F.transform(F.split(entity, r"\."), lambda x: x.cast("int"))
    mask = lambda step, x: F.xxhash64(F.lit(key), F.lit(step), x).bitwiseAND(F.lit(65535))
    halves = F.array(F.struct((part[0] * 256 + part[1]).cast("long").alias("l"), (part[2] * 256 + part[3]).cast("long").alias("r")))
    halves = F.transform(halves, lambda x: F.struct(x["l"].alias("l"), x["r"].bitwiseXOR(mask(1, x["l"])).alias("r")))
    halves = F.transform(halves, lambda x: F.struct(x["l"].bitwiseXOR(mask(2, x["r"])).alias("l"), x["r"].alias("r")))
    byte = lambda x: [F.shiftright(x, 8).cast("string"), x.bitwiseAND(F.lit(255)).cast("string")]
    return F.transform(halves, lambda x: F.concat_ws(".", *byte(x["l"]), *byte(x["r"])))[0]


def swapped_names(key: str) -> dict[str, str]:
    """Each known first name with its replacement, another of the same gender, script and length."""
    out = {}
    for row in FIRST_NAMES:
        by_length: dict[int, list[str]] = {}
        for name in row.split():
            by_length.setdefault(len(name), []).append(name)
        for names in by_length.values():
            by = 1 + int(hashlib.sha256(f"{key}|{names[0]}".encode()).hexdigest(), 16) % max(1, len(names) - 1)
            out |= {name: names[(i + by) % len(names)] for i, name in enumerate(names)}
    return out


def _person(entity: Column, key: str) -> Column:
    """A person with the title kept and every name replaced on its own."""
    swapped = swapped_names(key)
    known = F.create_map(*[F.lit(x) for pair in swapped.items() for x in pair])
    turned = lambda name: F.concat(_kept_format(F.regexp_replace(name, r"\p{L}$", ""), key), F.regexp_extract(name, r"\p{L}$", 0))
    # A name turned into a known one is turned again: known names are taken.
    free = lambda name: F.transform(F.array(turned(name)), lambda x: F.when(F.initcap(x).isin(list(swapped)), turned(x)).otherwise(x))[0]

    def replace(name: Column) -> Column:
        other = F.try_element_at(known, F.initcap(name))
        return F.when(other.isNull(), free(name)).when(name == F.upper(name), F.upper(other)).otherwise(other)

    names = F.split(F.regexp_replace(entity, TITLE, ""), " ")
    return F.concat(F.regexp_extract(entity, TITLE, 0), F.array_join(F.transform(names, replace), " "))


def kind(entity: Column) -> Column:
    """Type of a found entity."""
    rules = [("email", F.contains(entity, F.lit("@"))), ("ip", entity.rlike(r"^\d+(\.\d+){3}$")), ("person", entity.rlike(TITLE + r"\p{Lu}")),
             ("secret", entity.rlike("^(AKIA[0-9A-Z]{16}|[0-9a-f]*[a-f][0-9a-f]*)$")), ("card", entity.rlike(f"^(?:{CARD})$")), ("national_id", entity.rlike(f"^(?:{NATIONAL_ID})$")),
             ("phone", entity.rlike(r"^[+(\d]"))]
    return reduce(lambda out, rule: F.when(rule[1], rule[0]).otherwise(out), reversed(rules), F.lit("iban"))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of an entity: e-mail endings, country codes, key prefixes and titles stay."""
    around = lambda head, tail, alphabets=ALPHABETS: F.concat(
        F.regexp_extract(entity, head, 0), _kept_format(F.regexp_replace(F.regexp_replace(entity, head, ""), tail, ""), key, alphabets), F.regexp_extract(entity, tail, 0))
    none = r"\b\B"
    valid_ip = entity.rlike(r"^(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?!$)|$)){4}$")
    return (F.when(F.contains(entity, F.lit("@")), around(none, r"\.[A-Za-z]+$"))
            .when(valid_ip, _address(entity, key))
            .when(entity.rlike("^[0-9a-f]*[a-f][0-9a-f]*$"), around(none, none, HEX_ALPHABETS))
            .when(entity.rlike(TITLE + r"\p{Lu}"), _person(entity, key))
            .otherwise(around(r"^(\+\d{1,3}(?=\D)|AKIA|[A-Z]{2}(?=\d\d))", none)))


def entities(text: Column | str) -> Column:
    """Array of the private entities of a text in order; empty for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))


def colliding_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that different entities share, with those entities; capitals don't count."""
    found = docs.where(F.col(text).rlike(HINT)).select(F.explode(entities(text)).alias("entity")).distinct()
    pairs = found.select(F.lower("entity").alias("entity"), F.lower(surrogate(F.col("entity"), key)).alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("n"), F.min("entity").alias("one"), F.max("entity").alias("other")).where("n > 1")


def distinct_key(docs: DataFrame, key: str, text: str = "text") -> str:
    """The key, or the first variant of it, under which no two entities of the documents share a surrogate.

    Surrogates are one-to-one but for rare names, so that one variant nearly always does; after ten an error tells so.
    """
    for tried in range(10):
        chosen = f"{key}#{tried}" if tried else key
        if not colliding_surrogates(docs, chosen, text).head(1):
            return chosen
    raise ValueError("entities share a surrogate under every variant of the key")


def with_surrogates(docs: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """The documents with every private entity of their text replaced; `found` names a column for the entities' types.

    Null stays null, texts without entities stay as they are, and all other columns are untouched.
    """
    whole = F.col(text)
    between, inside = F.split(whole, ENTITY, -1), entities(whole)
    swapped = F.transform(inside, lambda e: surrogate(e, key))
    parts = F.zip_with(between, swapped, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    has = whole.rlike(HINT)
    columns = {text: F.when(has, F.array_join(parts, "")).otherwise(whole)}
    if found:
        columns[found] = F.when(has, F.transform(inside, kind)).otherwise(F.array().cast("array<string>"))
    return docs.withColumns(columns)
