"""PII and secret detection using regular expressions that run in the JVM.

A mention consists of an optional context prefix (``lead``), such as ``password=`` or a country code, and a value.
Mentions with the same canonical value refer to one entity. A name is detected by a preceding title or a known
given name, and each of its words then counts as a mention throughout that document.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amina Ayesha Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Isabel "
    "Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie "
    "Susan Ursula Zainab",
    (
        "Latin",
        "male",
    ): "Ahmed Ali Andreas Antonio Bilal Bob Carlos Charles Daniel David François Hans Imran James "
    "Javier John José Joseph Juan Klaus Luis Matthew Michael Muhammad Omar Paul Peter Pierre Rahul Richard Robert "
    "Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.|Mr|Mrs|Ms|Miss|Herr|Frau|Mme|Madame|Monsieur|Señor|Señora"

ALPHANUMERIC = r"[\p{L}\p{N}]"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?:{TITLES}|{_GIVEN_NAME}) {_NAME_WORD}(?:[ -]{_NAME_WORD})?"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
# Compressed IPv6 addresses need a global or local prefix to distinguish them from scoped names in source code.
_SHORT_IPV6 = rf"(?i:fe80|(?:[23]\p{{XDigit}}|f[cd])\p{{XDigit}}{{2}}(?::{_HEXTET}){{1,5}}):(?::{_HEXTET}){{1,6}}"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))"""
_SECRET_VALUE = rf"""(?=[^\s"']{{0,5}}{ALPHANUMERIC})[^\s"']{{5,}}[^\s"'.,;]"""
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"


@dataclass(frozen=True)
class EntityType:
    """Matching rules for an entity type: ``pattern`` matches a whole mention and ``lead`` its context prefix.

    ``head`` and ``tail`` match the value's prefix and suffix, which indicate type or gender and are preserved in
    its surrogate. Canonicalisation keeps only the digits of a ``numeric`` value and removes the spaces from a
    ``spaced`` one. Other values are lowercased unless ``cased``.
    """

    pattern: str
    lead: str = ""
    head: str = ""
    tail: str = ""
    numeric: bool = False
    spaced: bool = False
    cased: bool = False


# If several patterns match, the first takes precedence.
_PATTERN_ENTITY_TYPES = {
    "email": EntityType(
        ALPHANUMERIC
        + r"[\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}{2,24}",
    ),
    "ipv4": EntityType(rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "ipv6": EntityType(rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_SHORT_IPV6}"),
    "mac": EntityType(r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    "iban": EntityType(
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?<=\d ?\d ?\d)",
        head="[A-Z]{2}",
        spaced=True,
    ),
    "card": EntityType(
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        head=r"\d",
        numeric=True,
    ),
    "national_id": EntityType(r"\d{3}(?:-\d{2}-\d{4}|\d{2}-\d{7}-\d)", numeric=True),
    "phone": EntityType(
        r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11})",
        lead=r"\+1|1(?=[ .(-])|\+\d{1,3}(?=\D)|\+\d\d",
        numeric=True,
    ),
    "access_key": EntityType(
        rf"(?:{_KEY_PREFIX})[A-Za-z0-9][A-Za-z0-9_-]{{15,}}+",
        head=_KEY_PREFIX,
        cased=True,
    ),
    "secret": EntityType(_SECRET_LABEL + _SECRET_VALUE, lead=_SECRET_LABEL, cased=True),
}
ENTITY_TYPES = _PATTERN_ENTITY_TYPES | {
    "given_name": EntityType(_GIVEN_NAME, cased=True),
    "surname": EntityType(
        _NAME_WORD, tail=r"(?<=..)(?:[оеё]ва?|ина?|ская|ский|ου|ος|ης)"
    ),
}
_ANY_ENTITY_PATTERN = "|".join(
    entity_type.pattern for entity_type in _PATTERN_ENTITY_TYPES.values()
)


def has_mentions(text: Column) -> Column:
    """Return whether the text contains any entity mention; false for null."""
    return coalesce(
        text.rlike(f"{_START}(?:{_ANY_ENTITY_PATTERN}|{_FULL_NAME}){_END}"), lit(False)
    )


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of all person names in the text, excluding titles."""
    names = array_join(
        regexp_extract_all(text, lit(_START + _FULL_NAME + _END), 0), " "
    )
    return array_distinct(
        regexp_extract_all(names, lit(f"(?!(?:{TITLES}){_END}){_NAME_WORD}"), 0)
    )


def mention_pattern(name_words: Column) -> Column:
    """Build the regex matching all mentions in a document, given the result of ``extract_name_words``."""
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_ANY_ENTITY_PATTERN), name_words),
        lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of the mention's entity type."""
    return coalesce(
        *[
            when(mention.rlike(rf"\A(?:{rules.pattern})\z"), name)
            for name, rules in ENTITY_TYPES.items()
        ]
    )


def extract_affix(entity_type: Column, text: Column, affix: str) -> Column:
    """Extract a mention's ``lead`` or a value's ``head`` or ``tail``; empty if the entity type defines none."""
    template = r"(?:{})\z" if affix == "tail" else r"\A(?:{})"
    patterns = {
        name: template.format(getattr(rules, affix))
        for name, rules in ENTITY_TYPES.items()
        if getattr(rules, affix)
    }
    matches = [
        when(entity_type == name, regexp_extract(text, pattern, 0))
        for name, pattern in patterns.items()
    ]
    return coalesce(*matches, lit(""))


def canonicalise(entity_type: Column, value: Column) -> Column:
    """Normalise a value to the canonical form for its entity type."""

    def has_flag(flag: str) -> Column:
        return entity_type.isin(
            [name for name, rules in ENTITY_TYPES.items() if getattr(rules, flag)]
        )

    return (
        when(has_flag("numeric"), regexp_replace(value, r"\D", ""))
        .when(has_flag("spaced"), replace(value, lit(" ")))
        .when(has_flag("cased"), value)
        .otherwise(lower(value))
    )
