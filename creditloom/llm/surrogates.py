"""PII pseudonymisation with keyed surrogates of the same type and format, using only built-in Spark functions.

A surrogate is generated once per entity from the HMAC of its value, so all mentions in the corpus get the same one
and guesses cannot be verified without the key. Each character is randomised within its class and script. Card numbers
and IBANs get valid check digits, IPv4 addresses get valid octets, and given names are permuted within their script
and gender. A candidate that collides with a real value in the corpus or another entity's surrogate is regenerated.

Documents without mentions are never shuffled.
"""

import hashlib
import hmac
import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from creditloom.llm import entities
from creditloom.llm.frames import bind_once
from creditloom.operators.tables import disable_broadcast
from creditloom.runtime import checkpoint, stage_as_parquet

# Replacement alphabet for each character class. The first matching class applies.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[aeiou]": "aeiou",
    r"[à-åè-ïò-öù-ü]": "áàâäéèêíóôöúü",
    r"[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    r"[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    r"\p{IsArabic}": "ابتجحخدرزسشصطعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगचजटतदनपबमयरलवशसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{IsHiragana}": "あいうかきくさしすたちなにはまみやら",
    r"\p{IsKatakana}": "アイウカキクサシスタチナニハマミヤラ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_LETTERS = "abcdef"

# A small value space can be exhausted. After this many attempts, each retry adds a character to ensure uniqueness.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _randomise_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    def randomise_character(character: Column, position: Column) -> Column:
        alphabet_cases = [
            when(character.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        ]
        choices = coalesce(
            when(is_hex & character.rlike("[a-f]"), _HEX_LETTERS),
            *alphabet_cases,
            character
        )
        return bind_once(
            choices,
            lambda alphabet: alphabet.substr(
                1 + _random_index(seed, position, length(alphabet)), lit(1)
            ),
        )

    return array_join(
        transform(_split_characters(lower(text)), randomise_character), ""
    )


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit with the Luhn check digit of the preceding digits."""
    payload = left(number, length(number) - 1)
    weighted_digits = transform(
        _split_characters(reverse(payload)),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    total = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with valid check digits (ISO 7064, modulo 97)."""
    country = left(iban, lit(2))
    account = substr(iban, lit(5))

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _randomise_octets(address: Column, seed: Column, any_width: bool) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        width = lit(0) if any_width else length(octet)
        return (
            lit([0, 0, 10, 100])[width]
            + _random_index(seed, position, lit([256, 10, 90, 156])[width])
        ).cast("string")

    return array_join(transform(split(address, r"\."), randomise_octet), ".")


def _with_candidates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Add this attempt's lowercase candidate ``surrogate`` for each ``(kind, value)``."""
    kind, value, seed, prefix, suffix, candidate = map(
        col, ("kind", "value", "seed", "head", "tail", "drawn")
    )
    extra_chars = max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
    body = value.substr(
        length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    padded_body = concat(
        body, repeat(regexp_extract(body, entities.ALPHANUMERIC, 0), extra_chars)
    )
    prepared = pending.withColumns(
        {
            "seed": hmac_sha256(key, concat_ws("\n", kind, lit(str(attempt)), value)),
            "head": entities.extract_affix(kind, value, "head"),
            "tail": entities.extract_affix(kind, value, "tail"),
            "hexadecimal": kind.isin("secret", "ipv6", "mac")
            & value.rlike(r"\A[\p{XDigit}:-]+\z"),
        }
    ).withColumn(
        "drawn",
        concat(
            lower(prefix),
            _randomise_characters(padded_body, seed, col("hexadecimal")),
            suffix,
        ),
    )
    surrogate = when(kind == "card", _with_luhn_check_digit(candidate)).when(
        kind == "iban", _with_iban_check_digits(candidate)
    )
    if extra_chars <= MAX_FORMAT_PRESERVING_ATTEMPTS:
        surrogate = surrogate.when(
            kind == "ipv4", _randomise_octets(value, seed, any_width=extra_chars > 0)
        )
    return prepared.select(
        "kind", "value", surrogate.otherwise(candidate).alias("surrogate")
    )


def _surrogate_given_name(name: Column, key: bytes) -> Column:
    """Map a name to its successor in a keyed permutation of its list, so none collide or map to themselves."""
    names, successors = [], []
    for name_group in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            name_group.split(),
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        names += shuffled
        successors += shuffled[1:] + shuffled[:1]
    return map_from_arrays(lit(names), lit(successors))[name]


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Map each distinct ``(kind, value)`` to a ``surrogate``, unique per kind. The result is as secret as the key."""
    distinct = checkpoint(mentions.select("kind", "value").distinct())
    is_given_name = col("kind") == "given_name"
    mappings = [
        distinct.filter(is_given_name).withColumn(
            "surrogate", _surrogate_given_name(col("value"), key)
        )
    ]
    pending = distinct.filter(~is_given_name)
    reserved = pending.select("kind", lower("value").alias("surrogate"))
    for attempt in itertools.count():
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, mappings)
        available = _with_candidates(pending, key, attempt).join(
            disable_broadcast(reserved), ["kind", "surrogate"], "anti"
        )
        assigned = checkpoint(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        mappings.append(assigned)
        reserved = reserved.union(assigned.drop("value"))
        pending = checkpoint(
            pending.join(disable_broadcast(assigned), ["kind", "value"], "anti")
        )


def _match_formatting(surrogate: Column, original: Column) -> Column:
    """Apply the original mention's letter case and separators to the surrogate."""
    new_chars, old_chars = (
        regexp_extract_all(text, lit(entities.ALPHANUMERIC), 0)
        for text in (surrogate, original)
    )
    cased_chars = zip_with(
        new_chars,
        old_chars,
        lambda new, old: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    return _interleave(split(original, entities.ALPHANUMERIC), cased_chars)


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, count_col: str = "n_replaced"
) -> DataFrame:
    """Replace PII throughout ``text`` with surrogates and add each row's mention count as ``count_col``.

    Null texts, empty texts and texts without mentions are unchanged. Only ``text`` is read, so ids may be null or
    duplicated, and duplicate rows get the same result. All rows and columns are preserved, except that
    ``count_col`` overwrites an existing column of that name. Empty input returns an empty DataFrame. The key is
    recoverable from Spark's query plans, so restrict access to the event logs.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    text = col("row.text")
    kind = col("kind")
    mention = col("mention")
    has_pii = entities.has_mentions(col("text"))
    pattern = entities.mention_pattern(col("names"))
    pii_docs = stage_as_parquet(
        docs.filter(has_pii)
        .select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_number")
        )
        .withColumn("names", entities.extract_name_words(text))
        .withColumn("mentions", regexp_extract_all(text, pattern, 0))
    )
    mentions = stage_as_parquet(
        pii_docs.select(
            "row_number", posexplode("mentions").alias("position", "mention")
        )
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("lead", entities.extract_affix(kind, mention, "lead"))
        .withColumn("spelling", substr(mention, length("lead") + 1))
        .withColumn("value", entities.canonicalise(kind, col("spelling")))
    )
    replacement = concat(
        "lead", _match_formatting(col("surrogate"), col("spelling"))
    ).alias("text")
    replacements = (
        mentions.join(
            disable_broadcast(assign_surrogates(mentions, key)), ["kind", "value"]
        )
        .groupBy("row_number")
        .agg(
            sort_array(collect_list(struct("position", replacement))).alias(
                "replacements"
            )
        )
    )
    rewritten_text = _interleave(
        split(text, pattern), coalesce("replacements.text", array())
    )
    row = (
        col("row")
        .withField("text", rewritten_text)
        .withField(count_col, size("mentions"))
    )
    pseudonymised = (
        pii_docs.join(disable_broadcast(replacements), "row_number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~has_pii).withColumn(count_col, lit(0)).union(pseudonymised)
