"""SimHash fingerprints, and the search for all of them within a Hamming radius. Built-in functions only.

Every distinct word votes on each of 64 bits with its weight: for the bit where its hash has it set, against it
otherwise (Charikar, 2002). For the search, the bits are cut into blocks. Fingerprints that differ in at most
``radius`` bits agree on all but ``radius`` blocks, so they meet in the table that is keyed by those blocks
(Manku, Jain and Das Sarma, 2007). A mask selects a table's blocks, which spares permuting them to the front.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.components import with_component_minimum
from creditloom.llm.frames import bind_once, tile_buckets
from creditloom.runtime import checkpoint

FINGERPRINT_BITS = 64
WORD = r"[\p{L}\p{M}\p{N}]+"

# At radius 3 this gives 20 tables with keys of about 32 bits, which keeps buckets small for billions of texts.
KEY_BLOCKS = 3

# Votes are counted several to a long. A handful of words is tallied in signed bytes, eight to a long, which their
# weights cannot overflow. The text's own tally keeps bit b and bit b + 32 in the two halves of a long.
MAX_WEIGHT = 15
_TERMS_PER_CHUNK = 127 // MAX_WEIGHT
_HALF_BITS = FINGERPRINT_BITS // 2
_BYTE_LSB_MASK = 0x0101010101010101
_HALF_LOW_BYTE_MASK = 0x000000FF000000FF


def _weighted_terms(words: Column) -> Column:
    """``(hash, weight)`` of each distinct word in a sorted array.

    The weight is the word's length, which stands in for its rarity and needs no corpus, plus the whole part of
    the binary logarithm of its count, up to ``MAX_WEIGHT``.
    """
    positions = F.slice(sequence(lit(0), size(words)), 1, size(words))
    run_ends = F.filter(
        positions,
        lambda position: ~words[position].eqNullSafe(get(words, position + 1)),
    )

    def term(end: Column, previous_end: Column) -> Column:
        doublings = floor(log2(end - coalesce(previous_end, lit(-1)) + 0.5))
        weight = least(length(words[end]) + doublings, lit(MAX_WEIGHT))
        return struct(xxhash64(words[end]).alias("hash"), weight.alias("weight"))

    return bind_once(
        run_ends,
        lambda ends: transform(ends, lambda end, run: term(end, get(ends, run - 1))),
    )


def _weighted_majority_bits(terms: Column) -> Column:
    """The long whose set bits are those with more weight for them than against. A tally ends with the total."""
    zero = lit(0).cast("long")

    def vote(tally: Column, term: Column) -> Column:
        set_bits = [
            shiftrightunsigned(term["hash"], bit).bitwiseAND(_BYTE_LSB_MASK)
            for bit in range(8)
        ]
        return array(
            *[
                tally[place] + term["weight"] * bits
                for place, bits in enumerate([*set_bits, 1])
            ]
        )

    def add_handful(tally: Column, first: Column) -> Column:
        def widened(few: Column) -> Column:
            counts = [
                shiftright(few[bit % 8], bit // 8 * 8).bitwiseAND(_HALF_LOW_BYTE_MASK)
                for bit in range(_HALF_BITS)
            ]
            return array(
                *[tally[place] + count for place, count in enumerate([*counts, few[8]])]
            )

        return aggregate(
            F.slice(terms, first, _TERMS_PER_CHUNK),
            array_repeat(zero, 9),
            vote,
            widened,
        )

    def outcome(tally: Column) -> Column:
        def append(bits: Column, bit: Column) -> Column:
            pair = tally[bit % _HALF_BITS]
            in_favour = when(bit < _HALF_BITS, pair % (1 << _HALF_BITS)).otherwise(
                shiftright(pair, _HALF_BITS)
            )
            return shiftleft(bits, 1).bitwiseOR(
                (2 * in_favour > tally[_HALF_BITS]).cast("long")
            )

        return aggregate(sequence(lit(FINGERPRINT_BITS - 1), lit(0)), zero, append)

    handfuls = sequence(lit(1), size(terms) + 1, lit(_TERMS_PER_CHUNK))
    return aggregate(handfuls, array_repeat(zero, _HALF_BITS + 1), add_handful, outcome)


def simhash(text: Column | str) -> Column:
    """The 64-bit fingerprint of a whole text, ignoring case and punctuation. Null or no words give 0."""
    words = sort_array(regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0))
    return bind_once(bind_once(words, _weighted_terms), _weighted_majority_bits)


def hamming_distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of bits on which two fingerprints agree: 1 for equal texts, about a half without common words."""
    return 1 - hamming_distance(one, other) / FINGERPRINT_BITS


def table_masks(radius: int, key_blocks: int = KEY_BLOCKS) -> list[int]:
    """The key bits of each table, as signed longs. Any ``key_blocks`` finds every pair; more compare fewer."""
    blocks = radius + key_blocks
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"{FINGERPRINT_BITS} bits do not allow a radius of {radius} with {key_blocks} blocks to a key."
        )
    borders = [1 << FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [high - low for low, high in itertools.pairwise(borders)]
    masks = map(sum, itertools.combinations(block_masks, key_blocks))
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = KEY_BLOCKS,
    slice_rows: int = 512,
) -> DataFrame:
    """Every pair ``(a, b)`` of a table's distinct ``fingerprint`` values within ``radius`` bits, once."""
    distinct = checkpoint(fingerprints.select("fingerprint").dropna().distinct())
    masks = [lit(mask).cast("long") for mask in table_masks(radius, key_blocks)]
    keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = distinct.select("fingerprint", posexplode(keys).alias("table", "key"))
    tiles = tile_buckets(entries, ["table", "key"], "fingerprint", slice_rows)

    tile = ["table", "key", "low_slice", "high_slice"]
    low = tiles.filter(col("slice") == col("low_slice")).select(
        *tile, col("fingerprint").alias("a")
    )
    high = tiles.filter(col("slice") == col("high_slice")).select(
        *tile, col("fingerprint").alias("b")
    )
    a, b = col("a"), col("b")
    agree_in = [
        when(a.bitwiseXOR(b).bitwiseAND(mask) == 0, table)
        for table, mask in enumerate(masks)
    ]
    once = ((col("low_slice") < col("high_slice")) | (a < b)) & (
        col("table") == coalesce(*agree_in)
    )
    return (
        low.join(high, tile)
        .filter((hamming_distance(a, b) <= radius) & once)
        .select("a", "b")
    )


def with_hamming_groups(
    rows: DataFrame, radius: int = 3, key_blocks: int = KEY_BLOCKS
) -> DataFrame:
    """Add ``n_links``, the other rows whose ``fingerprint`` is within ``radius`` bits, and ``component_id``.

    That is the smallest ``doc_id`` reachable by links. Equal fingerprints are searched once, however many rows
    have them, and repeated rows link with each other. A null fingerprint links with nothing; a null id links
    but never names a component. The two columns replace any of the same name, and no rows give no rows.
    """
    classes = checkpoint(
        rows.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    links = checkpoint(find_hamming_links(classes, radius, key_blocks))
    vertices = classes.withColumnRenamed("fingerprint", "vertex")
    both_ways = links.union(links.select("b", "a")).toDF("vertex", "fingerprint")
    reached = (
        both_ways.join(classes, "fingerprint")
        .groupBy("vertex")
        .agg(F.sum("copies").alias("reached"))
    )
    groups = with_component_minimum(vertices, links, "first_id", "component_id").join(
        reached, "vertex", "left"
    )
    n_links = col("copies") - 1 + coalesce("reached", lit(0))
    row = (
        col("row")
        .withField("n_links", coalesce(n_links, lit(0)))
        .withField("component_id", coalesce("component_id", "row.doc_id"))
    )
    keyed = rows.select(struct("*").alias("row"), col("fingerprint").alias("vertex"))
    return (
        keyed.join(checkpoint(groups), "vertex", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
