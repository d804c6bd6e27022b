"""Small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from creditloom.llm.tokens import ID_TYPE, read_vocabulary
from creditloom.sources.tables import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "Vertex",
    "weight",
    "label",
    "rank",
    "identity",
    "names",
    "position",
    "odd.name",
)

# Nonsense placeholders for toxic terms.
TOXIC_WORDS = ("schwurbx", "quylthch", "whyxjoch")


def make_words(seed: object, count: int) -> list[str]:
    """Generate pronounceable pseudo-words with few duplicates."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: object, count: int) -> str:
    return " ".join(make_words(seed, count))


def make_toxic_text(seed: object, count: int = 120) -> str:
    return " ".join(
        f"{make_text((seed, i), 30)} {TOXIC_WORDS[i % 3]}" for i in range(count // 30)
    )


def replace_words(text: str, seed: object, count: int) -> str:
    """Replace ``count`` randomly chosen words with generated ones."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), count),
        make_words(("new", seed), count),
    ):
        words[index] = word
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (
        5,
        "Ünïcödé 日本語 😀\u00a0text\u2003 it's <|endoftext|> \x1c\x85 12,5  \n\n  end  ",
    ),
    (6, make_text("long", 30_000)),
    (7, make_text("twice", 80)),
    (7, make_text("twice", 80)),
    (8, make_text("first of one id", 80)),
    (8, make_text("second of one id", 80)),
    (None, make_text("twice", 80)),
    (None, make_text("no id", 80)),
    (None, None),
]


def expected_token_ids(texts: dict, vocab_name: str = "byte_bpe_50k.json") -> dict:
    tokenizer = Tokenizer.from_str(read_vocabulary(None, vocab_name))
    tokenizer.encode_special_tokens = True
    return {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for key, text in texts.items()
    }


def reassemble_token_ids(pieces) -> dict:
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(token_ids[piece["doc_id"]])
        token_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], ID_TYPE).tolist()
    return token_ids


def brute_force_components(
    num_vertices: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each vertex from 0 to ``num_vertices - 1`` with the smallest vertex in its connected component."""
    roots = list(range(num_vertices))
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
