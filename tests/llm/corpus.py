"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from tests.support import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "at count digest fingerprint key _right_key_ leaks length node part runs serial size variant".split()


def prose(seed, num_words, alphabet="abdeghiklmnoprstu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


# Nulls, empty and very long texts, non-Latin scripts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n"),
    (-2, "Grüße, 東京 \U0001f3d5 it's  É\u0301 \u0085 x  y\n\n z <|endoftext|> 12\x00"),
    (None, prose("no id", 30)),
    (None, None),
    (2**40, prose("long", 60_000)),
    (2**40 + 1, prose("twice", 40)),
    (2**40 + 1, prose("twice", 40)),
    (2**40 + 1, prose("same id", 40)),
]


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows, plus columns that collide with the operators' internal names."""
    extra_schema = ", ".join(
        f"`{name}` string" for name in [*CLASHING_COLUMNS, "dotted.name"]
    )
    padded_rows = [(*row, *CLASHING_COLUMNS, None) for row in rows]
    return create_df(
        spark, f"doc_id long, text string, {extra_schema}", padded_rows
    ).repartition(3)


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def token_ids(name, texts):
    """Encode each full text directly with the tokenizers library and append the EOS token ID."""
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 0] for encoding in encodings]
