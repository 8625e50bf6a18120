"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random

import pyarrow as pa

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu an él in ön ur".split()
_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
}
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide (case-insensitively) with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row doc digest variant path runs edit features Score node rank pos count tokens a.b".split()


def generate_prose(seed, n_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def generate_junk_text(seed, n_words):
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word + "#$%" for word in words),
        " ".join(word for word in words[: n_words // 4] for _ in range(4)),
    ][seed % 4]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [generate_prose(rng.random(), 1)]
    return " ".join(words)


def table(spark, rows, schema="doc_id bigint, text string"):
    types = {name: _TYPES[dtype] for name, dtype in map(str.split, schema.split(","))}
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
