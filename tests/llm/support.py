"""Test helpers and small corpora. All texts are synthetic."""

import os
import random

import duckdb
import pyarrow as pa

from cograph.llm.queries import SCHEMAS
from tests.support import make_df, read_table_rows, arrow_to_tuples

DOCUMENTS_SCHEMA = SCHEMAS["documents"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces  ",
    "tab\tand\r\nbreaks\n\n\nend \n",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE} wide\x85 next\N{LINE SEPARATOR} line \x1c sep",
    "It's they'll WE'VE a.b,c 'quoted' x's's 12,345.6",
    "a  <|endoftext|>b<|endoftext|> <s> </s> <unk> <0x41>",
    "Größe é e\N{COMBINING ACUTE ACCENT} İstanbul ǅ ﬁ ① ｶﾞ 東京 🙂 𓀀",
    "\N{LOWER ONE EIGHTH BLOCK} mark\N{LOWER ONE EIGHTH BLOCK}\N{LOWER ONE EIGHTH BLOCK}inside",
    "nul\0byte \N{BYTE ORDER MARK} \N{REPLACEMENT CHARACTER}",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "bytes",
        "digest",
        "content",
        "start",
        "shard",
        "part",
        "row",
        "rank",
        "count",
        "value",
        "measure",
        "bucket",
    ),
    *(
        "N_WORDS",
        "kept",
        "fences",
        "size",
        "rate",
        "copy",
        "ids",
        "score",
        "label",
        "statistics",
        "fingerprint",
    ),
    *(
        "host",
        "votes",
        "spans",
        "first_id",
        "kept_text",
        "n_tokens",
        "vector.x",
        "weight",
        "seed",
        "id",
        "sketch",
    ),
    *("terms", "path", "step", "depth", "lot", "fold"),
]


def generate_text(
    seed,
    n_words,
    syllables=(
        "an",
        "er",
        "in",
        "ou",
        "th",
        "ing",
        "ble",
        "ed",
        "sh",
        "ly",
        "re",
        "on",
    ),
):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows():
    """Return ``doc_id, text`` rows with unusual and very long texts, duplicate texts, rows and ids, and null ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(1, 60_000)),
        (2**40, "x" * 20_000),
        (20, generate_text(2, 80)),
    ]
    return [
        *rows,
        (21, generate_text(2, 80)),
        (21, generate_text(2, 80)),
        (21, generate_text(3, 40)),
        (None, generate_text(4, 30)),
        (None, None),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from ``doc_id, text`` and optionally ``lang, source``; omitted fields are null."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_texts(data_dir):
    """Return the ``doc_id, text`` rows of the sample documents, sorted by id."""
    return sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))


def fetch_sql_rows(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{os.path.join(data_dir, name)}.parquet'"
            )
        return arrow_to_tuples(pa.table(connection.sql(sql)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
