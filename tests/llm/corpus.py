"""Small synthetic corpora and reference implementations for the tests."""

import os
import random
import re
import string

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.queries import TOKENIZER_FILE

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "kept",
    "score",
    "size",
    "length",
    "digest",
    "node",
    "copies",
    "offset",
    "text_hash",
    "carried_0",
    "_word",
    "odd.name",
)

SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiouéü"]


def random_text(seed, num_words):
    """Generate words of two or three syllables, so different seeds share almost no bigrams."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(2, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "İstanbul ΟΔΟΣ ǅ é ́x J̌ 漢字 🙂 no break wide\x1cunit\x85next",
    "it 's it's 12,5 <|endoftext|> a\x00b",
    "x" * 20_000,
    random_text("long", 60_000),
]


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from texts (ids start at 0) or ``(id, text[, source])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in tuples]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def words_of(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_token_ids(texts, end_id, file_name=TOKENIZER_FILE):
    """Encode each whole text directly with the tokenizer library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def reference_components(node_ids, edges):
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def query_duckdb(sql, **tables):
    """Run a SQL query in DuckDB, registering each DataFrame under its keyword name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()
