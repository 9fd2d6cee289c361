"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.llm.corpus import SCHEMAS
from tallymap.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(n_words, seed, syllables=SYLLABLES):
    """Generate synthetic text in eight-word sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 8]) for start in range(0, n_words, 8))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


# Nulls, blanks, special characters, very long texts, duplicate rows, and duplicate or null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "Two WORDS"),
    (6, "ÉCOLE école İstanbul ſ \N{KELVIN SIGN} 😀 漢字。 a\N{NO-BREAK SPACE}b \0"),
    (
        12,
        "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} it's <|endoftext|> \x1c ΟΔΟΣ",
    ),
    (7, "x" * 70_000),
    (8, "again " * 3_000),
    (9, generate_text(30_000, "long")),
    (10, generate_text(60, "repeated row")),
    (10, generate_text(60, "repeated row")),
    (11, generate_text(60, "shared id")),
    (11, generate_text(70, "other text")),
    (None, generate_text(50, "no id")),
    (None, None),
    (-(2**63), "!!! ??? 123"),
    (2**63 - 1, generate_text(60, "shared id")),
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score spans row document fingerprint count words n_words n_tokens row_no shard offset length "
    "cut new text_key added column_0 _salt a.b"
).split()


def make_documents_df(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame from tuples, or from texts with IDs starting at 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_small_dataframe(spark, pairs, "doc_id bigint, text string").coalesce(
        3
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def column(df, name):
    """Collect a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def write_corpus(corpus_dir, **tables):
    """Write the three corpus tables from tuples. Omitted tables are empty; omitted fields, null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_stored_rows(corpus_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
