"""Small test inputs for the corpus operators. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that could collide with the columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_no",
        "content_hash",
        "word",
        "words",
        "n",
        "n_tokens",
        "score",
        "fingerprint",
        "root",
    ),
    *(
        "host",
        "path",
        "site",
        "features",
        "quality",
        "keep",
        "blocks",
        "places",
        "part",
        "shard",
    ),
    *("code", "rank_no", "length", "address", "_salt", "_", "a.b"),
)
SYLLABLES = "ka lo mi ren tu vas é no sha pe dri ul".split()
COMMON_WORDS = "the of and to in a".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "  padded,\n\nand SPACED   out \n",
    "É İ ẞ \u212a e\u0301 J\u030c \u00a0 \u2003 \x00 \x1f 漢字 🎬🎬 it's 3.14 <|endoftext|>",
    "x" * 3000,
]


def generate_text(n_words, seed):
    rng = random.Random(seed)

    def random_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(random_word() + "." * (rng.random() < 0.08) for _ in range(n_words))


def edge_case_documents():
    """Return (doc_id, text) rows with nulls, duplicate rows, a duplicate id and a very long text."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(40_000, "long")], start=1000)
    )
    duplicate = (2000, generate_text(30, "repeated"))
    return [
        *rows,
        duplicate,
        duplicate,
        (2000, generate_text(30, "other")),
        (None, generate_text(30, "no id")),
    ]


def make_dataframe(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns that the operators must ignore."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def read_stored_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def split_ascii_words(text):
    """Split on ASCII whitespace and return the words as bytes, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
