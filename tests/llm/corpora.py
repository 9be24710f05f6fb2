"""Small test corpora. All clean, low-quality and toxic text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, label int"
SYLLABLES = "ba de fi go lu ma ne ri so tu ñe ça ök".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "É é\u00a0x\x1cy \x00 😀 İ",
    "a\n\na\n \n \na",
]


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows`` via Arrow, regardless of row count or size."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_text_df(spark, texts):
    return create_df(spark, TEXT_SCHEMA, enumerate(texts))


def collect_by_doc_id(df, *columns):
    """Collect the values of ``columns``, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_corpus(folder, **tables):
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=120):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_corrupted_text(seed, length=120):
    """Generate text corrupted in one of three ways, selected by ``seed``."""
    words = split_into_words(prose(seed, length))
    corrupt = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word}",
    ][seed % 3]
    return " ".join(map(corrupt, words))


def make_text_with_words(seed, *extra_words):
    """Generate text with ``extra_words`` inserted at random positions."""
    words = split_into_words(prose(seed, 40))
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_quality_dataset(count, first_seed=0):
    """Generate texts and their quality labels. Every fourth text is corrupted and labeled 0."""
    seeds = range(first_seed, first_seed + count)
    return [prose(seed) if seed % 4 else make_corrupted_text(seed) for seed in seeds], [
        int(seed % 4 > 0) for seed in seeds
    ]
