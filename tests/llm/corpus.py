"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row rest spans words keywords n_words items removals mentions score row_key block term"
    " features node targets host keep size found cleaned sanitised tile shard a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "...",
    "one",
    "ONE",
    "one two three",
    "one\N{NO-BREAK SPACE}two\x1cthree\x00four\x85five",
    "É é İ ǅ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 漢字 😀😀 don't 'LL",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "MIT\n-- License, submit license, mit licenses, MİT license, Apache_License apache license",
    "GNU Lesser General Public License é general public\N{NO-BREAK SPACE}license mit license",
    "😀 a@b.c_d@e.f x@y é@z.zz 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 99999999999999999999.1.1.1",
    "4111 1111-1111 1111, 4111111111111112, 41111111111111110000; +1 (555) 010-0000. +12 3, +",
    "\N{ZERO WIDTH NO-BREAK SPACE}+4111111111111111 10.0.0.1@host.example 20.0.0.2",
    "😀 PassWord = 'hunter22' token=token:abcdefg api_key:short to\N{KELVIN SIGN}en=abcdefg",
    "secret="
    + "0123456789abcdef" * 2
    + " AKIA"
    + "EXAMPLE0" * 2
    + " AKIASHORT "
    + "f" * 23,
    "a" * 30_000
    + " @ "
    + "7" * 30_000
    + " "
    + "b." * 10_000
    + " x@"
    + "y." * 10_000
    + "z",
    "mit license 1.1.1.1 " * 3_000,
]


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words. Different seeds share common words but no passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo wé zu".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
        for _ in range(words)
    )
    return " ".join(
        word + "." * (index % 9 == 8) for index, word in enumerate(random_words)
    )


def junk(seed: int) -> str:
    words = prose(seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join([words[0]] * 40 + [words[1]] * 40),
    ][seed % 4]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["ka"], [f"typo{seed}"]])
    return " ".join(words)


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMAS[name])


def make_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def documents(spark, texts) -> DataFrame:
    return make_df(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0] or 0))


def write_tables(output_dir: Path, **rows_by_table) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write tables with nulls in every column, empty and long texts, ties, and duplicate rows and IDs."""
    long_text = prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 50),
        prose(2),
        prose(2),
        apply_random_edits(prose(2), 3, 1),
    ]
    texts += [*map(prose, range(10, 20)), *map(junk, range(20, 28))]
    rows = [
        (3 * n - 9, text, "en", f"s{n % 3}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[-9],
        (rows[-10][0], prose(30)),
        (None, prose(31)),
        (None, prose(2)),
        (None, None),
    ]
    labels = [(row[0], int(n < 10)) for n, row in enumerate(rows[-23:-5])]
    infinity = float("inf")
    vectors = [
        (n * 25, [(n * k % 5 - 2) / 3 for k in (1, 2, 3)]) for n in range(-8, 30)
    ]
    vectors += [
        (1000, None),
        (1100, [1, None, 1]),
        (1200, [infinity] * 3),
        (1301, [infinity * 0]),
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "http://",
        "://net/",
        "HTTP://A.Example.NET/en/x?y#z",
    ]
    urls += [
        "http://example.net",
        "http://example.net/EN/",
        "http://notexample.net/en/",
    ]
    urls += [
        "http://x.org/fr/?u=http://y.net/",
        "http://example.com?/de/",
        "ftp://É.net:21/\n",
    ]
    urls += ["http://example.com/de/", "http://example.com/de/", "http://internet/"]
    return write_tables(
        output_dir,
        documents=rows,
        labels=[*labels, (None, 1), (0, None)],
        benchmark=[
            (10, prose(2)[20:200]),
            (9, prose(2)[100:300].upper()),
            (9, "two, three"),
            (None, "mit license 1"),
            (3, long_text[100_000:100_300]),
            (4, None),
            (5, "!"),
        ],
        pages=[
            *((n, url, "<p>") for n, url in enumerate(urls)),
            (None, "http://a.net/", None),
        ],
        embeddings=vectors,
    )
