"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql.functions import lit

from jobtide.schemas import INT, LONG, TEXT, build_schema
from jobtide.sources.tables import literal_table

DOCUMENTS = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
LABELS = build_schema(doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK = build_schema(item_id=LONG, text=TEXT)
PAGES = build_schema(page_id=LONG, url=TEXT, html=TEXT)

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *"row doc checksum digest key node size origin copies draw label bucket start".split(),
    *("a.b", "odd `name`"),
)


def generate_text(n_words, seed, alphabet="abcdefghijklmnop"):
    """Generate sentences of random words, deterministic for a given seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (n % 12 == 11) for n, word in enumerate(words))


def edge_case_rows():
    """Return (id, text) rows with nulls, blanks, duplicate rows and IDs, Unicode and long text."""
    duplicate_text = generate_text(60, "twice")
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\v\f"),
        (903, "12 34 ?!"),
        (904, "x"),
        (905, "Ünï İ ß 語 🚀 e\u0301 \u00a0 \x00 end"),
        (906, duplicate_text),
        (906, duplicate_text),
        (907, generate_text(50, "first")),
        (907, generate_text(50, "second")),
        (None, generate_text(55, "no id")),
        (None, None),
        (-(2**63), generate_text(70_000, "long")),
    ]


def make_docs_df(spark, rows):
    """Create a three-partition documents DataFrame from (id, text[, lang[, source]]) tuples."""
    return literal_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS
    ).repartition(3)


def add_conflicting_columns(df, *result_columns):
    """Add a string column for each conflicting name and each uppercased result column name."""
    return df.select(
        "*",
        *(lit("own").alias(name) for name in get_conflicting_names(*result_columns)),
    )


def get_conflicting_names(*result_columns):
    return [
        *CONFLICTING_COLUMNS,
        *(name.upper() for name in result_columns if name not in CONFLICTING_COLUMNS),
    ]


def assert_passed_through(result_df, *result_columns):
    """Assert that `add_conflicting_columns` columns are replaced only by same-named results."""
    assert result_df.columns[-len(CONFLICTING_COLUMNS) - len(result_columns) :] == [
        *CONFLICTING_COLUMNS,
        *result_columns,
    ]
    assert {result_df.first()[name] for name in CONFLICTING_COLUMNS} == {"own"}
