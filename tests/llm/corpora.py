"""Small test corpora. All texts, labels and addresses are synthetic."""

import random
import re

import pyarrow.parquet as pq

from gapwatch.schemas import INT, LONG, STRING, schema, column_types
from gapwatch.sources.dataset import table_path
from tests.helpers import make_arrow_table, make_dataframe

DOCUMENT = schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
LABEL = schema(doc_id=LONG, quality=INT, toxic=INT)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key count score serial size fingerprint id_hash text_hash place name copies cut found"
    " grams ids half draw bytes toxic quality kept words base host path weight target _slice"
).split()
WIDE_DOCUMENT = schema(
    **column_types(DOCUMENT), **dict.fromkeys(CONFLICTING_COLUMNS, STRING)
)

_SYLLABLES = "ka ro mi tu sen lo pa ne vi dor ö ña".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def document(doc_id, text, lang="xx", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, empty/long/Unicode texts, and duplicate texts/rows/ids."""
    passage = generate_text(110, "passage")
    duplicate_text = generate_text(700, "copied")
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "two  WORDS",
        "É\u00a0é İ \u2003\x1c\x00 😀😀 中文 <|endoftext|> it's #*$%&|<>\r\n\r\n",
        generate_text(50_000, "long"),
        "x" * 3000,
        "ab " * 400,
        "same line\n\nsame line\n \n \nsame line\r\n" + generate_text(30, "lines"),
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        duplicate_text + " tail",
        *(
            f"{generate_text(40 + n, n)} {passage} {generate_text(90 - n, -n)}"
            for n in range(1, 7)
        ),
        *(generate_text(25 + 9 * n, f"plain {n}") for n in range(24)),
    ]
    sources = ["web", "books", None, "Zoo", "éclair", "web", "web"]
    rows = [
        document(doc_id, text, [None, "xx", "yy"][doc_id % 3], sources[doc_id % 7])
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = document(100, generate_text(150, "repeated"))
    return [
        *rows,
        *[duplicate_row] * 3,
        document(100, generate_text(150, "same id")),
        document(None, generate_text(120, "no id"), None, None),
        document(None, duplicate_text),
        document(None, None, None, None),
        document(-(2**63), generate_text(30, "least"), source=""),
        document(2**63 - 1, "", source="wordless"),
    ]


def make_edge_case_labels() -> list[tuple]:
    """Build labels for the edge-case documents, with nulls, duplicates, conflicts and unknown ids."""
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(44)]
    return [
        *labels,
        (20, 0, 0),
        (21, None, None),
        (None, 1, 1),
        (100, 1, 0),
        (100, 1, 0),
        (7, 0, 1),
    ]


def add_conflicting_columns(rows: list[dict]) -> list[dict]:
    return [row | dict.fromkeys(CONFLICTING_COLUMNS, "extra") for row in rows]


def make_documents_df(spark, rows: list[dict]):
    """Create a three-partition documents DataFrame that includes all conflicting columns."""
    return make_dataframe(
        spark, add_conflicting_columns(rows), WIDE_DOCUMENT
    ).repartition(3)


def write_corpus(data_dir, documents: list[dict], labels: list[tuple]) -> str:
    tables = {
        "documents": (add_conflicting_columns(documents), WIDE_DOCUMENT),
        "labels": (labels, LABEL),
    }
    for name, (rows, table_schema) in tables.items():
        pq.write_table(
            make_arrow_table(rows, table_schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
