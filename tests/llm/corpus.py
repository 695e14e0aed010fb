"""Small shared test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Output and internal column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    """_0 at bad budget component dropped epoch fingerprint fold group host kept key
    n_lines n_tokens n_words node position range row ruled score segments shape size spans tagged
    taken text_hash token_ids toxic weight odd.name""".split()
)


def generate_text(seed, n_words, words_per_line=12):
    """Generate synthetic sentences with word frequencies that approximate natural language."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu an el is or um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(" ".join(words[i : i + words_per_line]) + "." for i in line_starts)


def split_words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def lower_ascii(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    rows = [(*row, "en", "web")[:4] for row in rows]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in rows],
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


EDGE_CASE_ROWS = [
    (1000, None, None, None),
    (1001, "", "en", None),
    (1002, " \t\r\n\x0b\x0c ", None, "web"),
    (1003, "Ünï 𝒳 K\u212a İ\u00a0ß\u2028\x00 字 😀", "de", ""),
    (1004, generate_text(1, 200_000), "en", "books"),
    (1005, "x" * 50_000, "en", "web"),
    (1006, generate_text(2, 60), "en", "web"),
    (1006, generate_text(2, 60), "en", "web"),
    (1006, generate_text(3, 60), "fr", "web"),
    (None, generate_text(4, 60), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(5, 60), "en", "web"),
    (2**63 - 1, generate_text(5, 60), "en", "web"),
]
