"""Small synthetic text corpora for the tests."""

from random import Random

from hireloom.llm.tables import DOCUMENTS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\x00",
    "İß 日本語 😀 é́",
    "a\n\n\nb\r\n",
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score words features window key start item label margin ids digest size prefix point cell "
    "node tree root path row candidates gaps scores findings lang_pred n_tokens count "
    "owner copies members salt hash leaf rank width top parent rows faults part segment first"
).split()


def make_documents_df(spark, texts, **columns):
    """Build a documents DataFrame. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text, **columns} for doc_id, text in id_text_pairs],
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS])


class TextGenerator(Random):
    """Generate random words from syllables."""

    def __init__(self, seed, syllables="ba ce di fo gu ha je ki lo mu na pe ri so tu"):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count):
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        """Return the text after ``n_edits`` random word replacements, insertions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            index, (n_removed, n_added) = self.randrange(len(words)), self.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[index : index + n_removed] = self.words(n_added)
        return " ".join(words)
