"""Secret detection and redaction using only built-in Spark functions.

Two high-recall patterns find candidates. A random forest, trained on labelled findings, then
filters out false positives such as checksums, identifiers and placeholders. The forest is compiled
into a SQL expression, so texts are scanned and redacted in the tasks that read them.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.llm.expressions import let, or_empty
from hireloom.sources.scratch import checkpointed

REDACTION_PLACEHOLDER = "[SECRET]"

# Matches a private key block, or a long token containing a digit or an inner capital.
_TOKEN_CHAR_CLASS = r"[\w+/-]"
_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s\\]*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{16}})(?={_TOKEN_CHAR_CLASS}*?(?:\d|[a-z][A-Z])|[A-Z]{{20}}\b)"
    rf"{_TOKEN_CHAR_CLASS}++(?:\.{_TOKEN_CHAR_CLASS}{{16,}}+){{0,4}}+(?:==?+(?![\w\"']))?+"
)

# Default minimum value length. Without it, nearly every short word after a colon would be a
# candidate.
MIN_VALUE_CHARS = 6

# Lookbehinds must be bounded, so a match includes the leading whitespace and opening quote.
_VALUE_PREFIX_PATTERN = r"^\h*[\"'`]?"

_BEFORE_CHARS, _AFTER_CHARS = 48, 24

# Words that are common in identifiers, paths and placeholders but not in random keys.
DICTIONARY = """
access account admin api application array auth base bucket build cache change class client config
content context controller create current data default delete demo docs dummy element env error
event example factory fake false field file format function get handler here http image index
input insert item key list load local manager message model module name none null number object
options page password path placeholder private process project public read redacted release
replace report request response sample secret server service session set settings source static
store string system test text this time todo token true type update user util value version view
with write your
""".split()

# Keywords that indicate a credential, and keywords that indicate a benign opaque value.
_SECRET_KEYWORD_PATTERN = "passw|pwd|secret|token|key|credential|auth|bearer"
_BENIGN_KEYWORD_PATTERN = r"sha\d|md5|hash|commit|checksum|digest|revision|etag|uuid|(?:\b|_)id\b|public|version|example"

# Path patterns for files with examples or generated hashes, and for configuration files.
_EXAMPLE_PATH_PATTERN = r"test|fixture|example|sample|docs?/|readme|\.md$|lock|\.sum$"
_CONFIG_PATH_PATTERN = r"\.env|config|settings|credential|secret|\.ya?ml$|\.ini$|\.pem$"

# Known issuer-specific key prefixes.
_ISSUER_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k[_-]|eyJ|-----)"
)


def _build_candidate_patterns(min_chars: int) -> tuple[str, str]:
    """Build one pattern for whole values and another for keys and value fragments.

    A whole value is either quoted, or unquoted and contains @ or /. It is scored separately from
    the candidates inside it, so a key within a benign quoted string is still detected. URLs are
    scored only by their fragments, since a URL without its password is not a secret.
    """
    whole_value_pattern = (
        rf"(?<=[=:])\h*+([\"'`])(?![a-z][a-z\d+.-]++://)(?:\\.|(?!\1).){{{min_chars},}}+(?=\1)"
        rf"|(?<==|:(?=\h))\h*+(?=[^\s\"'`,;:=@/]*+[@/])[^\s\"'`,;:=]{{{min_chars},}}+"
    )
    fragment_pattern = rf"(?<=[=:])\h*+[\"']?(?!{_KEY_PATTERN})(?=[^\s\"'`/,;:=@]{{{min_chars}}})[^\s\"'`,;:=@]++"
    return whole_value_pattern, f"{_KEY_PATTERN}|{fragment_pattern}"


def _left_context(before: Column) -> Column:
    """Return the context just before a candidate, with horizontal whitespace collapsed."""
    return F.right(F.regexp_replace(before, r"\h{2,}|\t", " "), F.lit(_BEFORE_CHARS))


def extract_features(
    path: Column, before: Column, candidate: Column, after: Column
) -> Column:
    """Return a candidate's feature vector as an array of doubles."""
    length = F.greatest(F.length(candidate), F.lit(1))
    line_before = F.lower(F.substring_index(_left_context(before), "\n", -1))
    line_after = F.lower(F.substring_index(F.left(after, F.lit(_AFTER_CHARS)), "\n", 1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def is_preceded_by(keyword_pattern: str) -> Column:
        return line_before.rlike(rf"(?:{keyword_pattern})\w*\W{{0,6}}$")

    transition_rates = [
        match_rate(r"[a-z](?=[A-Z])"),
        match_rate(r"[A-Z](?=[a-z])"),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
        match_rate(r"(.)(?=\1)"),
    ]
    char_class_rates = [
        match_rate(r"\d"),
        match_rate(r"[aeiouAEIOU]"),
        match_rate(r"\p{XDigit}"),
        match_rate(r"[<{(\[]"),
    ]
    word_coverage = (
        1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length
    )
    context_features = [
        is_preceded_by(_SECRET_KEYWORD_PATTERN),
        is_preceded_by("passw|pwd")
        | (line_before.rlike(r"://[^\s:/]+:$") & after.startswith("@")),
        is_preceded_by(_BENIGN_KEYWORD_PATTERN),
        F.concat_ws(" ", line_before, line_after).rlike(_SECRET_KEYWORD_PATTERN),
        line_before.rlike(r"[=:] ?[\"']?$"),
    ]
    path_features = [
        F.lower(path).rlike(_EXAMPLE_PATH_PATTERN),
        F.lower(path).rlike(_CONFIG_PATH_PATTERN),
    ]
    value_features = [
        length,
        *transition_rates,
        *char_class_rates,
        word_coverage,
        candidate.rlike(_ISSUER_PREFIX_PATTERN),
    ]
    return F.array(
        *[
            feature.cast("double")
            for feature in (*value_features, *context_features, *path_features)
        ]
    )


def _parse_tree(lines: Iterator[str]) -> tuple | float:
    """Parse a tree's debug string into ``(feature, threshold, left, right)`` nodes and leaf votes."""
    line = next(lines)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _parse_tree(lines)
        next(lines)
        return int(split[1]), float(split[2]), left, _parse_tree(lines)
    return float(line.split(":")[1])


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as JSON-serialisable decision trees."""

    trees: tuple

    def scores(self, features_col: str) -> Column:
        """Score each feature vector in a column as the fraction of trees that predict a secret."""

        def tree_to_sql(node) -> str:
            if isinstance(node, float):
                return f"{node}D"
            feature, threshold, left, right = node
            return f"IF(seen[{feature}] <= {threshold!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

        votes_sql = " + ".join(map(tree_to_sql, self.trees))
        return F.expr(
            f"transform({features_col}, seen -> ({votes_sql}) / {len(self.trees)})"
        )


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 9,
    max_fit_rows: int = 200_000,
) -> SecretForest:
    """Train on findings with ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    At most ``max_fit_rows`` rows are sampled. Null texts are treated as empty and unlabelled rows
    are ignored. If there are no labels, the forest classifies every candidate as a secret.
    """
    text_cols = [or_empty(name) for name in ("path", "before", "candidate", "after")]
    sampled_df = (
        findings.filter(F.isnotnull("is_secret"))
        .select(
            F.array(*text_cols).alias("texts"),
            F.col("is_secret").cast("double").alias("label"),
        )
        .orderBy(F.xxhash64("texts"), "label")
        .limit(max_fit_rows)
    )
    features = let(
        F.col("texts"),
        lambda texts: extract_features(*(texts[i] for i in range(len(text_cols)))),
    )
    train_df = checkpointed(
        sampled_df.select("label", array_to_vector(features).alias("features"))
    )
    classes = [row.label for row in train_df.select("label").distinct().collect()]
    if len(classes) < 2:
        return SecretForest((min(classes, default=1.0),))
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=1).fit(
        train_df
    )
    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(tuple(map(_parse_tree, tree_lines)))


def _score_candidates(df: DataFrame, forest: SecretForest, pattern: str) -> DataFrame:
    """Add ``candidates``, the surrounding ``gaps`` and ``scores``, given ``text`` and ``path``."""
    matches = F.regexp_extract_all(or_empty("text"), F.lit(pattern), 0)
    candidates = F.transform(
        "matches", lambda match: F.regexp_replace(match, _VALUE_PREFIX_PATTERN, "")
    )
    gap_texts = F.zip_with(
        F.split("text", pattern),
        "matches",
        lambda gap, match: F.concat(
            gap, F.regexp_extract(or_empty(match), _VALUE_PREFIX_PATTERN, 0)
        ),
    )
    gaps = F.col("gaps")

    def build_features(candidate: Column, index: Column) -> Column:
        before = F.concat(or_empty(F.get("candidates", index - 1)), gaps[index])
        context = F.array(_left_context(before), gaps[index + 1])
        return let(
            context,
            lambda ctx: extract_features(or_empty("path"), ctx[0], candidate, ctx[1]),
        )

    return (
        df.withColumn("matches", with_pushdown_barrier(matches))
        .withColumn("candidates", candidates)
        .withColumn("gaps", F.when(F.size("matches") > 0, gap_texts))
        .withColumn("feature_rows", F.transform("candidates", build_features))
        .withColumn("scores", forest.scores("feature_rows"))
    )


def _locate_matches(
    df: DataFrame, forest: SecretForest, patterns: Sequence[str]
) -> DataFrame:
    """Return each match's ``start``, ``chars`` and ``score``, by ``doc_id`` and ``version``."""

    def measure_span(candidate: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"),
            F.length(F.col("gaps")[index]).alias("gap"),
            F.length(candidate).alias("chars"),
        )

    scored_spans = F.arrays_zip(
        F.transform("candidates", measure_span).alias("place"), "scores"
    )
    match_cols = [f"found_{i}" for i in range(len(patterns))]
    for name, pattern in zip(match_cols, patterns):
        scored_df = _score_candidates(df, forest, pattern)
        df = scored_df.select(
            *df.columns, with_pushdown_barrier(scored_spans).alias(name)
        )
    offset_window = Window.partitionBy("doc_id", "version", "pattern").orderBy("number")
    end = F.sum(F.col("gap") + F.col("chars")).over(offset_window)
    return (
        df.filter(F.size(F.concat(*match_cols)) > 0)
        .withColumn("version", F.xxhash64("text", "path"))
        .select(
            "doc_id",
            "version",
            F.posexplode(F.array(*match_cols)).alias("pattern", "each"),
        )
        .select("doc_id", "version", "pattern", F.inline("each"))
        .select(
            "doc_id", "version", "pattern", "place.*", F.col("scores").alias("score")
        )
        .distinct()
        .select(
            "doc_id",
            "version",
            (end - F.col("chars") + 1).alias("start"),
            "chars",
            "score",
        )
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    min_value_chars: int = MIN_VALUE_CHARS,
) -> DataFrame:
    """Return ``doc_id``, 1-based ``start``, ``chars``, ``score`` and ``is_secret`` per candidate.

    ``path_col`` names the column with each text's source path. The threshold is inclusive, and
    candidates nested inside a secret are omitted. Candidate values are not returned. Null and empty
    texts have no candidates, and duplicate rows count once. Texts are scanned in full regardless of
    length, empty input returns no rows, and other columns are ignored.
    """
    input_df = docs.select("doc_id", "text", F.col(path_col).alias("path"))
    span_window = Window.partitionBy("doc_id", "version").orderBy(
        "start", F.desc("chars")
    )
    end = F.col("start") + F.col("chars")
    max_prior_secret_end = F.max(F.when(F.col("is_secret"), end)).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _locate_matches(input_df, forest, _build_candidate_patterns(min_value_chars))
        .groupBy("doc_id", "version", "start", "chars")
        .agg(F.max("score").alias("score"))
        .withColumn("is_secret", F.col("score") >= threshold)
        .withColumn("is_part", end <= F.coalesce(max_prior_secret_end, F.lit(0)))
        .filter(~F.col("is_part"))
        .drop("version", "is_part")
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    min_value_chars: int = MIN_VALUE_CHARS,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, preserving all rows and columns.

    The remaining text is unchanged, and null texts stay null. No shuffle is required.
    """
    replacements = F.zip_with(
        "candidates",
        "scores",
        lambda candidate, score: F.when(
            score >= threshold, REDACTION_PLACEHOLDER
        ).otherwise(candidate),
    )
    segments = F.zip_with(
        "gaps", replacements, lambda gap, value: F.concat(gap, or_empty(value))
    )
    redacted_text = F.coalesce(F.array_join(segments, ""), "text")
    redacted_row = with_pushdown_barrier(F.col("row").withField("text", redacted_text))
    for pattern in _build_candidate_patterns(min_value_chars):
        input_df = docs.select(
            F.struct("*").alias("row"), "text", F.col(path_col).alias("path")
        )
        docs = (
            _score_candidates(input_df, forest, pattern)
            .select(redacted_row.alias("row"))
            .select("row.*")
        )
    return docs
