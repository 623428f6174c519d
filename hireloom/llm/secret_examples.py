"""Synthetic labelled findings to bootstrap secret detection until triaged findings are available.

Examples follow public credential formats and common false positives. Every value is generated
deterministically from the row ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.llm.secret_scan import DICTIONARY

_PATHS = [
    "",
    "",
    "",
    "web",
    "forum/post",
    "app/main.py",
    "src/client.js",
    "scripts/deploy.sh",
]
_CONFIG_PATHS = [
    ".env",
    "config/production.yaml",
    "app/settings.py",
    "deploy/credentials.ini",
]
_EXAMPLE_PATHS = [
    "README.md",
    "docs/setup.html",
    "tests/test_client.py",
    "package-lock.json",
]

_KEY_NAMES = [
    "token",
    "TOKEN",
    "api_key",
    "apiKey",
    "secret",
    "CLIENT_SECRET",
    "access_token",
]
_PASSWORD_NAMES = ["password", "DB_PASSWORD", "passwd", "pwd"]
_HASH_NAMES = [
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "revision",
]
_OTHER_NAMES = [
    "name",
    "value",
    "class",
    "href",
    "note",
    "title",
    "status",
    "order",
    "tokenizer",
]
_PROSE_PREFIXES = [
    "",
    "and then ",
    "as shown in ",
    "la suite de ",
    "siehe auch ",
    "| ",
    "the key point is ",
]

# Each pair is the name-value separator and the suffix after the value.
_ASSIGNMENT_DELIMITERS = [
    [' = "', '"'],
    ["=", ""],
    [": ", ""],
    ['": "', '",'],
    [" = '", "';"],
    [" = ", ""],
]


def _random_int(salt: str, upper_bound: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _choose_literal(salt: str, values: list, ddl: str = "array<string>") -> Column:
    return constant(values, ddl)[_random_int(salt, len(values))]


def _choose_column(salt: str, *options: Column) -> Column:
    return F.elt(_random_int(salt, len(options)) + 1, *options)


def _truncate_to_random_length(col_name: str, *lengths: int) -> Column:
    return F.left(
        F.col(col_name), _choose_literal("length", list(lengths), "array<int>")
    )


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))


def _build_example_variants() -> list[tuple[bool, Column, Column]]:
    """Return (is_secret, prefix, candidate) variants. Repeated variants are sampled more often."""
    word1, word2, word3 = (
        _choose_literal(salt, DICTIONARY) for salt in ("first", "second", "third")
    )
    hexadecimal = _truncate_to_random_length("hex", 24, 32, 40, 40, 64)
    hex_digest = _choose_column("case", hexadecimal, hexadecimal, F.upper(hexadecimal))
    random_token = _choose_column(
        "random",
        hex_digest,
        _truncate_to_random_length("alnum", 16, 20, 24, 32, 48),
        _truncate_to_random_length("base64", 40, 44),
    )
    uuid = F.regexp_replace(
        _truncate_to_random_length("hex", 32),
        "(.{8})(.{4})(.{4})(.{4})(.+)",
        "$1-$2-$3-$4-$5",
    )
    pem_label = _concat_parts(
        _choose_literal("armour", ["", "RSA ", "EC ", "OPENSSH "]), "PRIVATE KEY-----"
    )
    pem_block = _concat_parts(
        "-----BEGIN ",
        pem_label,
        "\n",
        _truncate_to_random_length("base64", 16, 64, 86),
        "\n-----END ",
        pem_label,
    )
    credential = _choose_column(
        "issuer",
        _concat_parts("AKIA", F.upper(_truncate_to_random_length("alnum", 16))),
        _concat_parts(
            _choose_literal("prefix", ["ghp_", "glpat-", "sk-", "AIza"]),
            _truncate_to_random_length("alnum", 20, 36, 48),
        ),
        _concat_parts(
            "xoxb-",
            _truncate_to_random_length("digits", 12),
            "-",
            _truncate_to_random_length("alnum", 24),
        ),
        _concat_parts(
            "eyJ",
            _truncate_to_random_length("alnum", 33),
            ".eyJ",
            _truncate_to_random_length("hex", 40),
            ".",
            _truncate_to_random_length("alnum", 43),
        ),
        pem_block,
    )
    symbol, pseudoword = _choose_literal("sign", list("@/,;:=#$%& ")), F.reverse(
        _truncate_to_random_length("syllables", 4, 5, 7)
    )
    password = _choose_column(
        "password",
        _truncate_to_random_length("alnum", 10, 12, 16),
        _concat_parts(
            F.initcap(_truncate_to_random_length("syllables", 5, 6, 8)),
            _truncate_to_random_length("digits", 2, 4),
            "!",
        ),
        _concat_parts(
            _truncate_to_random_length("syllables", 6, 8),
            _truncate_to_random_length("digits", 1, 3),
        ),
        _concat_parts(
            F.initcap(_truncate_to_random_length("syllables", 1, 3, 6)),
            symbol,
            pseudoword,
            _truncate_to_random_length("digits", 1, 3),
        ),
        _concat_parts(
            _truncate_to_random_length("alnum", 2, 5, 8),
            symbol,
            F.initcap(pseudoword),
            _choose_literal("last", list("!?@;1")),
        ),
        F.translate(
            _truncate_to_random_length("alnum", 8, 12, 20),
            "bcdfgjkqvBCDFGJKQV",
            "@/,;:=!#%&*+-?^_~.",
        ),
    )
    placeholder = _choose_column(
        "placeholder",
        F.upper(F.concat_ws("_", F.lit("your"), word1, F.lit("here"))),
        _concat_parts("${", F.upper(word1), "_", F.upper(word2), "}"),
        _concat_parts("<", word1, "-", word2, ">"),
        _concat_parts(
            _choose_literal("fake", ["", "sk-", "ghp_"]),
            F.repeat(_choose_literal("x", list("xX*0")), 20),
        ),
        _concat_parts(
            word1, ".", word2, "_", word3, _choose_literal("call", ["", "(", "()", "["])
        ),
        _concat_parts(word1, word2),
    )
    identifier = _choose_column(
        "identifier",
        _concat_parts(
            word1,
            F.initcap(word2),
            F.initcap(word3),
            _truncate_to_random_length("digits", 0, 0, 2),
        ),
        _concat_parts(
            F.initcap(_truncate_to_random_length("syllables", 7, 9)),
            F.initcap(F.reverse(_truncate_to_random_length("syllables", 10))),
        ),
        F.concat_ws(
            "-",
            word1,
            _truncate_to_random_length("syllables", 6),
            _truncate_to_random_length("digits", 4),
            word3,
        ),
        F.concat_ws(
            "/", word1, word2, _truncate_to_random_length("digits", 2, 4), word3
        ),
        _truncate_to_random_length("digits", 8, 16, 19),
        _truncate_to_random_length("syllables", 6, 8, 11, 14),
        F.upper(_truncate_to_random_length("syllables", 8, 20)),
    )
    benign_text = _choose_column(
        "wording",
        F.concat_ws(
            " ",
            F.initcap(_truncate_to_random_length("syllables", 3, 6)),
            word1,
            pseudoword,
            _truncate_to_random_length("syllables", 2, 9),
        ),
        _concat_parts(
            F.initcap(pseudoword),
            ", ",
            _truncate_to_random_length("syllables", 4, 7),
            _choose_literal("last", list(".!?")),
        ),
        _concat_parts(
            "https://",
            pseudoword,
            ".example/",
            word1,
            "/",
            _truncate_to_random_length("digits", 0, 4),
        ),
        _concat_parts(
            pseudoword,
            _truncate_to_random_length("digits", 0, 2),
            "@",
            word1,
            ".example",
        ),
        _concat_parts("/", word1, "/", pseudoword, ".", word2),
        F.regexp_replace(
            _truncate_to_random_length("digits", 12),
            "(.{4})(..)(..)(..)(..)",
            "$1-$2-$3 $4:$5",
        ),
    )

    def build_assignment(names: list[str]) -> Column:
        return _concat_parts(
            _choose_literal("lead", _PROSE_PREFIXES),
            _choose_literal("name", names),
            F.col("syntax")[0],
        )

    prose = _choose_literal("prose", _PROSE_PREFIXES)
    login_url = _concat_parts(
        _choose_literal("scheme", ["postgres", "https", "redis"]), "://", word1, ":"
    )
    neutral_prefix = _choose_column("place", prose, build_assignment(_OTHER_NAMES))
    return [
        (True, build_assignment(_KEY_NAMES), random_token),
        (
            True,
            build_assignment(_KEY_NAMES),
            _choose_column("format", hex_digest, credential, uuid),
        ),
        (True, F.lit("Authorization: Bearer "), random_token),
        (True, neutral_prefix, credential),
        (True, prose, _choose_column("format", credential, pem_block)),
        (
            True,
            _choose_column("place", build_assignment(_PASSWORD_NAMES), login_url),
            password,
        ),
        (True, build_assignment(_PASSWORD_NAMES), password),
        (
            False,
            build_assignment(_HASH_NAMES),
            _choose_column("format", random_token, uuid),
        ),
        (
            False,
            _choose_column(
                "place", prose, _concat_parts(_choose_literal("name", _HASH_NAMES), " ")
            ),
            hex_digest,
        ),
        (False, build_assignment(_KEY_NAMES + _PASSWORD_NAMES), placeholder),
        (
            False,
            neutral_prefix,
            _choose_column("format", identifier, identifier, placeholder, uuid),
        ),
        (False, neutral_prefix, identifier),
        (
            False,
            _choose_column(
                "place", build_assignment(_OTHER_NAMES), build_assignment(_KEY_NAMES)
            ),
            benign_text,
        ),
        (False, build_assignment(_PASSWORD_NAMES), placeholder),
    ]


def generate_starter_findings(
    spark: SparkSession, num_rows: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate balanced examples: ``path``, ``before``, ``candidate``, ``after``, ``is_secret``."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), r"[\s=]", "")
    source_cols = {
        "hex": digest,
        "base64": base64,
        "alnum": F.translate(base64, "+/", ""),
        "digits": F.translate(digest, "abcdef", ""),
        "syllables": F.translate(digest, "0123456789abcdef", "aeioeuntrslhdmct"),
        "syntax": _choose_literal(
            "syntax", _ASSIGNMENT_DELIMITERS, "array<array<string>>"
        ),
    }
    labels, prefixes, candidates = zip(*_build_example_variants())
    variant_idx = _random_int("kind", len(labels))
    is_secret = constant(labels, "array<boolean>")[variant_idx]
    # Both classes use every path, but bias secrets to config paths and non-secrets to example paths.
    all_paths = _PATHS + _CONFIG_PATHS + _EXAMPLE_PATHS
    path = F.when(
        is_secret, _choose_literal("path", all_paths + _CONFIG_PATHS)
    ).otherwise(_choose_literal("path", all_paths + _EXAMPLE_PATHS))
    suffix = F.when(F.col("before").contains("://"), "@host").otherwise(
        F.col("syntax")[1]
    )
    return (
        spark.range(seed * num_rows, (seed + 1) * num_rows, numPartitions=1)
        .withColumns(source_cols)
        .withColumn("before", F.elt(variant_idx + 1, *prefixes))
        .select(
            path.alias("path"),
            "before",
            F.elt(variant_idx + 1, *candidates).alias("candidate"),
            _concat_parts(suffix, " ", _choose_literal("after", _PROSE_PREFIXES)).alias(
                "after"
            ),
            is_secret.alias("is_secret"),
        )
    )
