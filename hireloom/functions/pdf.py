"""Column expressions for parsing simple PDFs.

Supports unencrypted files with standard fonts and uncompressed or Flate-encoded content streams.
Each file is represented as a string with one character per byte.
"""

import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ENCODING = "ISO-8859-1"

_OBJECT_PATTERN = (
    r"(?s)(?<!\d)\d++\s++\d++\s++obj\b.*?(?:stream\r?\n.*?endstream\s*+)?endobj"
)

# Object dictionary patterns for features that prevent direct text extraction.
_UNSUPPORTED_FEATURES = {
    r"/Type\s*/ObjStm\b": "object streams",
    r"/Subtype\s*/Type[03]\b|/Differences\b": "custom font encodings",
    r"(?s)\A(?!.*/WinAnsiEncoding).*/ToUnicode\b": "custom font encodings",
}

# Content stream syntax: operands, and the operators that show or position text.
_STRING_PATTERN = r"\((?:[^\\()]++|\\.|\((?:[^\\()]++|\\.)*+\))*+\)|<[\p{XDigit}\s]*+>"
_NUMBER_PATTERN = r"(?<![\d.])[-+]?+[\d.]++"
_OPERATION_PATTERN = (
    rf"(?s)(?:{_STRING_PATTERN})\s*+(?:Tj|['\"])?+|\[(?:{_STRING_PATTERN}|[^\](<]++)*+\]\s*+TJ"
    rf"|(?:{_NUMBER_PATTERN}\s++){{1,6}}+(?:cm|T[dDmL])\b|T\*|(?<![\w/])(?:BT|q|Q)\b"
)

# Minimum gap between two strings that counts as a space, in thousandths of the font size.
_WORD_GAP_THRESHOLD = 200

# Maximum baseline difference, in points, for two strings to count as the same line.
_LINE_TOLERANCE = 0.5

_IDENTITY_MATRIX = "array(1D, 0D, 0D, 1D, 0D, 0D)"

# Per-file limit on decompressed page content. Guards against decompression bombs, where a few
# kilobytes expand to gigabytes.
MAX_INFLATED_BYTES = 16 << 20


def as_byte_string(content: Column | str) -> Column:
    return F.decode(content, _BYTE_ENCODING)


def extract_objects(document: Column) -> Column:
    """Extract the ``number``, dictionary (``head``) and ``stream`` of each object, newest first."""

    def parse_object(text: Column) -> Column:
        return F.struct(
            F.regexp_extract(text, r"\A\d+", 0).alias("number"),
            F.regexp_extract(text, r"(?s)obj\b(.*?)(?:stream\r?\n|endobj)", 1).alias(
                "head"
            ),
            F.regexp_extract(text, r"(?s)stream\r?\n(.*)endstream", 1).alias("stream"),
        )

    return F.reverse(
        F.transform(
            F.regexp_extract_all(document, F.lit(_OBJECT_PATTERN), 0), parse_object
        )
    )


def detect_read_error(document: Column, objects: Column) -> Column:
    """Return an error message if the file structure is damaged or unsupported, otherwise null."""
    is_complete = F.left(document, F.lit(1024)).contains("%PDF-")
    is_complete &= F.right(document, F.lit(1024)).contains("%%EOF")
    trailer = F.substring_index(document, "endobj", -1)
    error = F.when(
        ~is_complete.eqNullSafe(True), "damaged PDF: its header or its end is missing"
    )
    error = error.when(trailer.contains("/Encrypt"), "unsupported PDF: encryption")
    for pattern, feature in _UNSUPPORTED_FEATURES.items():
        error = error.when(
            _any_rlike(objects["head"], pattern), f"unsupported PDF: {feature}"
        )
    return error


def _any_rlike(texts: Column, pattern: str) -> Column:
    return F.exists(texts, lambda text: text.rlike(pattern))


def _resolve_references(objects: Column, dictionary: Column, key: str) -> Column:
    """Resolve the indirect references in a dictionary entry. Missing objects resolve to null."""
    entry = F.regexp_extract(dictionary, rf"/{key}\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", 1)
    return F.transform(
        F.regexp_extract_all(entry, F.lit(r"(\d+)\s+\d+\s+R")),
        lambda number: F.get(
            objects, F.array_position(objects["number"], number).cast("int") - 1
        ),
    )


def get_page_contents(objects: Column) -> Column:
    """Return each page's content objects, in page order. Broken references produce nulls."""

    def expand_level(nodes: Column, _: Column) -> Column:
        def expand_node(node: Column) -> Column:
            children = _resolve_references(objects, node["head"], "Kids")
            return F.when(node["head"].contains("/Kids"), children).otherwise(
                F.array(node)
            )

        return F.array_distinct(F.flatten(F.transform(nodes, expand_node)))

    def resolve_contents(page: Column) -> Column:
        return F.when(
            ~page["head"].contains("/Kids"),
            _resolve_references(objects, page["head"], "Contents"),
        )

    # The number of internal nodes bounds the depth of the page tree. Any internal nodes that remain
    # after that many expansions indicate a cycle.
    internal_nodes = F.filter(
        objects["head"], lambda dictionary: dictionary.contains("/Kids")
    )
    root = _resolve_references(objects, F.array_join(objects["head"], " "), "Pages")
    return F.transform(
        F.aggregate(internal_nodes, root, expand_level), resolve_contents
    )


def uses_form_xobject(objects: Column, contents: Column) -> Column:
    """Check whether page ``contents`` invoke a non-empty form XObject, which may contain text."""
    form_pattern = r"/Subtype\s*/Form\b"
    forms = F.filter(
        objects,
        lambda obj: obj["head"].rlike(form_pattern) & obj["stream"].rlike(r"\S"),
    )

    def is_invoked(form: Column) -> Column:
        name_pattern = F.concat(
            F.lit(r"/([^\s/]++)\s++"), form["number"], F.lit(r"\s++\d++\s++R")
        )
        resource_names = F.regexp_extract_all(
            F.array_join(objects["head"], " "), name_pattern
        )
        invoked_names = F.regexp_extract_all(contents, F.lit(r"/([^\s/]++)\s++Do\b"))
        return F.arrays_overlap(resource_names, invoked_names)

    return F.exists(forms, is_invoked)


def inflate_streams(streams: Column, deflate_flags: Column) -> Column:
    """Decompress the flagged streams in an array. Corrupt or oversized streams become null.

    This is the only step that needs a UDF, because Spark has no built-in function for it.
    """

    @F.arrow_udf("array<binary>")
    def inflate(streams: pa.Array, deflate_flags: pa.Array) -> pa.Array:
        def inflate_row(*columns: list) -> Iterator[bytes | None]:
            remaining_bytes = MAX_INFLATED_BYTES
            for data, is_deflated in zip(*columns):
                inflater = zlib.decompressobj()
                with suppress(zlib.error):
                    data = (
                        inflater.decompress(data, max(remaining_bytes, 1))
                        if is_deflated
                        else data
                    )
                remaining_bytes -= len(data) if is_deflated else 0
                yield data if inflater.eof or not is_deflated else None

        rows = zip(streams.to_pylist(), deflate_flags.to_pylist())
        return pa.array(
            [list(inflate_row(*row)) for row in rows], pa.list_(pa.binary())
        )

    return inflate(
        F.transform(streams, lambda stream: F.encode(stream, _BYTE_ENCODING)),
        deflate_flags,
    )


def _decode_text_token(token: Column) -> Column:
    """Decode a literal or hex string. A kerning adjustment as wide as a word gap yields a space."""

    def unescape(segment: Column) -> Column:
        escape_code = F.substr(segment, F.lit(2))
        return (
            F.when(~segment.startswith("\\"), segment)
            .when(
                escape_code.rlike("^[0-7]"),
                F.char(F.conv(escape_code, 8, 10).cast("int")),
            )
            .otherwise(F.translate(escape_code, "nrtbf\r\n", "\n\n\t"))
        )

    body = token.substr(F.lit(2), F.length(token) - 2)
    segments = F.regexp_extract_all(
        body, F.lit(r"(?s)[^\\]++|\\(?:[0-7]{1,3}|\r\n|.)"), 0
    )
    hex_digits = F.regexp_replace(body, r"\s", "")
    padded_hex = F.rpad(
        hex_digits, F.length(hex_digits) + F.length(hex_digits) % 2, F.lit("0")
    )
    return (
        F.when(token.startswith("("), F.array_join(F.transform(segments, unescape), ""))
        .when(token.startswith("<"), as_byte_string(F.unhex(padded_hex)))
        .when(token.try_cast("double") <= -_WORD_GAP_THRESHOLD, " ")
    )


def drawing_steps(content: Column) -> Column:
    """Parse a page's content stream into an array of operations.

    Each has an ``operator`` and either decoded text (``shown``) or numeric operands (``numbers``).
    """

    def parse_operation(operation: Column) -> Column:
        tokens = F.regexp_extract_all(
            operation, F.lit(f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}"), 0
        )
        shows_text = operation.rlike(r"(?:T[jJ]|['\"])\z")
        return F.struct(
            F.when(shows_text, "Tj")
            .otherwise(F.substring(operation, -2, 2))
            .alias("operator"),
            F.when(
                shows_text, F.array_join(F.transform(tokens, _decode_text_token), "")
            ).alias("shown"),
            F.when(~shows_text, tokens.try_cast("array<double>")).alias("numbers"),
        )

    def expand_quote_operator(operation: Column) -> Column:
        return F.array_compact(
            F.array(F.when(operation.rlike(r"['\"]\z"), "T*"), operation)
        )

    operations = F.regexp_extract_all(content, F.lit(_OPERATION_PATTERN), 0)
    return F.transform(
        F.flatten(F.transform(operations, expand_quote_operator)), parse_operation
    )


def _multiply_matrices(left: str, right: str) -> list[str]:
    """Build SQL expressions for the product of two six-element PDF transformation matrices."""
    a, b = ([f"get({matrix}, {i})" for i in range(6)] for matrix in (left, right))
    return [
        f"({a[row]} * {b[column]} + {a[row + 1]} * {b[column + 2]} + {translation})"
        for row in (0, 2, 4)
        for column, translation in enumerate(b[4:] if row == 4 else (0, 0))
    ]


def extract_page_texts(pages_col: str) -> Column:
    """Extract the text of each page from an array column of ``drawing_steps`` results.

    A move along the baseline inserts a space, and any other move inserts a newline. In the SQL
    accumulator ``pen``, ``line`` is the text line matrix and ``spaces`` is a stack that holds the
    current transformation matrix (CTM), followed by the matrices saved by ``q``.
    """

    def translate_line(dx: str, dy: str) -> str:
        return f"array({', '.join(_multiply_matrices(f'array(1, 0, 0, 1, {dx}, {dy})', 'pen.line'))})"

    # Use the baseline's perpendicular distance from the origin, which also works on rotated pages.
    a, b, _, _, x, y = _multiply_matrices("pen.line", "pen.spaces[0]")
    baseline = f"try_divide({a} * {y} - {b} * {x}, hypot({a}, {b}))"
    new_ctm = f"array({', '.join(_multiply_matrices('step.numbers', 'pen.spaces[0]'))})"
    saved_ctms = "slice(pen.spaces, 2, size(pen.spaces))"
    texts = F.expr(f"""transform({pages_col}, steps -> aggregate(
        steps,
        struct(
            '' AS text, DOUBLE(NULL) AS height, false AS has_moved, 0D AS leading,
            {_IDENTITY_MATRIX} AS line, array({_IDENTITY_MATRIX}) AS spaces
        ),
        (pen, step) -> struct(
            CASE WHEN step.operator = 'T*' THEN pen.text || '\\n'
                 WHEN step.operator <> 'Tj' THEN pen.text
                 WHEN pen.height IS NULL OR NOT pen.has_moved THEN pen.text || step.shown
                 ELSE pen.text || if(abs({baseline} - pen.height) <= {_LINE_TOLERANCE}, ' ', '\\n')
                      || step.shown
            END AS text,
            CASE step.operator WHEN 'Tj' THEN {baseline} WHEN 'T*' THEN NULL ELSE pen.height
            END AS height,
            step.operator IN ('BT', 'Td', 'TD', 'Tm') OR (pen.has_moved AND step.operator <> 'Tj')
                AS has_moved,
            CASE step.operator WHEN 'TL' THEN get(step.numbers, 0)
                 WHEN 'TD' THEN -get(step.numbers, 1)
                 ELSE pen.leading
            END AS leading,
            CASE upper(step.operator) WHEN 'BT' THEN {_IDENTITY_MATRIX}
                 WHEN 'TM' THEN step.numbers
                 WHEN 'TD' THEN {translate_line("get(step.numbers, 0)", "get(step.numbers, 1)")}
                 WHEN 'T*' THEN {translate_line("0", "-pen.leading")}
                 ELSE pen.line
            END AS line,
            CASE step.operator WHEN 'cm' THEN array({new_ctm}) || {saved_ctms}
                 WHEN 'q' THEN array(pen.spaces[0]) || pen.spaces
                 WHEN 'Q' THEN if(size(pen.spaces) > 1, {saved_ctms}, pen.spaces)
                 ELSE pen.spaces
            END AS spaces
        ),
        pen -> pen.text
    ))""")
    c1_bytes = bytes(range(0x80, 0xA0))
    char_map = c1_bytes.decode("latin-1"), c1_bytes.decode("cp1252", "replace")
    return F.transform(
        texts, lambda text: F.btrim(F.translate(text, *char_map), F.lit(" \t\n\r"))
    )
