"""Extract ``(file, text, error, received_at)`` rows from binary resume files.

Files that fail extraction are kept with an ``error``, so no candidate is dropped from a ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions import pdf
from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.functions.text import decode_utf8, normalise_newlines

UNPARSED_PDF = "PDF text was not extracted"

_UNSUPPORTED_PDF_ERROR = (
    "unsupported PDF: indirect page contents, or compression other than deflate"
)


def _is_pdf() -> Column:
    return F.lower("path").endswith(".pdf")


def _as_resumes(
    files: DataFrame, text: Column, error: Column, *extra_columns: Column
) -> DataFrame:
    error = F.coalesce("read_error", error)
    return files.select(
        F.col("path").alias("file"),
        *extra_columns,
        F.when(error.isNull(), normalise_newlines(text)).alias("text"),
        error.alias("error"),
        F.col("modified_at").alias("received_at"),
    )


def _with_pages(files: DataFrame) -> DataFrame:
    """Parse PDFs, adding per-page text as ``pages`` and any parse error as ``fault``."""
    document = pdf.as_byte_string("content")
    objects = F.col("objects")
    parts = F.flatten(F.transform("contents", lambda page: F.coalesce(page, F.array())))
    deflate_flags = F.transform(
        "parts.head", lambda header: header.contains("/FlateDecode")
    )
    unsupported_pattern = r"\A\s*\[|/(?!Flate)\w+Decode\b"

    def concat_page_streams(page: Column) -> Column:
        def get_stream(part: Column) -> Column:
            position = F.array_position("parts.number", part["number"]).cast("int")
            return pdf.as_byte_string(F.get("streams", position - 1))

        return F.array_join(F.transform(page, get_stream), "\n")

    combined_content = F.array_join("drawings", "\n")
    parse_error = (
        pdf.detect_read_error(document, objects)
        .when(F.size("contents") == 0, "damaged PDF: it has no pages")
        .when(F.exists("contents", F.isnull), "damaged PDF: its page tree is broken")
        .when(
            F.exists("parts", F.isnull), "damaged PDF: the content of a page is missing"
        )
        .when(
            F.exists("parts.head", lambda header: header.rlike(unsupported_pattern)),
            _UNSUPPORTED_PDF_ERROR,
        )
        .when(
            F.exists("streams", F.isnull),
            "damaged PDF: a page won't inflate or is too large",
        )
        .when(
            pdf.uses_form_xobject(objects, combined_content),
            "unsupported PDF: form objects may hold text",
        )
    )
    return (
        files.withColumn(
            "objects",
            with_pushdown_barrier(pdf.extract_objects(F.coalesce(document, F.lit("")))),
        )
        .withColumn("contents", with_pushdown_barrier(pdf.get_page_contents(objects)))
        .withColumn("parts", with_pushdown_barrier(parts))
        .withColumn(
            "streams",
            with_pushdown_barrier(
                pdf.inflate_streams(F.col("parts.stream"), deflate_flags)
            ),
        )
        .withColumn(
            "drawings",
            with_pushdown_barrier(F.transform("contents", concat_page_streams)),
        )
        .withColumn("fault", with_pushdown_barrier(parse_error))
        .withColumn(
            "steps",
            F.when(F.isnull("fault"), F.transform("drawings", pdf.drawing_steps)),
        )
        .withColumn("pages", pdf.extract_page_texts("steps"))
    )


def extract_pdf_text(files: DataFrame) -> DataFrame:
    """Parse the PDFs in ``files`` into resume rows with a ``page_count`` and newline-joined pages."""
    page_count = F.when(F.isnull("fault"), F.size("contents")).alias("page_count")
    parsed = _with_pages(files.filter(_is_pdf()))
    return _as_resumes(parsed, F.array_join("pages", "\n"), F.col("fault"), page_count)


def resume_texts(files: DataFrame, parse_pdfs: bool = False) -> DataFrame:
    """Decode ``files`` into resume rows of UTF-8 text with LF line endings.

    PDFs are returned as error rows unless ``parse_pdfs`` is set.
    """
    if parse_pdfs:
        pdfs = extract_pdf_text(files).drop("page_count")
        return resume_texts(files.filter(~_is_pdf())).unionByName(pdfs)
    return _as_resumes(files, decode_utf8("content"), F.when(_is_pdf(), UNPARSED_PDF))
