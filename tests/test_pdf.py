"""Tests for PDF resumes. All files are synthetic, and some are deliberately corrupted."""

import zlib

import pytest

from hireloom.plans import screening as jobs
from hireloom.sources.schemas import RESUME_FILES
from tests import brute_force
from tests.support import collect_as_map, add_source_file, collect_tuples


def pdf(*contents, deflate=False):
    """Build a PDF whose pages are stored in reverse reading order."""
    page_refs = b" ".join(b"%d 0 R" % (10 + index) for index in range(len(contents)))
    objects = {1: b"<</Type/Catalog/Pages 2 0 R>>", 2: b"<</Type/Pages/Kids[3 0 R]>>"}
    objects[3] = b"<</Type/Pages/Parent 2 0 R/Kids [%b]>>" % page_refs
    for index, content in reversed(list(enumerate(contents))):
        filter_entry, data = (
            (b"/Filter/FlateDecode", zlib.compress(content))
            if deflate
            else (b"", content)
        )
        objects[10 + index] = b"<</Type/Page/Parent 3 0 R/Contents %d 0 R>>" % (
            50 + index
        )
        objects[50 + index] = b"<</Length %d%b>>\nstream\n%b\nendstream" % (
            len(data),
            filter_entry,
            data,
        )
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def with_form_xobject(document, content):
    form = b"7 0 obj\n<</Subtype/Form>>\nstream\n%b\nendstream\nendobj\n" % content
    with_resources = document.replace(
        b"/Contents", b"/Resources<</XObject<</Stamp 7 0 R>>>>/Contents"
    )
    return with_resources.replace(b"trailer", form + b"trailer")


SIMPLE_PDF = pdf(b"(x) Tj")
TEXT_EXTRACTION_CASES = {
    rb"(a \(b\) \\ \351 \226 (c)) Tj": "a (b) \\ é – (c)",
    b"(caf\xe9) Tj": "café",
    b"[(Po) 12 (wer) -300 (BI)] TJ": "Power BI",
    b"<53 51 4c> Tj T* (x) Tj (y) '": "SQL\nx\ny",
    b"/F1 9 Tf (a) Tj 30 0 Td (b) Tj 0 -12.5 Td (c) Tj": "a b\nc",
    b"1 0 0 1 9 70 Tm (Power) Tj 1 0 0 1 50 70 Tm (BI) Tj 1 0 0 1 9 5 Tm (x) Tj": "Power BI\nx",
    b"q 1 0 0 1 9 70 cm BT (SQL) Tj ET Q q 1 0 0 1 9 50 cm BT (Python) Tj ET Q": "SQL\nPython",
    b"BT 9 70 Td (Power) Tj ET BT 50 70 Td (BI) Tj ET BT 9 50 Td (x) Tj ET": "Power BI\nx",
    b"q 2 0 0 2 0 10 cm BT 0 30 Td (a) Tj ET Q BT 1 0 0 1 90 70 Tm (b) Tj ET Q": "a b",
    b"0 1 -1 0 600 0 cm BT 9 70 Td (a) Tj 40 0 Td (b) Tj 0 -12 Td (c) Tj ET": "a b\nc",
    b"BT 14 TL 0 70 Td (a) Tj T* (b) Tj (c) ' ET BT 40 42 Td (d) Tj ET": "a\nb\nc d",
    b"BT (q Q BT 1 cm) Tj ET 1 2 cm . Td /Q gs": "q Q BT 1 cm",
    b"/Span <</Lang (en)>> BDC (shown) Tj EMC": "shown",
    b"(about /Encrypt and /ToUnicode) Tj": "about /Encrypt and /ToUnicode",
}
UNREADABLE_PDFS = {
    b"": "header",
    SIMPLE_PDF[:-30]: "end is missing",
    SIMPLE_PDF.replace(b"50 0 obj", b"51 0 obj"): "content of a page is missing",
    SIMPLE_PDF.replace(b"[10 0 R]", b"[2 0 R]"): "page tree",
    SIMPLE_PDF.replace(b"[10 0 R]", b"[99 0 R]"): "page tree",
    pdf(): "no pages",
    pdf(b"(x) Tj", deflate=True).replace(b"x\x9c", b"??"): "inflate",
    SIMPLE_PDF.replace(b"/Root", b"/Encrypt 9 0 R/Root"): "encryption",
    SIMPLE_PDF.replace(b"/Length", b"/Filter/LZWDecode/Length"): "compression",
    with_form_xobject(pdf(b"(x) Tj /Stamp Do"), b"BT (hidden) Tj ET"): "form objects",
    pdf(b" " * 200_000_000, deflate=True): "too large",
    pdf(*[b" " * 9_000_000] * 2, deflate=True): "too large",
}
NO_OP_FORM_PDFS = [
    with_form_xobject(SIMPLE_PDF, b""),
    with_form_xobject(pdf(b"(x) Tj /Stamp Do"), b""),
    with_form_xobject(pdf(b"(x) Tj /Photo Do"), b"BT (unused) Tj ET"),
]
MULTI_PAGE_PDFS = [
    pdf(b"BT (one) Tj ET", b"", b"BT (three) Tj ET", deflate=flag)
    for flag in (False, True)
]


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory):
    """Map each test PDF to its extracted page count, text and error."""
    files = [
        *MULTI_PAGE_PDFS,
        *map(pdf, TEXT_EXTRACTION_CASES),
        *UNREADABLE_PDFS,
        *NO_OP_FORM_PDFS,
    ]
    rows = [{"path": f"{n}.PDF", "content": content} for n, content in enumerate(files)]
    extracted_df = jobs.extract_pdf_text(
        spark, add_source_file(tmp_path_factory.mktemp("pdf"), RESUME_FILES, rows)
    )
    results_by_file = collect_as_map(
        extracted_df, "file", "page_count", "text", "error"
    )
    return {row["content"]: results_by_file[row["path"]] for row in rows}


def test_extracts_pages_in_reading_order(extracted):
    assert [extracted[document] for document in MULTI_PAGE_PDFS] == [
        (3, "one\n\nthree", None)
    ] * 2


def test_text_operators(extracted):
    assert {
        content: extracted[pdf(content)][1] for content in TEXT_EXTRACTION_CASES
    } == TEXT_EXTRACTION_CASES


def test_corrupt_and_unsupported_pdfs_report_error_reason(extracted):
    for document, reason in UNREADABLE_PDFS.items():
        assert (
            extracted[document][:2] == (None, None) and reason in extracted[document][2]
        )


def test_ignores_empty_or_unused_form_xobjects(extracted):
    assert [extracted[document] for document in NO_OP_FORM_PDFS] == [(1, "x", None)] * 3


def test_ranking_includes_pdfs_and_tolerates_corrupt_files(spark, tmp_path):
    valid_pdf = pdf(b"(Ada Byron) Tj", b"(Excel and SQL) Tj", deflate=True)
    files = {"a.PDF": valid_pdf, "b.pdf": valid_pdf[:99], "c.txt": b"Cy\nsql"}
    rows = [{"path": path, "content": data} for path, data in files.items()]
    ranked_df = jobs.rank_resume_folder(
        spark, add_source_file(tmp_path, RESUME_FILES, rows)
    )
    assert collect_tuples(ranked_df, "name", "match_score") == [
        ("Ada Byron", 30),
        ("Cy", 15),
        ("ERROR", 0),
    ]


def test_screens_valid_samples_and_fails_only_truncated_pdfs(spark, large_sample_dir):
    texts = brute_force.read_pdf_texts(large_sample_dir)
    assert len(texts) > 100
    assert (
        collect_as_map(jobs.extract_pdf_text(spark, large_sample_dir), "file", "text")
        == texts
    )
    skills = brute_force.read_default_skills(large_sample_dir)
    assert collect_as_map(
        jobs.screen_pdf_resumes(spark, large_sample_dir), "file", "match_score"
    ) == {
        file: sum(
            skill["weight"] for skill in skills if brute_force.has_skill(text, skill)
        )
        for file, text in texts.items()
    }
