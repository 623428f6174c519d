"""Brute-force reference implementations of the jobs, in plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from hireloom.functions.contacts import EMAIL_PATTERN
from hireloom.sources import schemas
from tests.support import read_parquet_rows


def holds(text, keyword):
    return (
        re.search(rf"(?<!\w){re.escape(keyword)}(?!\w)", (text or "").lower())
        is not None
    )


def has_skill(text, skill):
    return any(holds(text, keyword) for keyword in skill["keywords"])


def first_email(text):
    match = re.search(EMAIL_PATTERN, text or "")
    return match and match[0]


def read_default_skills(data_dir):
    skills = (
        row
        for row in read_parquet_rows(data_dir, schemas.SKILL_TAXONOMY)
        if row["job"] == "default"
    )
    return sorted(skills, key=lambda skill: skill["skill_id"])


def read_resume_texts(data_dir):
    """Return the text of each resume ingested from the drop folder, by path. PDFs map to None."""
    texts = {}
    for row in read_parquet_rows(data_dir, schemas.RESUME_FILES):
        path = row["path"]
        if "/" not in path and path.lower().endswith((".txt", ".md", ".pdf")):
            text = re.sub("\r\n?", "\n", row["content"].decode(errors="ignore"))
            texts[path] = None if path.lower().endswith(".pdf") else text
    return texts


def read_pdf_texts(data_dir):
    """Extract each sample PDF's text, assuming pages are stored in order with a string per line."""

    def extract_page_text(header, data):
        content = zlib.decompress(data) if b"Flate" in header else data
        escaped_text = b"\n".join(re.findall(rb"(?s)\(((?:[^\\)]|\\.)*)\) Tj", content))
        text = re.sub(rb"\\(.)", rb"\1", escaped_text).decode("cp1252")
        return re.sub("\r\n?", "\n", text.strip(" \t\r\n"))

    texts = {}
    for row in read_parquet_rows(data_dir, schemas.RESUME_FILES):
        if "/" not in row["path"] and row["path"].lower().endswith(".pdf"):
            streams = re.findall(
                rb"(?s)<<([^<]*)>>\nstream\n(.*?)endstream", row["content"]
            )
            is_complete = b"%%EOF" in row["content"]
            texts[row["path"]] = (
                "\n".join(extract_page_text(*stream) for stream in streams)
                if is_complete
                else None
            )
    return texts


def parse_skills(candidate):
    return {
        entry.strip(" ").lower() for entry in (candidate["skills"] or "").split(",")
    } - {""}


def language_byte_vectors(data_dir):
    """Return the users with code, their languages, and a user-by-language matrix of byte counts."""
    known_usernames = {
        row["username"] for row in read_parquet_rows(data_dir, schemas.GITHUB_PROFILES)
    }
    bytes_by_user = defaultdict(Counter)
    for row in read_parquet_rows(data_dir, schemas.GITHUB_LANGUAGES):
        if row["username"] in known_usernames and row["bytes"]:
            bytes_by_user[row["username"]][row["language"]] += row["bytes"]
    languages = sorted(
        {language for counts in bytes_by_user.values() for language in counts}
    )
    vectors = [
        [counts[language] for language in languages]
        for counts in bytes_by_user.values()
    ]
    return (
        list(bytes_by_user),
        languages,
        np.array(vectors, float).reshape(len(bytes_by_user), len(languages)),
    )


def components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    }


def group_keys_by_label(labels):
    """Return the sets of keys that share a label."""
    groups = defaultdict(set)
    for key, label in labels.items():
        groups[label].add(key)
    return {frozenset(members) for members in groups.values()}
