"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import random
import re
from collections import Counter

from haulbook.llm.credentials import scan_secrets
from tests.llm.support import assert_no_python_udfs, create_documents_df, random_text
from tests.support.plans import get_physical_plan

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
BARE_KEY = "Made/Up0" * 5
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_high_confidence_spans(text):
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_high_confidence_findings_have_exact_code_point_spans(spark, written_plans):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        *"==:  \"'\n😀é",
    ]
    fragments += ["abc", "0a1b2c3d4e5f", ACCESS_ID[:10]]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    rows += [
        rows[0],
        (1, f"secret={'a' * 30}"),
        (None, ACCESS_ID),
        (None, ACCESS_ID[:-1]),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, "token=token = longenough"),
        (5, random_text(0, 30_000) + " token:abcdef" * 3000),
        (6, "f" * 100_000),
    ]
    scanned_df = scan_secrets(create_documents_df(spark, rows))
    actual = Counter(
        (
            row.doc_id,
            tuple(
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if not finding.weak
            ),
        )
        for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, find_high_confidence_spans(text or "")) for doc_id, text in rows
    )
    assert_no_python_udfs([*written_plans, get_physical_plan(scanned_df)])


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        BARE_KEY: [],
        f"{ACCESS_ID}\n{BARE_KEY}": [BARE_KEY],
        f"{BARE_KEY}{' ' * 300}{ACCESS_ID}": [BARE_KEY],
        f"{BARE_KEY}{' ' * 301}{ACCESS_ID}": [],
        f"{ACCESS_ID}\n \n{BARE_KEY}": [],
        f"{ACCESS_ID}\n[other]\n{BARE_KEY}": [],
        f"{ACCESS_ID} {'z' * 40}": [],
        "user=ann host=db.invalid": [],
        f"pwd=x1 {BARE_KEY}": [],
        "😀 Server=db.invalid;Uid=ann;Pwd=x!1": [
            "Server=db.invalid",
            "Uid=ann",
            "Pwd=x!1",
        ],
        "https://api.invalid/v1 password=longenough": ["https://api.invalid/v1"],
        "login: ann password: abc\n\nlogin: bob": ["login: ann", "password: abc"],
    }
    texts = list(cases)
    actual = {
        texts[row.doc_id]: [
            texts[row.doc_id][finding.start : finding.end]
            for finding in row.findings
            if finding.weak
        ]
        for row in scan_secrets(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect()
    }
    assert actual == cases


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
