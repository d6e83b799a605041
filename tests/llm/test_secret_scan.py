"""All keys, passwords and addresses in this module are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import pytest

from basketwave.llm import queries, secret_scan
from basketwave.llm.secret_scan import RULES, SECRET, find_secrets, mask_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    data_folder,
    generate_text,
    table,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0" * 5 + "Key/9"

# (kind, regex, capture group to check, minimum length of that group)
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_spans(text, max_distance):
    """Return the expected spans and their linked roles by comparing all candidate matches pairwise."""
    text, strong_spans, role_by_kind = (
        text or "",
        find_strong_spans(text),
        {rule.kind: rule.role for rule in RULES},
    )
    weak_spans = [
        (r.kind, *m.span())
        for r in RULES
        if not r.strong
        for m in re.finditer(r.pattern, text, re.ASCII)
    ]
    candidates = strong_spans + [
        span
        for span in weak_spans
        if not any(s <= span[1] and span[2] <= e for _, s, e in strong_spans)
    ]
    scope_ends = [
        match.start()
        for match in re.finditer(secret_scan._SCOPE_END_RULE.pattern, text)
    ]
    scope_ids = {
        start: sum(end < start for end in scope_ends) for _, start, _ in candidates
    }
    spans = []
    for kind, start, end in sorted(candidates, key=lambda span: span[1]):
        nearby_roles = (
            role_by_kind[k]
            for k, s, e in candidates
            if scope_ids[s] == scope_ids[start]
            and max(s - end, start - e) <= max_distance
        )
        linked_roles = sorted(
            {
                role
                for role in nearby_roles
                if (role == SECRET) != (role_by_kind[kind] == SECRET)
            }
        )
        if linked_roles or (kind, start, end) in strong_spans:
            spans.append((kind, start, end, tuple(linked_roles)))
    return tuple(spans)


def detect_span_kinds(spark, *texts, **options):
    rows_by_id = collect_by_id(
        find_secrets(table(spark, list(enumerate(texts))), **options)
    )
    return [
        [span.kind for span in rows_by_id[doc_id].spans] for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("reach", [7, 200])
def test_spans_and_links_match_pairwise_reference(spark, reach):
    fragments = [
        *(
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:19],
            FAKE_SECRET_KEY,
            "0a" * 12,
            "0a" * 11,
            "token=token: abcdefgh",
            "API_KEY' : \"x.y/z+1=",
        ),
        *(
            "PassWord = hunter22",
            "passwd=abc",
            "pwd: a!b?c",
            "secret=" + "f" * 30,
            "to\u212aen=abcdefgh",
        ),
        *(
            "user=bob",
            "client_id: '42'",
            "host=db.invalid",
            "mysql://bob:pw@db.invalid:1",
            "https://api.invalid/x",
        ),
        *(
            "\n\n",
            "\n[other]\n",
            "\n---",
            "😀",
            "é",
            " ",
            " ",
            " ",
            "\n",
            ";",
            " some words between ",
            "." * 190,
        ),
    ]
    rng = random.Random(reach)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    rows += [rows[0], rows[0], (1, texts[2]), (None, texts[3]), (None, texts[4])]
    actual = find_secrets(table(spark, rows), reach).collect()
    spans = Counter(
        (
            row.doc_id,
            tuple((s.kind, s.start, s.end, tuple(s.linked)) for s in row.spans),
        )
        for row in actual
    )
    assert spans == Counter(
        (doc_id, reference_spans(text, reach)) for doc_id, text in rows
    )
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }


def test_weak_matches_require_nearby_complementary_role(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": ["access"],
        "user=bob host=db.invalid": [],
        "user=bob\npwd=abc\nhost=db.invalid": ["account", "passcode", "host"],
        "[one]\nuser=bob\n[two]\npwd=abc\n": [],
        "DB_USER=bob DB_PASSWORD=hunter22": ["account", "assign"],
        "postgres://bob:pw@db.invalid/shop": ["service", "userinfo"],
        f"https://docs.invalid/d/{FAKE_SECRET_KEY}": [],
    }
    assert detect_span_kinds(spark, *cases) == list(cases.values())


def test_fully_scans_long_texts_with_many_matches(spark):
    dense_matches = "user=bob pwd=abc " * 20_000
    trailing_match = f"{generate_text(0, 200_000)} {FAKE_ACCESS_KEY}"
    long_runs = "g" * 10**6 + " " + "a" * 10**6
    assert detect_span_kinds(spark, dense_matches, trailing_match, long_runs) == [
        ["account", "passcode"] * 20_000,
        ["access"],
        ["hex"],
    ]


def reference_masked_text(text):
    reported_spans = [span[1:3] for span in reference_spans(text, 200)]
    patterns = (
        rule.pattern for rule in RULES if rule.role == SECRET and not rule.strong
    )
    weak_spans = (
        match.span()
        for pattern in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
    )
    overlapping_spans = [
        span
        for span in weak_spans
        if any(start <= span[0] < end for start, end in reported_spans)
    ]
    fragments, cursor = [], 0
    for start, end in sorted(reported_spans + overlapping_spans):
        fragments += [text[cursor:start]] if start >= cursor else []
        cursor = max(cursor, end)
    return text and "#".join([*fragments, text[cursor:]])


def test_masks_only_detected_spans_and_preserves_other_data(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        "secret=" + "f" * 30,
        "user=bob",
        "pwd=a!c",
        "mysql://bob:pw@db.invalid",
    ]
    fragments += [" ", " ", ";", "\n\n", "😀", "é", "\ufeff", "\x00"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, FAKE_ACCESS_KEY),
    ]
    expected = Counter((doc_id, reference_masked_text(text)) for doc_id, text in rows)
    expected[-1, "é # # " * 20_000] = 1
    docs_df = table(spark, [*rows, (-1, "é user=bob pwd=abc " * 20_000)])
    masked_df = mask_secrets(docs_df, "#")
    assert_native_plan(masked_df)
    actual = masked_df.collect()
    assert Counter(row[:2] for row in actual) == expected
    assert masked_df.dtypes == docs_df.dtypes and {row[2:] for row in actual} == {
        docs_df.first()[2:]
    }


def test_masks_password_beyond_end_of_strong_match(spark):
    cases = {
        "password=hunter22!x#z and more": "* and more",
        "DB_PASSWORD: 'abcdef$%é' next": "DB_*' next",
        "password=hunter22 pin=12!4": "* pin=12!4",
        "pwd=a!b?c": "pwd=a!b?c",
    }
    actual = collect_by_id(mask_secrets(table(spark, list(enumerate(cases))), "*"))
    assert [actual[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_secret_spans_query_counts_and_hashes_strong_spans(spark):
    actual = collect_by_id(queries.secret_spans(spark, data_folder()))
    docs = queries.read_documents(spark, data_folder()).collect()
    assert len(actual) == len(docs) and any(row.spans for row in actual.values())
    for doc in docs:
        spans, row = find_strong_spans(doc.text), actual[doc.doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_uses_native_plan_and_handles_empty_input(spark):
    docs_df = table(spark, [(1, FAKE_ACCESS_KEY)])
    assert_native_plan(secret_scan._scan(docs_df, RULES))
    assert_native_plan(find_secrets(docs_df))
    assert find_secrets(docs_df.filter("false")).count() == 0
    assert mask_secrets(docs_df.filter("false")).count() == 0
