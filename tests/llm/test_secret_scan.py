"""Tests for known secret formats against reference regexes, and for novelty-based detection. All credentials are fake."""

import base64
import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.queries import secret_spans
from shelfcast.llm.secret_scan import NoveltySettings, SecretScanner
from shelfcast.llm.texts import Texts
from tests.llm.corpora import collect_by_doc_id, create_text_df, prose, write_corpus

SCANNER = SecretScanner(NoveltySettings())
GENERATED_SECRET = "q7ZrT2mXw9LbV4cNk8YdH3sP"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "passwd",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    ": ",
    *'=" é😀x',
]


def novel(text, scanner=SCANNER):
    return [
        text[span.start : span.end]
        for span in scanner.spans(text)
        if span.kind == "novel"
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_known_formats_match_reference_regexes_with_min_length(text):
    expected = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    expected += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    expected += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    [actual] = SCANNER.scan(Texts(pa.array([text])))["secrets"]
    assert [span[:3] for span in actual if span.kind != "novel"] == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
@pytest.mark.parametrize("length", [20, 40, 64, 500])
def test_detects_random_strings_after_sensitive_keyword(alphabet, length):
    for seed in range(20):
        secret = "".join(random.Random(seed).choices(alphabet, k=length))
        assert novel(
            f"{prose(seed)}\nAuthorization: Bearer {secret}\n{prose(seed + 1)}"
        ) == [secret]


@pytest.mark.parametrize(
    "line",
    [
        "auth = get_user_access_token()",
        "key: YOUR_API_KEY_HERE",
        "session = new AuthenticationManagerBuilder()",
        "Bearer X1X1X1X1X1X1X1X1X1X1X1X1",
        "the author of Donaudampfschifffahrt",
        f"checksum {GENERATED_SECRET}",
        f"the key is elsewhere\n{prose(1)}\n{GENERATED_SECRET}",
        f"-----BEGIN CERTIFICATE-----\n{GENERATED_SECRET}\n-----END CERTIFICATE-----",
        "/api/session/refresh_access_token",
        "auth: replace-with-your-password",
        "secret_0a1b2c3d4e5f69788796a5b4c3d2",
        f"token = {GENERATED_SECRET}",
    ],
)
def test_novelty_ignores_identifiers_placeholders_distant_strings_and_known_formats(
    line,
):
    assert novel(line) == []


# The credentials in these tests are fake.
@pytest.mark.parametrize(
    "lead", ["the key is below\n", "api_key: >-\r\n  ", '"secret":\n' + " " * 60 + '"']
)
def test_detects_secret_on_line_after_keyword(lead):
    assert novel(lead + GENERATED_SECRET) == [GENERATED_SECRET]


@pytest.mark.parametrize(
    "form",
    [
        "secret_live_{}",
        "/token/{}",
        "/session/production/{}",
        "sessionToken{}",
        "{}_key",
    ],
)
def test_detects_secret_with_embedded_keyword(form):
    for secret in (
        GENERATED_SECRET,
        f"{GENERATED_SECRET[:12]}-{GENERATED_SECRET[12:]}",
    ):
        assert novel(f"see {form.format(secret)} here") == [form.format(secret)]


@pytest.mark.parametrize(
    "lead, line_end, close",
    [
        ("-----BEGIN PRIVATE KEY-----\n", "\n", "\n-----END PRIVATE KEY-----"),
        (
            f"-----BEGIN PGP PRIVATE KEY BLOCK-----\r\nComment: {'made up ' * 9}\r\n\r\n",
            "\r\n",
            "\r\n-----END PGP",
        ),
        ("credential: |\n    ", "\n    ", ""),
        ('signing_key = (\n    "', '"\n    "', '")'),
    ],
)
def test_detects_every_line_of_base64_secret_and_ignores_trailing_text(
    lead, line_end, close
):
    lines = [
        base64.b64encode(random.Random(seed).randbytes(48)).decode()
        for seed in range(50)
    ]
    assert (
        novel(
            f"{lead}{line_end.join(lines)}{close}\n{prose(1)} checksum {GENERATED_SECRET}"
        )
        == lines
    )


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_random_strings(alphabet):
    for seed in range(20):
        secret = "".join(random.Random(seed).choices(alphabet, k=24))
        assert novel(f"Bearer {secret}") == [secret]


def test_surrounding_code_and_custom_identifiers_suppress_false_positives():
    line = "auth = quxFrobnicateZylphWidget2"
    assert novel(line) == ["quxFrobnicateZylphWidget2"]
    assert novel(f"quxFrobnicate(zylphWidget)\n{line}") == []
    assert (
        novel(
            line,
            SecretScanner(
                NoveltySettings(identifiers=["frobnicate", "zylph", "widget"])
            ),
        )
        == []
    )


def test_detects_every_occurrence_of_repeated_secret():
    assert (
        novel(f"auth {GENERATED_SECRET}\nauth {GENERATED_SECRET}")
        == [GENERATED_SECRET] * 2
    )


def test_query_returns_span_counts_and_code_point_offsets(spark, tmp_path):
    padding = "é" * 400_000
    texts = [
        f"{padding} token='{'ab12' * 6}' auth {GENERATED_SECRET} AKIA{'Z' * 16}",
        None,
    ]
    result_df = secret_spans(
        spark, write_corpus(tmp_path, documents=create_text_df(spark, texts))
    )
    spans = [
        "assign:400001:400032",
        "hex:400008:400032",
        "novel:400039:400063",
        "access:400064:400084",
    ]
    known_spans = ",".join(span for span in spans if "novel" not in span)
    assert collect_by_doc_id(
        result_df, "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"
    ) == [
        (1, 1, 1, 1, hashlib.sha256(known_spans.encode()).hexdigest(), ",".join(spans)),
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
