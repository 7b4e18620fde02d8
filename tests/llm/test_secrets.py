"""Check secret scanning against a Python regex reference implementation. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm.queries import secret_scan
from cohortkit.llm.randomness import ENCODINGS, assess_randomness
from cohortkit.llm.secrets import (
    PATTERN_KINDS,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from cohortkit.operators.columns import create_small_dataframe
from tests.llm.corpus import documents, random_text, uses_python_workers
from tests.support import get_physical_plan

KEY = "q7ZxR2mWc9LbT4vKe8YhN3sUa6GdJ1pF"
NOT_KEYS = [
    "donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALISATIONREQUIREMENTS",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages/numpy",
    "maximum_number_of_open_connections",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "0000000000000000000000001",
    "XXXXXXXXXXXXXXXXXXXXXXXX",
    "-" * 40,
]


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    spans = [
        (match.start(group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (start, end, PATTERN_KINDS[rule_index])
        for start, rule_index, end in sorted(spans)
    ]


def assess_tokens(spark, tokens: list[str]):
    df = create_small_dataframe(spark, [(token,) for token in tokens], "token string")
    return df.select(F.inline(F.array(assess_randomness(F.col("token"))))).toPandas()


def test_pattern_spans_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["Token", "API_key", "paſſword", "secret", "=", ": ", '"', " ", "😀é"]
    fragments += ["AKIA", "ABCDEF12", "0a1b2c3d" * 2, "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "f" * 31,
        "passwd='" + "f" * 32,
    ]
    spans_by_doc = dict(
        scan_secrets(documents(spark, list(enumerate(texts)))).collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in spans_by_doc[doc_id] if span.kind != "random"
        ] == find_pattern_spans(text)


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f"😀 Token = '{'f' * 32}' passwd=1234567 apikey:AKIA{'A' * 12}",
        "password = short",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        ((2, 1, 1), "assign:2:43,hex:11:43,assign:60:83,access:67:83"),
        ((0, 0, 0), ""),
        ((0, 0, 0), ""),
    ]
    for row, (counts, spans) in zip(
        sorted(secret_scan(spark, str(tmp_path)).collect()), expected, strict=True
    ):
        assert (row.n_assign, row.n_access, row.n_hex) == counts
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_each_randomness_test_detects_its_target_pattern(spark):
    few_symbols = "03a9f" * 8
    sorted_symbols = "00112233445566778899aabbccddeeff"
    alternating = "08192a3b4c5d6e7f" * 2
    results = assess_tokens(
        spark,
        [few_symbols, "qazwsxedcrfvtgbyhnujmikolp", alternating, sorted_symbols, KEY],
    )
    assert list(results.encoding) == ["hex", "base62", "hex", "hex", "base62"]
    assert (
        max(results.symbols[0], results.classes[1], results.runs[2], results.serial[3])
        < 1e-4
    )
    assert min(results.symbols[1:4]) > 0.9 and results.p[4] > 0.05


def test_p_values_are_calibrated_for_random_tokens(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(e.alphabet, k=n))
        for e in ENCODINGS
        for n in (20, 40, 160)
        for _ in range(150)
    ]
    p_values = assess_tokens(spark, tokens).p
    assert 0.01 < (p_values < 0.05).mean() < 0.06 and (p_values < 0.005).mean() < 0.01


def test_cutoffs_match_benjamini_hochberg_procedure(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789abcdef"[offset:] for offset in (0, 0, 3, 5, 7) for _ in range(60)
    ]
    length_by_fdr = {0.05: 24, 0.025: 48}
    tokens_by_fdr = {
        fdr: ["".join(rng.choices(alphabet, k=n)) for alphabet in alphabets]
        for fdr, n in length_by_fdr.items()
    }
    docs = documents(
        spark, [(0, token) for tokens in tokens_by_fdr.values() for token in tokens]
    )
    scanner = SecretScanner.calibrate(docs, fdr=0.05)
    non_random_tokens = {
        row.text for row in docs.where(~scanner.looks_random(F.col("text"))).collect()
    }
    for fdr, tokens in tokens_by_fdr.items():
        p_values = 2 ** (
            np.ceil(4 * np.log2(assess_tokens(spark, tokens).p.to_numpy())) / 4
        )
        cutoff = np.sort(p_values)[
            np.sort(p_values) <= fdr * np.arange(1, len(p_values) + 1) / len(p_values)
        ].max()
        assert non_random_tokens & set(tokens) == {
            token for token, p_value in zip(tokens, p_values) if p_value <= cutoff
        }


def test_detects_generated_keys_among_words_and_identifiers(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(e.alphabet, k=n))
        for e in ENCODINGS
        for n in (22, 30, 64)
        for _ in range(15)
    ]
    texts = [
        f"é {random_text(20, seed)} {token}."
        for seed, token in enumerate(NOT_KEYS + keys)
    ]
    spans_by_doc = dict(
        scan_secrets(documents(spark, list(enumerate(texts)))).collect()
    )
    flagged_tokens = {
        texts[doc_id][span.start : span.end]
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        if span.kind == "random"
    }
    assert flagged_tokens <= set(keys) and len(flagged_tokens) >= 0.97 * len(keys)


def test_edge_case_rows_are_preserved_and_redacted(spark):
    rows = [(1, None), (2, ""), (None, f"😀 token = '{KEY}'"), (3, KEY), (3, KEY)]
    rows += [(4, "secret=hunter2hunter2 é " * 20_000 + KEY)]
    docs = documents(spark, rows)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert sorted(
        redacted_df.select("doc_id", "text").collect(), key=lambda row: row.doc_id or 0
    ) == [
        (None, "😀 token = '<redacted>'"),
        (1, None),
        (2, ""),
        (3, "<redacted>"),
        (3, "<redacted>"),
        (4, "secret=<redacted> é " * 20_000 + "<redacted>"),
    ]
    assert sorted(len(row.spans) for row in scan_secrets(docs).collect()) == [
        0,
        0,
        1,
        1,
        2,
        20_001,
    ]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_scan_uses_no_python_workers_or_shuffle(spark):
    scanned_df = scan_secrets(
        spark.range(3).selectExpr("id AS doc_id", "sha1(string(id)) AS text")
    )
    assert not uses_python_workers(scanned_df) and "Exchange" not in get_physical_plan(
        scanned_df
    )


def test_rejects_invalid_false_discovery_rate(spark):
    with pytest.raises(ValueError, match="fdr"):
        scan_secrets(documents(spark, []), fdr=1)
