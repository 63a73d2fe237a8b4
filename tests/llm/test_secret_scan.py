"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import re
import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, inline, size

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support.results import rows_of
from touchledger.llm.char_network import CharNetwork, extract_frames
from touchledger.llm.queries import secret_report
from touchledger.llm.secret_scan import (
    find_secrets,
    label_candidates,
    redact_secrets,
    train_secret_model,
)

FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)


def _generate_findings(count, seed):
    """Yield labelled findings, some classifiable by format and others only by context."""
    rng = Random(seed)
    for _ in range(count):
        token = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        before, value, label = rng.choice(
            [
                ("", f"demo_{token}", 1),
                ("Bearer ", token, 1),
                ("checksum ", token, 0),
                ("", str(rng.getrandbits(60)), 0),
            ]
        )
        yield f"{generate_text(5, rng.random())} {before}", value, f" {generate_text(3, token)}", label


def _find_pattern_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) > 7
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "x" * 500, None, 0),
        ("a", None, "b", 1),
        ("a", "", "b", 1),
        ("", "b", "", None),
    ]
    return train_secret_model(
        create_df(spark, [*_generate_findings(3000, 0), *edge_cases], FINDINGS_SCHEMA),
        steps=300,
    )


def test_backpropagation_matches_numerical_gradients():
    network = CharNetwork()
    labels = np.array([0, 1])
    rng = np.random.default_rng(0)
    frames = np.array(
        [next(extract_frames(generate_text(30, seed), 40, 70)) for seed in (0, 1)]
    )
    base_weights = {
        name: rng.normal(value, 0.01) for name, value in network.weights.items()
    }

    def compute_loss(name, delta):
        network.weights = base_weights | {name: base_weights[name] + delta}
        logits = network.logits(frames)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    network.weights = base_weights
    for name, gradient in network.gradients(frames, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-3)


def test_model_is_accurate_and_calibrated_on_held_out_findings(model):
    findings = list(_generate_findings(1000, 1))
    labels = np.array([label for *_, label in findings])
    candidates = [
        (left + key + right, len(left), len(left + key))
        for left, key, right, _ in findings
    ]
    probabilities = model.chances(candidates)
    assert (probabilities[labels == 1] >= model.threshold).mean() >= 0.98
    assert (probabilities[labels == 0] >= model.threshold).mean() <= 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_model_adds_spans_and_preserves_pattern_matches(spark, model):
    key = "7aB3dE5gH7jK9mN1pQ3sT5vW7"
    filler = f" {generate_text(4, 0)} "
    text = f"{generate_text(50_000, 1)} Bearer {key}{filler}checksum {key}{filler}token={'1' * 40}{filler}"
    secrets_df = find_secrets(create_df(spark, [(1, text)]), model)
    kinds, redacted = secrets_df.select(
        "secrets.kind", redact_secrets(col("text"), col("secrets"))
    ).first()
    assert kinds == ["learned", "assign", "hex"]
    assert (
        redacted
        == f"{generate_text(50_000, 1)} Bearer [SECRET]{filler}checksum {key}{filler}[SECRET]{filler}"
    )


def test_pattern_spans_and_digest_match_reference_regexes(spark):
    rng = Random(0)
    fragments = """Token= PASSWD": api_key=' apikey: toKen= ſecret= AKIA AKIA ZZZZ9999 abc 1234
        0123456789abcdef 0123456789abcdef 𝔘 é ; =""".split() + [
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 60)) for length in range(600)]
    report_df = secret_report(
        create_df(spark, enumerate([*texts, None])),
        create_df(spark, [], FINDINGS_SCHEMA),
    )
    for text, row in zip([*texts, ""], rows_of(report_df), strict=True):
        _, *counts, digest, spans, learned_count = row
        expected = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in _find_pattern_spans(text)
        )
        assert (spans, digest, learned_count) == (
            expected,
            hashlib.sha256(spans.encode()).hexdigest(),
            0,
        )
        assert counts == [expected.count(kind) for kind in ("assign", "access", "hex")]


def test_initial_candidate_labels_come_from_pattern_matches(spark):
    docs_df = create_df(
        spark, [(1, "call 0123-456-789. secret: abcDEF12345 extraordinarily")]
    )
    assert rows_of(label_candidates(docs_df), "value", "label") == [
        ("0123-456-789", 0),
        ("abcDEF12345", 1),
    ]


def test_values_of_eight_or_more_characters_after_credential_keywords_are_candidates(
    spark,
):
    # These passwords are fake.
    cases = {
        "pwd=hunter22": ["hunter22"],
        "pwd=hunter2": [],
        "--password correcthorsebatterystaple": ["correcthorsebatterystaple"],
        "pwd=S3cr3t!Pa55#w0rd": ["S3cr3t!Pa55#w0rd"],
        'My PASSWORD is\t"größeres", really': ["größeres"],
        "query: a=1&pwd=openopen&b=2": ["a=1&pwd=openopen&b=2", "openopen"],
    }
    candidates = label_candidates(create_df(spark, enumerate(cases))).collect()
    assert sorted(row.value for row in candidates) == sorted(sum(cases.values(), []))


def test_secrets_missed_by_candidate_extraction_reduce_recall(spark):
    # Fake secrets with no preceding credential keyword and no key-like format.
    non_candidates = [
        (f"{generate_text(5, seed)} ", "open sesame", "", 1) for seed in range(300)
    ]
    findings = [*_generate_findings(600, 2), *non_candidates]
    trained_model = train_secret_model(
        create_df(spark, findings, FINDINGS_SCHEMA), steps=300
    )
    texts = ["".join(parts) for *parts, label in findings if label]
    detected_df = find_secrets(create_df(spark, enumerate(texts)), trained_model).where(
        size("secrets") > 0
    )
    assert trained_model.recall == pytest.approx(
        detected_df.count() / len(texts), abs=0.1
    )
    assert trained_model.recall < 0.7 and trained_model.threshold > 0


def test_handles_edge_case_rows_oversized_candidate_and_empty_input(spark, model):
    assert rows_of(
        find_secrets(create_edge_case_documents(spark), model), "secrets"
    ) == [([],)] * len(EDGE_CASE_ROWS)
    oversized_df = find_secrets(create_df(spark, [(1, "1" * 300_000)]), model).select(
        inline("secrets")
    )
    assert rows_of(oversized_df) == [("hex", 0, 300_000, None)]
    assert find_secrets(create_df(spark, []), model).count() == 0
