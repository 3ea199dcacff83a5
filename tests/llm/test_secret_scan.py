"""Test secret detection and redaction. All credentials here are fake and grant no access."""

import random
import string

import pytest

from reelkin.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    label_samples,
    redact_secrets,
)
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, get_physical_plan, rows

FAKE_SECRET_KEY = "q7ZxK2mPv9Lw4RtB8nYc3JdH"
IDENTIFIERS = """
    getUserAccountBalanceById MAX_CONNECTION_RETRY_COUNT internationalization_helper
    src/main/resources/application Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactory
    quarterly-report-final-2024 XXXXXXXXXXXXXXXXXXXXXXXXXXXX ----------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 20, lang) for n in range(150) for lang in ("xa", "xb")),
    ]
    return fit_secret_model(
        label_samples(
            add_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        )
    )


def detect_spans(spark, model, texts: list) -> list[list[str]]:
    secrets_df = find_secrets(
        add_conflicting_columns(make_documents_df(spark, enumerate(texts))), model
    )
    assert not any(
        node in get_physical_plan(secrets_df)
        for node in ("Python", "Pandas", "InArrow")
    )
    secret_rows = rows(secrets_df, "doc_id", "secrets")
    return [
        ["{kind}:{start}:{end}".format(**span) for span in spans]
        for _, spans in secret_rows
    ]


def test_known_pattern_spans_match_stdlib_regex(spark, model):
    fragments = [
        "token",
        "Api_Key",
        "SECRET",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é🌙",
        "AKIA",
    ]
    fragments += ["ABCDEF", "0123456789abcdef", "abcdefg", "x.y", "token="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghij",
        f"é {'ab' * 16} " * 5000,
        "AKIA" + "7" * 12,
    ]
    actual = [
        [span for span in spans if not span.startswith("random")]
        for spans in detect_spans(spark, model, texts)
    ]
    assert actual == list(map(brute_force.known_secrets, texts))


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng, digits = random.Random(1), string.digits
    alphabets = (
        string.ascii_letters + digits,
        string.ascii_uppercase + digits,
        "ABCDEF" + digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = detect_spans(spark, model, [f"é {token}." for token in IDENTIFIERS + keys])
    assert not any(actual[: len(IDENTIFIERS)])
    assert actual.count(["random:2:34"]) >= 0.97 * len(keys)


def test_markov_chains_follow_training_labels_and_require_both_classes(spark):
    def fit_model(*samples):
        return fit_secret_model(
            make_df(spark, samples, "value string, is_secret boolean")
        )

    inverted_model = fit_model(
        (FAKE_SECRET_KEY, False),
        (IDENTIFIERS[0], True),
        (None, True),
        ("a", None),
        ("é", True),
    )
    assert detect_spans(spark, inverted_model, [FAKE_SECRET_KEY, IDENTIFIERS[0]]) == [
        [],
        ["random:0:25"],
    ]
    assert detect_spans(
        spark, fit_model((FAKE_SECRET_KEY, True)), [FAKE_SECRET_KEY]
    ) == [[]]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark, model):
    texts = [
        f"é token={'0a' * 20} and {FAKE_SECRET_KEY}\n🌙",
        FAKE_SECRET_KEY,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, 2 * list(enumerate(texts)))
    )
    redacted_df = redact_secrets(docs_df, model, marker="#")
    assert redacted_df.columns == docs_df.columns
    expected = sorted(2 * list(enumerate(["é # and #\n🌙", "#", *EDGE_CASE_TEXTS])))
    assert rows(redacted_df, "doc_id", "text") == expected
