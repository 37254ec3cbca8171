"""Test PII detection: base rules against reference regexes, and extra spans from the tree model.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from staymark.llm import jobs
from staymark.llm.pii import SpanModel, find_personal_data, fit_span_model, redact
from staymark.llm.pii_candidates import CONTEXT_CHARACTERS, KINDS, candidates
from staymark.llm.pii_examples import generate_synthetic_examples
from staymark.llm.tables import read_corpus_table
from tests.llm.support import documents, make_edge_case_docs
from tests.support import assert_same_rows, read_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.fixture(scope="module")
def planted_model(spark, sample_dir):
    return fit_span_model(
        generate_synthetic_examples(spark, docs=read_corpus_table(spark, sample_dir))
    )


def test_base_spans_match_reference_regexes_on_random_text(spark, model):
    fragments = [
        *[
            "a@b.cd",
            "10.0.255.1",
            "256",
            "0" * 25,
            "4111 1111 1111 1111",
            "4111111111111111",
        ],
        *["+1 (234) 555-0100", "+49", "😀", "é", *"@..-- +(a1\n"],
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for i in range(600)
    ]
    for row in find_personal_data(documents(spark, rows), model).collect():
        assert sorted(span[:3] for span in row.pii if span.base) == sorted(
            reference_spans(row.text)
        )


def test_model_redacts_pii_missed_by_base_rules_without_false_positives(spark, model):
    positives = {
        "Ring (415) 555-0134 after six.": "Ring [PHONE] after six.",
        "Her phone: 4155550134, thanks": "Her phone: [PHONE], thanks",
        "Ask jo.doe [at] example [dot] org about it": "Ask [EMAIL] about it",
        "It was 378282246310005 all along": "It was [CARD] all along",
        "é +1 (269) 555-3296 4111111111111111 and": "é [PHONE] [CARD] and",
        "paid with 4665471787434696 43.144.35.254 then": "paid with [CARD] [IP] then",
        "My SSN is 219-09-9999.": "My SSN is [NATIONAL_ID].",
        "Pay DE89 3704 0044 0532 0130 00 today": "Pay [IBAN] today",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from [IP] again",
        "use password=e3b3ed3cc8548923d6 there": "use password=[SECRET] there",
        "😀 a@b.example,10.0.0.1": "😀 [EMAIL],[IP]",
        "+4915112345678@example.com": "[EMAIL]",
    }
    negatives = [
        "Your order 4155550134 has shipped.",
        "Licensed under the Apache License, Version 2.0.",
        "It ran 1914-1918, and on 2021-03-14 at 12:30:05 about 12 500 000 people watched.",
        "See commit 1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae and ISBN 978-3-16-148410-0.",
        "The number 4111111111111112 fails its check.",
    ]
    cases = [*positives.items(), *zip(negatives, negatives, strict=True)]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    redacted = dict(redact(docs, model).select("doc_id", "text").collect())
    assert redacted == {i: expected for i, (_, expected) in enumerate(cases)}


def test_redacts_entire_value_after_context_keyword(spark, planted_model):
    positives = {
        "password=Tr0ub4dor&3xyz": "password=[SECRET]",
        "aws_secret_access_key = kQ3vXb8TzLmWp/R7YHNDE/cUfJsoGEXAMPLEKEY\n": (
            "aws_secret_access_key = [SECRET]\n"
        ),
        "password: correcthorsebattery.": "password: [SECRET].",
        'token = "x7!Kq/2b9" is set': 'token = "[SECRET]" is set',
        "Ring 020 7946 0958": "Ring [PHONE]",
    }
    negatives = [
        "Scores were 100 200 3000",
        "The secret ingredient",
        "That token is invalid.",
    ]
    cases = [*positives.items(), *zip(negatives, negatives, strict=True)]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    redacted = dict(redact(docs, planted_model).select("doc_id", "text").collect())
    assert redacted == {i: expected for i, (_, expected) in enumerate(cases)}


def test_precision_and_recall_per_kind_on_injected_spans(
    spark, planted_model, large_dir
):
    test_df = generate_synthetic_examples(
        spark, 4_000, read_corpus_table(spark, large_dir), seed=100
    )
    rows = find_personal_data(
        test_df.withColumn("pii", test_df.text), planted_model
    ).collect()
    for kind in KINDS:
        expected, detected = (
            {
                (i, *span[:3])
                for i, row in enumerate(rows)
                for span in row[column]
                if span[0] == kind
            }
            for column in ("spans", "pii")
        )
        true_positives = len(detected & expected)
        print(
            f"{kind}: precision {true_positives / len(detected):.3f}, recall {true_positives / len(expected):.3f}"
        )
        assert true_positives > 0.95 * max(len(expected), len(detected))


def test_invalid_match_does_not_suppress_overlapping_valid_match(spark, model):
    cases = [
        ("2019 4111 1111 1111 1111", "2019 [CARD]"),
        ("😀 in 2018 2019 4111-1111-1111-1111 paid", "😀 in 2018 2019 [CARD] paid"),
        ("2019 4111 1111 1111 1112", "2019 4111 1111 1111 1112"),
        ("Pay FY19 DE89 3704 0044 0532 0130 00 today", "Pay FY19 [IBAN] today"),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    redacted = dict(redact(docs, model).select("doc_id", "text").collect())
    assert redacted == {i: expected for i, (_, expected) in enumerate(cases)}


def test_digit_groups_yield_overlapping_card_candidates_with_context(spark):
    digit_groups = " ".join(map(str, range(1000, 1015)))
    text = f"{digit_groups} é😀 card\n{digit_groups}\n😀 end"
    docs = documents(spark, [(1, text)])
    candidate_spans = docs.select(candidates(docs.text)).first()[0]
    cards = [span[1:6] for span in candidate_spans if span.kind == "card"]

    spans = [
        match.span(1) for match in re.finditer("(?=([0-9]{4}( [0-9]{4}){3}))", text)
    ]
    assert len(spans) == 24
    assert cards == [
        (
            start,
            end,
            text[start:end],
            text[:start][-CONTEXT_CHARACTERS:],
            text[end:][:CONTEXT_CHARACTERS],
        )
        for start, end in spans
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    test_df = generate_synthetic_examples(spark, 1_000, seed=100)
    rows = find_personal_data(test_df, model).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    detected = {(i, *span[:3]) for i, row in enumerate(rows) for span in row.pii}
    assert len(detected & expected) > 0.97 * len(expected)
    assert len(detected & expected) > 0.97 * len(detected)


def test_redact_handles_edge_cases_and_long_repetitive_text(spark, model):
    non_pii_rows = [(20, "1" * 50_000), (21, "a" * 200_000 + " @"), (22, "1 " * 3_000)]
    non_pii_rows.append((25, "token: " + "." * 100_000))
    email_rows = [(23, "x@y" + ".z" * 30_000), (24, "é a@b.cd " * 3_000)]
    docs = documents(spark, [*make_edge_case_docs(), *non_pii_rows, *email_rows])
    redacted_df = redact(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        *make_edge_case_docs(),
        *non_pii_rows,
        (23, "[EMAIL]"),
        (24, "é [EMAIL] " * 3_000),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


def test_empty_training_set_falls_back_to_base_rules(spark):
    model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert model == SpanModel("0D", {})
    docs = documents(spark, [(1, "a@b.cd or (415) 555-0134")])
    assert redact(docs, model).first().text == "[EMAIL] or (415) 555-0134"


def test_job_reports_base_spans_without_python_udfs_or_shuffle(
    spark, sample_dir, model, monkeypatch, capsys
):
    monkeypatch.setattr(jobs.pii, "fit_span_model", lambda examples: model)
    report = jobs.personal_data_spans(spark, sample_dir)
    report.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)

    texts = {row[0]: row[1] for row in read_rows(sample_dir, "documents")}
    for row in report.collect():
        spans = reference_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
