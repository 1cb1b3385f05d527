"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pyarrow.compute as pc
import pytest

from matchlake.llm import queries
from matchlake.llm.pii.candidates import PREFILTER_PATTERN, find_candidates
from matchlake.llm.pii.detector import PiiDetector
from matchlake.llm.pii.examples import example, generate_synthetic_examples
from matchlake.llm.pii.patterns import find_plain_spans
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text


def reference_pii_spans(text: str) -> list[tuple]:
    def digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(number: list[int]) -> bool:
        return (
            sum(number[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in number[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, check) in rules.items()
        for m in re.finditer(regex, text)
        if check(m[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return queries.pii_detector(spark)


def test_plain_spans_match_reference_implementation():
    rng, kinds = Random(1), set()
    fragments = [
        *"a_@@..-+ (é1",
        "b.c",
        "00",
        "255.",
        "256",
        "4111",
        "1111 ",
        "+49 ",
        "1.2",
        "@x.y",
    ]
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                fragments,
                weights=[rng.random() ** 3 for _ in fragments],
                k=rng.randrange(25),
            )
        )
        assert (spans := find_plain_spans(text)) == reference_pii_spans(text), text
        kinds |= {span.kind for span in spans}
    assert len(kinds) == 4


@pytest.mark.parametrize("unit", ["a", "1", "@", "a@", "+", "a.", ":", " at "])
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    text = f"{unit * 200_000}; ann@example.org"
    assert find_plain_spans(text)[0] == ("email", len(text) - 15, len(text))
    assert sum(1 for _ in find_candidates(text)) < 10


def test_candidates_include_every_ground_truth_span():
    candidate_count = true_span_count = 0
    for seed in range(3000):
        text, spans = example(Random(seed))
        candidates = set(find_candidates(text))
        assert candidates >= set(spans), text
        assert not spans or re.search(PREFILTER_PATTERN, text), text
        candidate_count = candidate_count + len(candidates)
        true_span_count = true_span_count + len(spans)
    assert candidate_count > 2 * true_span_count


def test_prefilter_matches_every_text_with_a_span_or_candidate():
    rng = Random(3)
    fragments = [
        " at ",
        " AT ",
        "(At)",
        " [dot] ",
        "(dot)",
        "[.]",
        " DOT ",
        "ann",
        "fe",
        "é",
        "東",
        "٣",
        *".-_: \n@1",
    ]
    texts = [
        f"ann at {host}{dot}org"
        for host in ("example", "exämple")
        for dot in (" [dot] ", "(dot)", "[.]", ".")
    ]
    assert all(any(find_candidates(text)) for text in texts)
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(50_000)
    ]
    matches = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    assert [
        text
        for text, matched in zip(texts, matches)
        if not matched and [*find_candidates(text), *find_plain_spans(text)]
    ] == []
    assert not pc.match_substring_regex(
        "We met at noon. It rained.", PREFILTER_PATTERN
    ).as_py()


def test_unrelated_digit_does_not_affect_email_detection(spark, detector):
    texts = [
        f"Write to ann at example{dot}org today" for dot in (" [dot] ", "(dot)", "[.]")
    ]
    texts = [
        f"{text}, and we will answer you as soon as we can{suffix}"
        for suffix in ("", " 7")
        for text in texts
    ]
    detected = [
        row.spans
        for row in sorted(
            detector.find(documents(spark, list(enumerate(texts)))).collect()
        )
    ]
    assert detected[:3] == detected[3:]
    assert all(detected)


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = [example(Random(f"unseen {i}")) for i in range(1500)]
    ground_truth = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    rows = detector.find(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    ).collect()
    plain, predicted = (
        {(r.doc_id, *s[:3]) for r in rows for s in r.spans if s.plain is flag}
        for flag in (True, False)
    )
    assert plain == {
        (doc_id, *span)
        for doc_id, (text, _) in enumerate(examples)
        for span in reference_pii_spans(text)
    }
    assert len(predicted & ground_truth) > 0.95 * len(predicted)
    assert len(predicted & ground_truth) > 0.9 * len(ground_truth - plain)


def test_redacts_obfuscated_pii_and_preserves_similar_non_pii(spark, detector):
    long_text = random_text(Random(2), 100_000)
    redactions = {
        "Write to ann [at] example [dot] org today": "Write to [EMAIL] today",
        "Ask zoë.müller@example.org or 192.0.2.7": "Ask [EMAIL] or [IP]",
        "Ring us on (212) 555-0142, any time": "Ring us on [PHONE], any time",
        "My phone is 2125550142 now": "My phone is [PHONE] now",
        "It came from 192[.]0[.]2[.]44 twice": "It came from [IP] twice",
        "🙂 Paid with 3782 822463 10005 there": "🙂 Paid with [CARD] there",
        f"{long_text} +1 (212) 555-0142": f"{long_text} [PHONE]",
    }
    non_pii = [
        "Your order 2125550142 has left",
        "On 2024-03-15 we sold 1 250 000 units",
        "Read it at example.org now",
    ]
    unchanged = [*EDGE_CASE_ROWS, *enumerate(non_pii, 100)]
    docs = documents(spark, [*enumerate(redactions), *unchanged])
    result_df = detector.redact(docs)
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        [*enumerate(redactions.values()), *unchanged]
    )
    assert detector.find(docs.limit(0)).collect() == []


def test_query_counts_and_hashes_only_plain_spans(
    spark, tmp_path, monkeypatch, detector
):
    monkeypatch.setattr(queries, "pii_detector", lambda _: detector)
    rows = [(1, "10.0.0.1 and a@b.cc, then ann(at)example(dot)org"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(b"email:13:19,ip:0:8").hexdigest(),
            "email:13:19,email:26:48,ip:0:8",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        PiiDetector.fit(generate_synthetic_examples(spark, 0))


def test_reloaded_detector_finds_the_same_spans(spark, detector, tmp_path):
    detector.save(spark, str(tmp_path / "detector"))
    loaded = PiiDetector.load(spark, str(tmp_path / "detector"))
    docs = documents(
        spark, [(doc_id, example(Random(doc_id))[0]) for doc_id in range(200)]
    )
    expected = dict(detector.find(docs).collect())
    assert any(not span.plain for spans in expected.values() for span in spans)
    assert loaded.thresholds == detector.thresholds
    assert dict(loaded.find(docs).collect()) == expected
