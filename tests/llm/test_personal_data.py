"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tallyworks.llm import identifiers, literals, personal_data, queries
from tallyworks.sources.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def build_phone_corpus():
    """Build a corpus where seeds yield `call me on _`, whose local numbers yield `my cell is _` and one more match."""
    texts = [f"Please call me on +1 202 555 01{i:02}" for i in range(30)]
    texts += [
        f"{prefix} 555-01{i:02}"
        for i in range(8)
        for prefix in ("Just call me on", "My cell is")
    ]
    texts += [f"Order 77-100{i} shipped" for i in range(8)]
    texts += ["Forwarded to sam@example.org today"] * 9 + [
        "Forwarded to room-101 today"
    ]
    return [
        *enumerate(texts, 100),
        (200, "😀 My cell is (999) 0123"),
        (201, "Unrelated words, 555-0100, more words"),
    ]


def test_recognisers_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a.@-+ ()é019",
        "255",
        "256",
        "0007",
        "1.2",
        "b.c",
        "@x.y",
        "4111 1111 1111 1111",
        "+1 202",
        "555",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert identifiers.find_recognised_spans(text) == reference_pii_spans(
            text
        ), text
        seen_kinds.update(kind for kind, _, _ in reference_pii_spans(text))
    assert seen_kinds == set(PII_PATTERNS)


def test_very_long_runs_take_linear_time():
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000 + ".1.1.1",
        "1 " * 250_000 + "1x",
        "+1" + "(" * 500_000,
    ):
        assert identifiers.find_recognised_spans(text) == []
        assert len(list(identifiers.find_candidate_spans(text, []))) < 10_000


def test_sample_data_seeds_match_brute_force(spark, medium_dir):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer('token = "([0-9a-f]+)"', row["text"], re.I)
        ]
        all_spans = format_spans(sorted(spans + secrets, key=lambda span: span[1]))
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(format_spans(spans).encode()).hexdigest(),
                all_spans,
            )
        )
    assert any("secret" in row[-1] for row in expected)
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, medium_dir)
    ) == sorted(expected)


def test_patterns_discover_unseen_identifiers_over_two_passes(spark):
    result_rows = personal_data.find(
        create_edge_case_documents_df(spark, build_phone_corpus())
    ).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS) + len(build_phone_corpus())
    texts = dict(build_phone_corpus())
    discovered = {
        (row.doc_id, span.kind, texts[row.doc_id][span.start : span.end])
        for row in result_rows
        for span in row.spans
        if span.kind not in personal_data.SEED_KINDS
    }
    local_numbers = {(130 + i, "phone_like", f"555-01{i // 2:02}") for i in range(16)}
    assert discovered == local_numbers | {
        (200, "phone_like", "(999) 0123"),
        (201, "phone_like", "555-0100"),
    }


def test_quoted_secrets_seed_redaction_of_unquoted_secrets_but_not_other_hashes(spark):
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(12)]
    benign_texts = [f'commit = "{keys[10]}"', 'token = "put-your-own-token-in-here"']
    texts = [
        *(f'token = "{key}"' for key in keys[:9]),
        f'{{"API_KEY": "{keys[9]}"}}',
        f"Token {keys[11]}",
        *benign_texts,
    ]
    redacted_texts = [
        text
        for _, text in collect_sorted_rows(
            personal_data.redact(create_documents_df(spark, enumerate(texts)))
        )
    ]
    assert redacted_texts == ['token = "[SECRET]"'] * 9 + [
        '{"API_KEY": "[SECRET]"}',
        "Token [SECRET_LIKE]",
        *benign_texts,
    ]


def test_user_supplied_entities_seed_custom_kind(spark):
    entity_rows = [("patient", f"px-{i:05}") for i in range(9)]
    entity_rows += [
        entity_rows[0],
        ("visitor", "PX-00001"),
        (None, "77-1000"),
        ("patient", None),
    ]
    texts = [*(f"Admitted as PX-{i:05}" for i in range(10)), "Order 77-1000"]
    entities_df = spark.createDataFrame(
        entity_rows, "kind string, text string"
    ).coalesce(1)
    redacted_df = personal_data.redact(
        create_documents_df(spark, enumerate(texts)), entities=entities_df
    )
    expected = ["Admitted as [PATIENT]"] * 9 + [
        "Admitted as [PATIENT_LIKE]",
        "Order 77-1000",
    ]
    assert [text for _, text in collect_sorted_rows(redacted_df)] == expected


def test_single_pass_learns_only_seed_patterns(spark):
    patterns_df = personal_data.learn_patterns(
        create_documents_df(spark, build_phone_corpus()),
        personal_data.BootstrapConfig(passes=1),
    )
    assert collect_sorted_rows(patterns_df) == [("call me on _", "phone", 0.75, 30)]


def test_dates_and_generic_patterns_do_not_cause_phone_false_positives(spark):
    benign_texts = [
        "We met on 2015-03-02",
        "Report dated 2015-03-02",
        "Do call me on 02.03.2015",
        "It runs on 1234567",
    ]
    redacted_df = personal_data.redact(
        create_documents_df(spark, [*enumerate(benign_texts), *build_phone_corpus()])
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)[:4]] == benign_texts
    assert (
        dict(collect_sorted_rows(redacted_df))[201]
        == "Unrelated words, [PHONE_LIKE], more words"
    )


def test_redacts_all_occurrences_of_seeds_and_entities(spark):
    key = "bf8b/4530+d8d2.46dd74ac53a1=="
    entities = ["Johnson", "a12", "Mary  Ann O'Neil", "王小明", " "]
    expected_by_text = {
        f'token = "{key}" then send {key} along': 'token = "[SECRET]" then send [SECRET] along',
        f"https://example.org/?key={key.upper()}&x=1": "https://example.org/?key=[SECRET]&x=1",
        "card 4111 1111 1111 1111": "card [CARD]",
        "4111 1111 1111 1111 12 25 glued": "[CARD_LIKE] 12 25 glued",
        "JOHNSON, not Johnsons, has a12 and a123": "[NAME], not Johnsons, has [NAME] and a123",
        "mary ann\no'neil说王小明来了": "[NAME]说[NAME]来了",
    }
    entities_df = spark.createDataFrame(
        [("name", text) for text in entities], "kind string, text string"
    ).coalesce(1)
    docs_df = create_documents_df(spark, enumerate(expected_by_text))
    assert [
        text
        for _, text in collect_sorted_rows(
            personal_data.redact(docs_df, entities=entities_df)
        )
    ] == list(expected_by_text.values())
    assert [text for _, text in collect_sorted_rows(personal_data.redact(docs_df))][
        :4
    ] == list(expected_by_text.values())[:4]


def test_candidate_mentions_match_regex_search(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abÉé1 .-", k=rng.randint(0, 40))) for _ in range(300)]
    strings = ["a", "ab", "é1", "a b", "a.", ".-", "- a", "b-a.1"]
    prefix_hashes = literals.compute_prefix_hashes(pa.array(strings))
    prefix_filter = literals.build_prefix_filter(
        materialize(spark.createDataFrame(pa.table({"stages": prefix_hashes})))
    )
    expected = []
    for string, hashes in zip(strings, prefix_hashes.to_pylist()):
        left_boundary, right_boundary = (
            r"\b" * string[index].isalnum() for index in (0, -1)
        )
        pattern = f"(?i)(?=({left_boundary}{' +'.join(map(re.escape, string.split()))}{right_boundary}))"
        expected += [
            [i, *match.span(1), hashes[-1]]
            for i, text in enumerate(texts)
            for match in re.finditer(pattern, text)
        ]
    assert literals.find_candidate_mentions(
        pa.array(texts), prefix_filter, 5
    ).tolist() == sorted(expected)


def reference_bootstrap(texts, passes):
    """Return the accepted patterns and discovered instances, each with its kind and confidence."""
    seeds, edges = {}, defaultdict(lambda: defaultdict(set))
    for text in texts:
        recognised = identifiers.find_recognised_spans(text)
        seeds |= {text[span.start : span.end]: (1.0, span.kind) for span in recognised}
        for span in (*recognised, *identifiers.find_candidate_spans(text, recognised)):
            for pattern, anchor, outer_context in identifiers.extract_contexts(
                text, span
            ):
                edges[pattern, anchor][text[span.start : span.end]].add(outer_context)
    shapes, discovered = {
        (kind, identifiers.shape_of(seed)) for seed, (_, kind) in seeds.items()
    }, {}
    for _ in range(passes):
        known, accepted_patterns, error_probs = (
            discovered | seeds,
            [],
            defaultdict(dict),
        )
        for (pattern, anchor), instances in edges.items():
            for kind in ("phone", "email"):
                positives = [
                    instance
                    for instance in instances
                    if known.get(instance, (0, None))[1] == kind
                ]
                confidence = sum(known[instance][0] for instance in positives) / (
                    len(instances) + 2
                )
                outer_context = set().union(
                    *(instances[instance] for instance in positives)
                )
                if (
                    confidence >= 0.6
                    and len(positives) >= 3
                    and ("" in outer_context or len(outer_context) > 1)
                ):
                    accepted_patterns.append(
                        (pattern, kind, confidence, len(positives))
                    )
                    for instance in (
                        candidate
                        for candidate in instances
                        if (kind, identifiers.shape_of(candidate)) in shapes
                    ):
                        error_probs[instance, kind][anchor] = min(
                            error_probs[instance, kind].get(anchor, 1), 1 - confidence
                        )
        scored = sorted(
            (0.95 * (1 - math.prod(probs.values())), kind, instance)
            for (instance, kind), probs in error_probs.items()
        )
        discovered = {
            instance: (confidence, kind)
            for confidence, kind, instance in scored
            if instance not in seeds
        }
    return accepted_patterns, [
        (xxhash.xxh3_128_digest(instance.encode()), kind, score)
        for instance, (score, kind) in discovered.items()
    ]


def test_graph_scores_match_reference_bootstrap(spark, as_if_large):
    rng = random.Random(0)
    texts = [text for _, text in build_phone_corpus()]
    for i in range(400):
        phone = rng.choice(
            [f"+1 202 555 {i:04}"] * 5 + [f"555-{i % 30:04}", "2015-03-02", f"ab-{i}x"]
        )
        email = rng.choice([f"user{i}@example.org"] * 4 + [f"user{i % 9}@home"])
        phrases = [
            f"so ring {phone}",
            f"or ring {phone}",
            f"{phone} is mine",
            f"fax {phone} now",
            f"write to {email}",
        ]
        texts.append(rng.choice(phrases))
    docs_df = create_documents_df(spark, enumerate(texts))
    config = personal_data.BootstrapConfig(passes=2)
    learned_dfs = personal_data.learn_patterns(
        docs_df, config
    ), personal_data.learn_instances(docs_df, config)
    for actual_df, expected in zip(learned_dfs, reference_bootstrap(texts, 2)):
        assert len(expected) > 6
        assert collect_sorted_rows(actual_df) == [
            (*row[:2], pytest.approx(row[2]), *row[3:]) for row in sorted(expected)
        ]


def test_redaction_changes_only_pii_spans(spark):
    overlapping_row = (
        300,
        "To 10.0.0.1@example.org or 192.0.2.7, card 4111-1111-1111-1111, not 4111-1111-1111-1112.",
    )
    docs_df = create_edge_case_documents_df(
        spark, [*build_phone_corpus(), overlapping_row]
    )
    redacted_df = personal_data.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    rows = collect_sorted_rows(redacted_df, "doc_id", "text")
    assert rows[: len(EDGE_CASE_ROWS)] == sort_rows(EDGE_CASE_ROWS)
    assert dict(rows)[200] == "😀 My cell is [PHONE_LIKE]"
    assert (
        dict(rows)[300] == "To [EMAIL] or [IP], card [CARD], not 4111-1111-1111-1112."
    )


def test_handles_empty_input(spark):
    assert personal_data.find(create_documents_df(spark, [])).isEmpty()
