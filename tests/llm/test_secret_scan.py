"""Test secret scanning against a Python regex reference. All credentials are fake."""

import base64
import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from stratafold.llm.markov import ALPHABET, RandomnessModel, generate_training_samples
from stratafold.llm.queries import secret_scan
from stratafold.llm.secret_scan import RANDOM_KIND, SecretScanner
from stratafold.sources.tables import read_input
from tests.llm import brute_force, made_up

HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "TEST" * 4

EDGE_CASE_TEXTS = [
    f'😀 é TOKEN" = "{HEX_TOKEN}" and\n{AWS_ACCESS_KEY}x',
    "token=token: hidden1 PassWd:12345 api_key = '123456' apikey=a.b/c+d=",
    f"{HEX_TOKEN[:23]} {AWS_ACCESS_KEY[:19]} ſecret=abcdefgh",
    f"{HEX_TOKEN}﻿ secret={HEX_TOKEN}.{HEX_TOKEN}{AWS_ACCESS_KEY}",
    f"é{HEX_TOKEN} " * 700,
]


@pytest.fixture(scope="module")
def scanner(spark, tiny_dir):
    docs = read_input(spark, tiny_dir, "documents")
    return SecretScanner(
        RandomnessModel.fit(generate_training_samples(docs.filter("doc_id < 100")))
    )


def test_query_matches_patterns_without_udfs_or_shuffle(spark, small_dir, plan_of):
    texts = dict(
        read_input(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result_df = secret_scan(spark, small_dir)
    plan = plan_of(result_df)
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = brute_force.find_secrets_by_pattern(
            texts[row.doc_id], whole_matches=True
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        "😀 Token = 'hidden1' passwd=12345",
        f"secret={HEX_TOKEN} {AWS_ACCESS_KEY}",
        None,
    ]
    made_up.documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_scan(spark, str(tmp_path)).collect())
    spans = ["assign:2:18", "assign:0:39,hex:7:39,access:40:60", ""]
    assert [row.spans for row in rows] == spans
    assert [row[1:4] for row in rows] == [(1, 0, 0), (1, 1, 1), (0, 0, 0)]
    assert [r.base_sha256 for r in rows] == [
        hashlib.sha256(s.encode()).hexdigest() for s in spans
    ]


def test_edge_case_rows_and_overlapping_matches(spark, scanner, odd_docs):
    edge_case_df = made_up.documents(spark, list(enumerate(EDGE_CASE_TEXTS, 100)))
    docs = odd_docs.union(made_up.with_clashing_columns(edge_case_df))
    rows = scanner.scan(docs).collect()
    assert len(rows) == docs.count() and made_up.preserves_clashing_columns(rows)
    for row in rows:
        matches = [
            tuple(secret) for secret in row.secrets if secret.kind != RANDOM_KIND
        ]
        assert matches == brute_force.find_secrets_by_pattern(row.text)

    masked = {row.doc_id: row.text for row in scanner.mask(docs, "#").collect()}
    assert masked == dict(made_up.make_edge_case_rows()) | {
        100: '😀 é TOKEN" = "#" and\n#x',
        101: "token=token: hidden1 PassWd:12345 api_key = '#' apikey=#",
        102: f"# {AWS_ACCESS_KEY[:19]} ſecret=abcdefgh",
        103: "#﻿ secret=#",
        104: "é# " * 700,
    }


def test_detects_unseen_keys_and_ignores_unseen_identifiers(spark, scanner, tiny_texts):
    rng = random.Random(5)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(20)).decode() for encode in encoders for _ in range(100)
    ]
    held_out_words = (
        word for i, text in tiny_texts.items() if i >= 100 for word in text.split()
    )
    words = sorted(
        {word for word in held_out_words if word.isascii() and word.isalpha()}
    )
    phrases = [rng.sample(words, 5) for _ in range(200)]
    identifiers = [
        name
        for phrase in phrases
        for name in ("_".join(phrase), "".join(map(str.title, phrase)))
    ]
    docs = made_up.documents(
        spark, [(i, f"see {s}, ok") for i, s in enumerate(keys + identifiers)]
    )

    detected = dict(scanner.scan(docs).select("doc_id", F.explode("secrets")).collect())
    assert (
        sum(
            detected.get(i) == (RANDOM_KIND, 4, 4 + len(key))
            for i, key in enumerate(keys)
        )
        >= 396
    )
    assert sum(i >= len(keys) for i in detected) <= 4


def test_log_likelihood_ratio_matches_markov_transition_counts(spark):
    rows = [
        ("ab", True),
        ("aa", False),
        ("a", False),
        (None, True),
        ("b", None),
        ("", True),
    ]
    model = RandomnessModel.fit(
        made_up.table(spark, rows, "sample string, is_random boolean"), 1
    )
    n_states = len(ALPHABET) + 1
    p_random = (2 / (1 + n_states)) ** 2
    p_ordinary = 3 / (2 + n_states) / (1 + n_states)
    (actual,) = spark.range(1).select(model.log_likelihood_ratio(F.lit("ab"))).first()
    assert actual == pytest.approx(math.log(p_random / p_ordinary), abs=1e-3)


def test_empty_input(no_docs):
    model = RandomnessModel.fit(generate_training_samples(no_docs))
    assert (
        set(model.log_ratios) == {0}
        and SecretScanner(model).scan(no_docs).collect() == []
    )
