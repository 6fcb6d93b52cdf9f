import hashlib
import itertools
import re
import time

import numpy as np

from tessella.llm.personal_data import Potentials, find_personal_data, formatted_spans, inferred_spans, pass_messages, passes_luhn

# Invented addresses and numbers, for the test only.
TEXTS = [
    None, "", "no data", "a@b.c@d.e x.y@z-1.com, @q.w a@b é🎉q@w.e", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004 1.2.3",
    "card 4041894974608795 or 4041 8949 7460 8795, not 4041894974608796", "+1 (988) 555-2485 and +123 and +4", "+" * 500 + " +49 30 1234567",
    "a" * 60_000 + "@b.c " + "7" * 60_000,
] + [f"call +1 ({100 + i}) 555-{1000 + i} or 10.0.0.{i}" for i in range(60)] + ["call +1 (988) 555-2485 now, again (988) 555-2485"]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, holds in kinds
                    for m in re.finditer(pattern, text or "") if holds(m[0]))


def test_check_digits():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


def test_messages_give_exact_chances_on_a_tree():
    draw = np.random.default_rng(0)
    own, pairs = draw.standard_normal((4, 3)), np.array([[0, 1], [1, 2], [1, 3]])
    affinity = draw.standard_normal((3, 3))
    affinity = affinity + affinity.T
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(own[i, label] for i, label in enumerate(labels)) + sum(affinity[labels[a], labels[b]] for a, b in pairs))
        exact[range(4), labels] += weight
    got = pass_messages(own, [(pairs, affinity)], settled=1e-9)
    assert np.allclose(got, exact / exact.sum(axis=1, keepdims=True), atol=1e-6)


def test_spans_by_format_and_by_inference(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "x@y.z", "")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert {r.doc_id: r.base_sha256 for r in got} == {i: hashlib.sha256(plain_spans(t).encode()).hexdigest() for i, t, _ in rows}
    last = next(r for r in got if r.doc_id == len(TEXTS) - 1)
    assert last.n_phone == 1 and last.spans == "phone:5:22,phone:34:48"  # the repeated number lacks its country code
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_evidence_reaches_every_repeat_of_many_numbers():
    draw = np.random.default_rng(1)
    shares = np.array([0.9, 0.03, 0.03, 0.03, 0.005])
    potentials = Potentials({}, np.zeros((5, 5)), np.where(np.eye(5), -np.log(shares), -4.0))
    # A made-up number: once with a plus sign, then without.
    text = "+495550123456" + " and 495550123456" * 40
    assert len([s for s in inferred_spans(text, formatted_spans(text), potentials) if s.kind == 3]) == 40
    numbers = " ".join(map(str, draw.integers(0, 5000, 300_000)))
    started = time.process_time()
    inferred_spans(numbers, formatted_spans(numbers), potentials)
    assert time.process_time() - started < 60
