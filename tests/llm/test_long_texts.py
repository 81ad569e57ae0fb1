"""Texts that could exhaust a matcher; all personal data and notices are made up for the test."""

import time

import pytest

from moodlens.llm import licenses, pseudonyms

CARD = "4111 1111 1111 1111"


def _hidden(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r.text, r.n_private) for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]


def test_long_hosts_and_many_addresses(spark):
    hosts = ["a@" + "b." * 50_000, "a@" + "b." * 50_000 + "org", "a@" + "b" * 100_000, " ".join(f"u{k}@mail{k}.org" for k in range(20_000))]
    assert [n for _, n in _hidden(spark, hosts)] == [0, 1, 0, 20_000]


def test_forms_of_hosts(spark):
    texts = ["x@a.org.", "x@a.b-c.org1", "x@.org", "x@a..org", "x@a.org..b.org", "x@a.b", "x@org"]
    mail = "p{}@pseudonym.invalid"
    got = [text if n == 0 else text[17:] for text, n in _hidden(spark, texts)]
    assert got == [mail[3:] + ".", mail[3:] + "1", "x@.org", "x@a..org", mail[3:] + "..b.org", "x@a.b", "x@org"]


def test_cards_at_every_place_of_a_long_row(spark):
    rows = [" ".join(["1234"] * k + [CARD] + ["1234"] * (46 - k)) for k in range(47)] + [" ".join(["1234"] * 20_000 + [CARD])]
    for text, n in _hidden(spark, rows):
        assert n == 1 and CARD not in text


def test_many_notices_take_no_longer_each():
    known = [licenses.notice(label, text) for label, texts in licenses.NOTICES.items() for text in texts]
    start = time.process_time()
    found = licenses.scan(b"All rights reserved. " * 50_000, licenses.PHRASES, known)
    assert time.process_time() - start < 20
    assert [n["word"] for n in found["notices"]] == [p["word"] for p in found["phrases"]] == list(range(0, 150_000, 3))


@pytest.mark.parametrize("text, expected", [(b"", 0), (b"all rights reserved", 1), (b"all rights reservd all rights reserved", 2)])
def test_notices_that_touch(text, expected):
    known = [licenses.notice("reserved", "all rights reserved")]
    assert len(licenses.scan(text, {}, known)["notices"]) == expected
