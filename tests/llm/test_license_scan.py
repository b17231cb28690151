import pytest

from canvass.llm.license_names import license_phrases, license_texts
from canvass.llm.license_scan import NOTICES, scan_notices
from tests.llm.texts import documents, prose


def test_every_notice_is_found_where_it_stands(spark):
    texts = [f"{prose(i, 30 + i)}\n{notice}. {prose(i + 50, 40)}" for i, notice in enumerate(NOTICES.values())]
    got = scan_notices(documents(spark, texts), NOTICES).collect()
    assert {(r.doc_id, r.notice) for r in got} == set(enumerate(NOTICES))
    for r in got:
        assert texts[r.doc_id][r.begin:r.end] == NOTICES[r.notice] and r.share == 1


def test_odd_texts(spark):
    grant = NOTICES["MIT/grant"].split()
    texts = [None, "", "MIT", prose(1, 5000), " ".join(grant[:20]), "released  UNDER the\nMIT license",
             f"{NOTICES['MIT']} {prose(2, 90)} {NOTICES['MIT']}", " ".join([*grant[:-2], "with", "limits"])]
    got = scan_notices(documents(spark, texts), NOTICES).collect()
    assert sorted((r.doc_id, r.notice) for r in got) == [
        (5, "MIT"), (6, "MIT"), (6, "MIT"), (7, "MIT/grant")]
    assert scan_notices(documents(spark, texts).limit(0), NOTICES).count() == 0
    with pytest.raises(ValueError):
        scan_notices(documents(spark, texts), {"x": "too short"})


def test_usual_wordings_and_whole_texts(spark):
    wordings = {
        "Licensed under the MIT License": {"MIT"}, "SPDX-License-Identifier: ISC": {"ISC"},
        "You may use it under the terms of the GNU Lesser General Public License v2.1": {"LGPL-2.1"},
        "distributed under the AGPLv3": {"AGPL-3.0"}, "available under CC0": {"CC0-1.0"},
        "made available under the Eclipse Public License 2.0": {"EPL-2.0"},
        "shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License": {"CC-BY-SA-3.0/long"},
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "They live under the bridge and have no license": set()}
    bodies = license_texts()
    texts = [f"{prose(i, 40)} {w}. {prose(i + 50, 40)}" for i, w in enumerate(wordings)]
    texts += [f"{prose(i, 40)}\n{body}" for i, body in enumerate(bodies.values())]
    got = scan_notices(documents(spark, texts), NOTICES | bodies, phrases=license_phrases()).collect()
    found = [{r.notice for r in got if r.doc_id == i} for i in range(len(texts))]
    assert found[:len(wordings)] == list(wordings.values())
    assert [{n for n in names if n.endswith("/text")} for names in found[len(wordings):]] == [
        {name} for name in bodies]


def test_a_few_words_alone(spark):
    texts = spark.createDataFrame([(n, " ".join(["word"] * n)) for n in range(1, 20)], "doc_id long, text string")
    for n in (7, 9, 16):
        assert scan_notices(texts.where(f"doc_id = {n}"), NOTICES).count() == 0
