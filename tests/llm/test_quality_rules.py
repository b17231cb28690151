import re
from collections import Counter

from canvass.llm.quality_rules import apply_quality_rules
from tests.llm.texts import documents, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_and_verdicts(spark):
    good = prose(1, 120) + "\n" + prose(2, 60)
    menu = "\n".join(" | ".join(prose(i, 12).split()) for i in range(10))
    notices = "\n".join(["All rights reserved. Read our cookie policy, please."] * 4)
    texts = {
        good: True, prose(3, 5000): True, good + "\n" + notices: True, "\n\n" + good + "\x0b\r": True,
        prose(4, 49): False, menu: False, "same words again " * 40: False, None: False, "": False,
        "\t \n": False, "\n".join(f"{w}%%% {w}### " * 4 for w in prose(5, 60).split()): False,
        "É 🙂 " + good: True}
    got = apply_quality_rules(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in got] == [measures(t) for t in texts]
    assert [r.kept for r in got] == list(texts.values())
    assert notices.split("\n")[0] not in got[2].cleaned_text and got[0].cleaned_text == good


def test_a_notice_does_not_take_the_text_around_it(spark):
    before, after = prose(7, 900) + ".", prose(8, 900) + "."
    endless = f"{prose(9, 900)} click here {prose(10, 900)}".replace(".", "")
    texts = [f"{before} Click here to read our privacy policy. {after}", endless,
             f"{before}\n(c) Example Ltd. All rights reserved."]
    got = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.cleaned_text for r in got] == [f"{before} {after}", texts[1], before]
    assert all(r.kept and r.lost < 0.01 for r in got)


def test_no_rows(spark):
    assert apply_quality_rules(documents(spark, ["x"]).limit(0)).count() == 0
