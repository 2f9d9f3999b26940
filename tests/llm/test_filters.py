import re
from collections import Counter

from vitrina.llm.language import identify_languages
from vitrina.llm.quality import score_quality
from vitrina.llm.quality_rules import apply_rules
from tests.llm.helpers import by_id, docs, prose


def test_languages_from_rank_profiles(spark):
    alphabets = {"aa": "etaoinsh", "bb": "zyxwvqjk"}
    rows = [(i, prose(i, 60, alphabets[name]), name) for i in range(120) for name in [("aa", "bb")[i % 2]]]
    rows += [(500, None, "aa"), (501, "12 !?", "bb"), (502, "", None), (503, prose(9, 30, "etaoinsh").upper(), None)]
    found = by_id(identify_languages(docs(spark, rows)))
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] and 0.5 < found[i].score <= 1 for i in range(120))
    assert [found[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "aa"]
    assert any(row.held_out for row in found.values())


def test_no_language_to_learn(spark):
    assert by_id(identify_languages(docs(spark, [(1, "text")])))[1].lang_pred == "und"
    assert identify_languages(docs(spark, [])).count() == 0


def test_quality_on_held_out_rows(spark):
    # Made-up junk: every word carries symbols.
    rows = [(i, prose(i, 120) if i % 2 else prose(i, 120).replace(" ", "$$$ ")) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(3, 1), (None, 0)], "doc_id bigint, quality int")
    found = by_id(score_quality(docs(spark, rows), labels))
    held_out = [i for i in range(400) if found[i].held_out]
    assert len(held_out) > 80 and sum(found[i].predicted == i % 2 for i in held_out) > 0.95 * len(held_out)
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert by_id(score_quality(docs(spark, [(1, "a")]), labels))[1].score == 0.5


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_count_like_plain_python(spark):
    passage = prose(5, 11)
    texts = [None, "", " \n\t", "one", f"{passage} mid {passage}", "a " * 40, f"{passage}\n{passage}\n \n{passage}", "é𝒳 # <b> \r\n x\x0by",
             prose(6, 200), "\n".join(["same line"] * 9), "a b c d e f g h"]
    found = by_id(apply_rules(docs(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_rules(text), text
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.kept and row.base_failed)
