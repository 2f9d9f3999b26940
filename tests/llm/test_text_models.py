import math
import re
from collections import Counter, defaultdict

import pytest

from vitrina.llm import perplexity
from vitrina.llm.decontamination import find_leaks
from vitrina.llm.licences import LICENCES, align, find_licences, increasing
from vitrina.llm.perplexity import discounts, score_documents
from vitrina.session import scratch_dir
from tests.llm.helpers import by_id, docs, prose


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


@pytest.mark.parametrize("group_tokens", [perplexity.GROUP_TOKENS, 150])
def test_scores_equal_a_plain_kneser_ney_model(spark, tmp_path, monkeypatch, group_tokens):
    # With small groups, frequent words are divided among them.
    monkeypatch.setattr(perplexity, "GROUP_TOKENS", group_tokens)
    rows = [(i, prose(i % 37, 30 + i % 11, "abcde")) for i in range(150)] + [(900, None), (901, "never seen before"), (902, "")]
    found = by_id(score_documents(docs(spark, rows), str(tmp_path)))
    training = [tokens(text) for i, text in rows if not found[i].held_out]
    words = Counter(word for text in training for word in text)
    triples = Counter(triple for text in training for triple in zip([None, None, *text], [None, *text], text))
    pairs = Counter(triple[1:] for triple in triples)
    second = Counter(b for _, b in pairs)
    total, taken = Counter(), defaultdict(float)
    highest, high, low = (discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]) for counts in (triples, pairs, second))
    for counts, cut in ((triples, highest), (pairs, high)):
        for found_words, n in counts.items():
            total[found_words[:-1]] += n
            taken[found_words[:-1]] += cut[min(n, 3)]
    unseen = sum(low[min(n, 3)] for n in second.values()) / len(pairs) / (len(words) + 1)

    def chance(a, b, c):
        found = (second[c] - low[min(second[c], 3)]) / len(pairs) + unseen
        for context, counts, cut in (((b,), pairs, high), ((a, b), triples, highest)):
            if context in total:
                n = counts[*context, c]
                found = (n - cut[min(n, 3)] + taken[context] * found) / total[context]
        return found

    assert abs(sum(chance(None, None, word) for word in [*words, "unknown"]) - 1) < 1e-9
    size = sum(words.values())
    for i, text in rows:
        text, row = tokens(text), found[i]
        assert row.score == pytest.approx(sum(math.log10(chance(*triple)) for triple in zip([None, None, *text], [None, *text], text)), rel=1e-5)
        assert row.base_score == pytest.approx(sum(math.log10((words[b] + 0.1) / (size + 0.1 * (len(words) + 1))) for b in text))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(b in words for b in text), size)


def test_a_model_takes_few_bytes_a_word(spark, tmp_path):
    rows = [(i, prose(i, 3000)) for i in range(60)]
    score_documents(docs(spark, rows), str(tmp_path)).collect()
    assert sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()) < 20 * 60 * 3000


def test_scores_without_documents(spark):
    assert score_documents(docs(spark, []), scratch_dir(spark, "empty-model")).count() == 0


def test_leaks_also_with_other_values(spark):
    # Made-up benchmark questions.
    asked = "A train with Anna leaves at 10 and covers 300 km until 14 when does the train with Anna stop for water"
    changed = asked.replace("Anna", "Boris").replace("300", "450").replace("10", "11").replace("14", "15")
    mixed = changed.replace("Boris stop", "Clara stop")
    plain = prose(8, 30)
    benchmark = spark.createDataFrame([(1, asked, 0), (2, plain, 0), (2, plain, 0), (3, "too short", 0), (4, None, 0), (None, plain, 0)],
                                      "item_id bigint, text string, doc_id int")
    rows = [(1, f"{prose(1, 50)}. {asked} {prose(2, 9)}"), (2, f"Intro. {changed}"), (3, f"Intro. {mixed}"), (4, plain.upper()),
            (5, prose(77, 500)), (6, None), (7, "too short"), (None, plain)]
    found = {(row.doc_id, row.item_id): row.n_words for row in find_leaks(docs(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2), (7, 3)}
    assert found[4, 2] == 30


def leaks(spark, asked, said):
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    return {(row.item_id, row.doc_id): row.n_words for row in find_leaks(docs(spark, list(enumerate(said))), benchmark).collect()}


def test_leaks_of_short_questions_and_of_many_numbers(spark):
    # Made-up benchmark questions.
    asked = ["Tom ran 5 km, Ann ran 7 km, Bob ran 9 km", "What is the capital of France?", "Who wrote Faust?"]
    said = [f"{prose(i, 20)} {text} {prose(i, 9)}" for i, text in enumerate(asked)] + ["Tom ran 6 km, Ann ran 8 km, Bob ran 4 km", "Who wrote it?"]
    assert leaks(spark, asked, said) == {(0, 0): 12, (1, 1): 6, (2, 2): 3}


def test_leaks_despite_conflicting_values(spark):
    # Made-up benchmark questions.
    question = "if there are {} apples and {} pears in the basket how many pieces of fruit does it hold"
    passage = f"in the year 1900 {prose(3, 20)} and again 1900 {prose(4, 20)} with Anna {prose(5, 20)} then Anna {prose(6, 20)}"
    asked = [question.format(3, 5), question.format(5, 5).replace("basket", "bowl"), passage]
    said = [question.format(4, 4), question.format(3, 4).replace("basket", "bowl"), passage.replace("again 1900", "again 1901").replace("then Anna", "then Clara")]
    found = leaks(spark, asked, said)
    assert {(0, 0), (1, 1), (2, 2)} <= set(found)
    assert found[0, 0] == found[1, 1] == len(question.split()) and found[2, 2] >= 80


def test_patience_alignment():
    assert increasing([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4]) and increasing([]) == []
    assert align("a b c d e f".split(), "x a b y d c e f".split()) in (
        [(0, 1), (1, 2), (3, 4), (4, 6), (5, 7)], [(0, 1), (1, 2), (2, 5), (4, 6), (5, 7)])


def test_licences_with_changes_and_twice(spark):
    mit = LICENCES["MIT"].replace("Software", "Product")
    rows = [(1, f"intro words {mit} end"), (2, None), (3, ""), (4, f"{LICENCES['ISC']} and again {LICENCES['ISC']}"), (5, prose(4, 400))]
    found = find_licences(docs(spark, rows)).collect()
    assert sorted((row.doc_id, row.licence) for row in found) == [(1, "MIT"), (4, "ISC"), (4, "ISC")]
    assert all(row.coverage >= 0.8 for row in found) and min(row.first_word for row in found if row.doc_id == 1) == 2


@pytest.mark.parametrize("between", [0, 30, 70])
def test_every_licence_twice_in_one_text(spark, between):
    rows = [(i, f"{text} {prose(i, between)} {text}") for i, text in enumerate(LICENCES.values())]
    found = Counter((row.doc_id, row.licence, row.coverage) for row in find_licences(docs(spark, rows)).collect())
    assert found == {(i, name, 1.0): 2 for i, name in enumerate(LICENCES)}


def test_edited_licences_side_by_side(spark):
    edited = LICENCES["GPL-3.0 header"].replace("program", "tool").replace("details", "of it")
    found = find_licences(docs(spark, [(1, f"{edited} {edited} {edited}")])).collect()
    assert [row.licence for row in found] == ["GPL-3.0 header"] * 3


def test_rights_reserved_in_a_sentence(spark):
    # Made-up owner.
    found = find_licences(docs(spark, [(1, "Copyright 2020 Anna Example, all rights reserved, also abroad")])).collect()
    assert [(row.licence, row.first_word, row.last_word) for row in found] == [("All rights reserved", 4, 6)]
